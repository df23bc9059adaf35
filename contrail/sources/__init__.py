"""Readers for the landing feed, the operational database and the weather service."""
