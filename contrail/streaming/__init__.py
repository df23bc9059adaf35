"""Structured Streaming loaders: landing files and replies applied as they arrive."""
