"""Load plans, the warehouse, and reports composed from the operators."""
