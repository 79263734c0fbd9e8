"""Column expressions for the business rules, all built from Spark's own functions."""
