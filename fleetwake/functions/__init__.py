"""Column expressions. All are native Spark and independent of the session time zone."""
