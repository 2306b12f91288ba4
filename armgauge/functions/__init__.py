"""Column expressions for loosely typed values, using built-in Spark functions."""
