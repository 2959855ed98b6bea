"""Column expressions. They take column names and run inside Spark's generated code."""
