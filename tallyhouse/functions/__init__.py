"""Column expressions that use only Spark built-in functions, avoiding per-row Python execution."""
