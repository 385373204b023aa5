"""Column expressions that use only Spark built-in functions, avoiding Python UDFs."""
