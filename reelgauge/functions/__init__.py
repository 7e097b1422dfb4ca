"""Column expressions that use only built-in Spark functions and propagate nulls."""
