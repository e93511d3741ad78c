"""Column expressions that use only built-in Spark functions and never start Python workers."""
