"""Column expressions that use only Spark built-ins, so no rows are serialised to Python."""
