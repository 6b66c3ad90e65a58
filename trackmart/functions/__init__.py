"""Column expressions that use only Spark built-in functions and do not depend on the session time zone."""
