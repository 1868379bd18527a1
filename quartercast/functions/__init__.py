"""Column expressions using only Spark built-ins, independent of ANSI mode and session time zone."""
