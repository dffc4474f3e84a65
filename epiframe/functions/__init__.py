"""Column expressions that use only built-in Spark functions. None raises on malformed input, even in ANSI mode."""
