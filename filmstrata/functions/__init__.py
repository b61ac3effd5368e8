"""Column expressions that run in the JVM and never raise on invalid data in ANSI mode."""
