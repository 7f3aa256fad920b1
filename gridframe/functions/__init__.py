"""Native Spark column expressions that are safe in ANSI mode and independent of the session time zone."""
