"""Column expressions. All run in the JVM and return the same result with ANSI mode on or off."""
