"""Column expression builders. Each takes columns and returns a column evaluated in the JVM."""
