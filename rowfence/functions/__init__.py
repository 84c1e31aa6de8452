"""Column expressions and SQL fragments, all evaluated in the JVM."""
