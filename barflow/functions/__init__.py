"""Column expressions for numbers, times, JSON bodies and statistics. All run inside the JVM."""
