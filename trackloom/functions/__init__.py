"""Column expressions for markup, text, times and prices. All except card extraction run in the JVM."""
