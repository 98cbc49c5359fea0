"""Column expressions for amounts, dates, text and XML. All of them run inside the JVM."""
