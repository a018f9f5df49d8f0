"""Column expressions for cleansing, dates, JSON and text, all evaluated inside the JVM."""
