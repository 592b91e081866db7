"""Column expressions over posting text (built-in Spark functions only)."""
