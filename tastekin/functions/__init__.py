"""Column expressions: rating arithmetic, text fields and calendar periods."""
