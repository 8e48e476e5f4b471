"""Column expressions for plant-local time, status words, exact arithmetic and text."""
