"""Column expressions and distributed ranking/statistics helpers."""
