"""Column expressions: vector arithmetic, text normalization, scoring and strict JSON typing."""
