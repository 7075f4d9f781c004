"""Column expressions: geometry, time parsing and text normalization."""
