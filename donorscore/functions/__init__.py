"""Column expressions: text tests, lookups, bands and per-row counts."""
