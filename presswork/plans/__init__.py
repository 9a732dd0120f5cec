"""End-to-end jobs over a folder of input tables, one per named query."""
