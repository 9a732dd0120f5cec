"""Readers and writers: taxonomy, JSON lines, JSON arrays and spreadsheets."""
