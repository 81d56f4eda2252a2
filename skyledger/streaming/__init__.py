"""Structured Streaming jobs over the bronze flight table, the landing files and the SQL log."""
