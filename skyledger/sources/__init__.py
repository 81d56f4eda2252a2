"""Readers, file listings, landing-file handling and table sinks."""
