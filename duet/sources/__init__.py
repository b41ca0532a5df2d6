"""Readers and writers: declared-schema table scans, CSV with encoding detection, JSON Lines."""
