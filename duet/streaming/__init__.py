"""Structured Streaming jobs that keep curated tables and metrics current as cards arrive."""
