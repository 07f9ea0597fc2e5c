"""Structured Streaming jobs: weekly booking totals kept current as loads
arrive, and the ingest of landed feed files as they arrive."""
