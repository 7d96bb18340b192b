"""Continuous ingest: price bars as they land, and profile feeds one at a time."""
