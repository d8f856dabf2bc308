"""Structured Streaming versions of the ingest, profile and serving jobs."""
