"""Structured Streaming jobs: ingest, archive and the speed layer."""
