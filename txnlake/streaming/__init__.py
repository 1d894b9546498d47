"""Structured Streaming jobs: ingest, fraud detection, alert sink and health."""
