"""Composed jobs: models, marts, reports, ingest, refresh and the query entry points."""
