"""Structured Streaming jobs: ingest with quarantine, windowed aggregates, count panes and relay."""
