"""Structured Streaming jobs: typed ingest with quarantine, and monitors that keep
their results in versioned state tables merged by ``foreachBatch``."""
