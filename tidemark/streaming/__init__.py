"""Structured Streaming jobs: bars, news windows, macro snapshots and the enrichment fan-out."""
