"""Structured Streaming jobs: the collector, the indexers and the live panels."""
