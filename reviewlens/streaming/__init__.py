"""Structured Streaming jobs: continuous collection and running summaries."""
