"""Structured Streaming jobs: landing topics exactly once, bounded-state
deduplication, live zone activity and a silver table kept current."""
