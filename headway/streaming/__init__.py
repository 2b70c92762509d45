"""Structured Streaming jobs: bronze landing, streamed arrivals, first-seen suppression."""
