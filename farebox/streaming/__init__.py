"""Structured Streaming jobs: settlement of a command stream and live totals."""
