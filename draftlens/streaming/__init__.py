"""Incremental jobs: squad upserts, transfer success and live scores as
Structured Streaming queries, and the day-batch squad merge."""
