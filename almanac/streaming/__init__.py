"""Structured Streaming jobs that keep the clean sales panel and store totals current."""
