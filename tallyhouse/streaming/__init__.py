"""Structured Streaming jobs that keep the warehouse and its summaries up to date."""
