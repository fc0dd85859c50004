"""Structured Streaming jobs that keep the warehouse and its totals current."""
