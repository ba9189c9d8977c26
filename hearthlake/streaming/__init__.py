"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes streaming DataFrames and a warehouse and returns the running query. No watermarks
are used, because late data must never be dropped and duplicates can arrive at any time.
"""
