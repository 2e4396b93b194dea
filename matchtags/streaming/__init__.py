"""Incremental loads and running reports over exports as they arrive."""
