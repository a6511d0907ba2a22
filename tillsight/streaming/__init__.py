"""Structured Streaming jobs that keep the store's figures current from appended rows."""
