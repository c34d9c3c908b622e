"""Structured Streaming jobs that keep the history and the call log current."""
