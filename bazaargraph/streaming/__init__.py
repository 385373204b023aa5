"""Structured Streaming jobs. Each can be safely stopped at any point and restarted."""
