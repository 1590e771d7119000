"""Structured Streaming jobs, their sinks and their per-city state."""
