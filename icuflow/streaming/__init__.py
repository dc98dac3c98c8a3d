"""Structured Streaming versions of the lab load, alert feed and candidate jobs."""
