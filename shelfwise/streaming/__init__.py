"""Structured Streaming versions of the load jobs, safe to stop and restart."""
