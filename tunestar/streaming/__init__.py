"""Structured Streaming jobs over the activity log and raw log lines."""
