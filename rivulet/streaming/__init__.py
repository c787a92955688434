"""Streaming jobs, how to start them, and the live end-to-end jobs."""
