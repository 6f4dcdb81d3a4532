"""Structured Streaming jobs whose results are independent of arrival order, batch boundaries and restarts."""
