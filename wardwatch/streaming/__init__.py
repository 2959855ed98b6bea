"""Structured Streaming queries for the monitoring jobs."""
