"""Structured Streaming versions of the refresh and of running emoji aggregates."""
