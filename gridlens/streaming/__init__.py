"""Structured Streaming versions of the query-history jobs."""
