"""Structured Streaming versions of the sync jobs and the incremental aggregates."""
