"""Structured Streaming variants of the silver build and its gold aggregates."""
