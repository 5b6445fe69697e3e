"""Composed jobs: silver building, publishing, incremental application of drops."""
