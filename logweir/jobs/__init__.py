"""Batch jobs: each takes paths, writes its outputs idempotently, and reports its results."""
