"""Batch jobs that modify a ``Store`` or the session catalog. Each is safe to retry after a failure."""
