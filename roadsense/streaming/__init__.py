"""Structured Streaming jobs that keep the registry and traffic tables in a ``Store`` up to date.

Snapshots and readings can arrive months late and must still be processed, so no stream uses a watermark.
"""
