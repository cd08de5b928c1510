"""Data sources and sinks: input tables, the landing directory, the table store and scratch space."""
