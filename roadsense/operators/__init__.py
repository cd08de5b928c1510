"""Domain logic as DataFrame transformations. Nothing in this package modifies a stored table."""
