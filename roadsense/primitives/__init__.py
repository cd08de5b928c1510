"""Skew-resistant primitives for data in which one key, location or group holds a large share of the rows."""
