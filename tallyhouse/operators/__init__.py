"""Reusable, skew-tolerant DataFrame operators. None needs all rows for a key in a single task."""
