"""Execution utilities for truncating lineage, tuning parallelism and inspecting physical plans."""
