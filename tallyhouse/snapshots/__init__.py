"""Compare two snapshots of a retail extract that contains duplicate keys."""
