"""Incremental table updates that produce exactly the same result as a full rebuild."""
