"""Atomic, append-only writers for shared storage: readers never see partial results and nothing is deleted."""
