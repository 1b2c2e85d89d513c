"""Shared distributed operators that Spark does not provide."""
