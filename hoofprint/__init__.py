"""Spark jobs for horse-racing results, racecards and exchange prices."""

__version__ = "0.1.0"
