"""Spark ML models trained on the archive."""
