"""Readers for external data sources, each with an explicit schema."""
