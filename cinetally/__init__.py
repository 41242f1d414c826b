"""Spark jobs for film ratings, co-appearance graphs, text and raw delimited feeds."""

__version__ = "0.1.0"
