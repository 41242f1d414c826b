"""Readers for raw feeds and tables, and writers for results."""
