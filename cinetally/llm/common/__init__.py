"""Shared utilities for the corpus operators: tokenization, text batching and packed shuffles."""
