"""Near-duplicate document detection and deduplication."""
