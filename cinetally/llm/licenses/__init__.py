"""Detection of license names and notices in documents."""
