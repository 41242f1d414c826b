"""Document-level and span-level language identification."""
