"""Item-item similarity between films, based on their common raters."""
