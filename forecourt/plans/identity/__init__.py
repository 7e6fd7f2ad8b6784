"""Customer identity resolution: fuzzy matching, clustering and deduplication."""
