"""Schema similarity and inferred references between tables."""
