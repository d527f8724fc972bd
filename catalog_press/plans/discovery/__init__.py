"""Data discovery jobs for searching, browsing and documenting the catalog."""
