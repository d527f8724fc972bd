"""Data quality audits for the source snapshots, which publishing copies without validation."""
