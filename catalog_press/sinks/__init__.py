"""Output tables for the jobs. All writes are safe to retry after an interruption."""
