"""Track catalog changes across daily snapshots."""
