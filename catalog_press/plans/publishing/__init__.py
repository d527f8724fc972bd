"""Build, publish, maintain and read back the resource table."""
