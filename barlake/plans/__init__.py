"""Jobs that read, compute and publish tables."""
