"""DataFrame-level steps of the report jobs."""
