"""Study specifications and the pipelines that read, filter, write and verify their data."""
