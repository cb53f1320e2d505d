"""Writers for text and typed tables, and resumable output folders."""
