"""Transformations for DataFrames and table sets (dicts of DataFrames keyed by table name)."""
