"""Readers for stored tables, delimited text, workbooks, databases and extract queries."""
