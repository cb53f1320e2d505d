"""Column expressions for identifiers, dates, consent flags and text."""
