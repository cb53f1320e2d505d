"""Consent-gated releases of clinical trial and sequencing data, on Spark."""

__version__ = "0.1.0"
