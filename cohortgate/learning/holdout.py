"""Deterministic holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(key: str) -> Column:
    """Return true for a fixed 20% of keys, so all rows of a form or person share a split."""
    return F.col(key) % HOLDOUT_MODULUS == 0
