"""Text decoding and normalisation. Case conversion is ASCII-only to stay locale-independent."""

from __future__ import annotations

import codecs
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName, as_column

# Strings that represent a missing value in source files.
MISSING_MARKERS = ("", "NA")


def ascii_upper(value: ColumnOrName) -> Column:
    return F.translate(as_column(value), ascii_lowercase, ascii_uppercase)


def ascii_lower(value: ColumnOrName) -> Column:
    return F.translate(as_column(value), ascii_uppercase, ascii_lowercase)


def letters_only(value: ColumnOrName) -> Column:
    """Keep only ASCII letters, uppercased (``j. m.`` to ``JM``). Returns null if there are none."""
    text = as_column(value)
    return F.when(
        text.rlike("[A-Za-z]"), ascii_upper(F.regexp_replace(text, "[^A-Za-z]+", ""))
    )


def text_shape(value: ColumnOrName) -> Column:
    """Mask letters and digits so that only the format remains, e.g. ``Ab-12`` to ``Aa-99``."""
    return F.translate(
        as_column(value),
        digits + ascii_uppercase + ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def sanitize_folder_name(value: ColumnOrName) -> Column:
    """Convert a value to a portable folder name. Distinct values may collide."""
    return F.right(
        F.regexp_replace(as_column(value), "[^A-Za-z0-9.-]", "_"), F.lit(200)
    )


def null_if_missing(
    value: ColumnOrName, markers: tuple[str, ...] = MISSING_MARKERS
) -> Column:
    text = as_column(value)
    return F.when(~text.isin(*markers), text)


def decode_bytes(value: ColumnOrName, encoding: str) -> Column:
    """Decode bytes from UTF-8 or a single-byte, ASCII-compatible encoding.

    Bytes that are undefined in a single-byte encoding fall back to Latin-1, so none are lost.
    """
    if codecs.lookup(encoding).name.startswith("utf-8"):
        return as_column(value).cast("string")
    latin1, charset = (
        bytes(range(256)).decode(name, "replace") for name in ("latin-1", encoding)
    )
    if len(charset) != len(latin1) or charset[:128] != latin1[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor ASCII extended by single bytes"
        )
    char_map = {
        old: new for old, new in zip(latin1, charset) if new not in (old, "\ufffd")
    }
    text = F.decode(as_column(value).cast("binary"), "ISO-8859-1")
    return (
        F.translate(text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else text
    )
