"""Value formatting for text files. The formatters return Spark SQL expression strings."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cohortgate.functions.columns import quoted

_NESTED_TYPES = (ArrayType, MapType, StructType)


def _format_significant_digits(abs_value: str) -> str:
    """Format a positive double in fixed-point notation with up to 15 significant digits.

    Unlike a cast to decimal, this works for any magnitude.
    """
    # Java prints subnormal doubles with too few digits, so they are scaled up first.
    shift = f"IF({abs_value} < 2.2250738585072014e-308, 22, 0)"
    scientific = (
        f"split(format_number({abs_value} * pow(10, {shift}), '0.{'#' * 14}E0'), 'E')"
    )
    parts = f"struct(replace(_s[0], '.') AS digits, int(_s[1]) + 1 - {shift} AS whole)"
    return f"""transform(transform(array({scientific}), _s -> {parts}), n -> CASE
        WHEN n.whole <= 0 THEN '0.' || repeat('0', -n.whole) || n.digits
        WHEN n.whole >= length(n.digits) THEN rpad(n.digits, n.whole, '0')
        ELSE overlay(n.digits PLACING '.' FROM n.whole + 1 FOR 0) END)[0]"""


def format_plain_number(value: str) -> str:
    """Format a double with at most 15 significant digits, no exponent and no redundant zeros.

    Integers and values with few decimal places take a fast path. Non-finite values return null.
    """
    abs_value = f"abs({value})"
    return f"""CASE
        WHEN {abs_value} < 1e15 AND {value} = rint({value}) THEN string(bigint({value}))
        WHEN {abs_value} >= 1e-3 AND {abs_value} < 1e7 AND rint({value} * 1e7) / 1e7 = {value}
            THEN string({value})
        WHEN {abs_value} BETWEEN 1e15 AND 1e16 THEN string(bround(bigint({value}), -1))
        WHEN {abs_value} BETWEEN 1e16 AND 1e17 THEN string(bround(bigint({value}), -2))
        WHEN {abs_value} < double('Infinity') THEN IF({value} < 0, '-', '') || {_format_significant_digits(abs_value)} END"""


def is_text(field: StructField) -> bool:
    """Check whether the field is a string or nested type, and so can contain any character."""
    return isinstance(field.dataType, (StringType, *_NESTED_TYPES))


def _cast_to_string(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, DoubleType):
        return format_plain_number(column)
    if isinstance(field.dataType, FloatType):
        return format_plain_number(f"double(string({column}))")
    if isinstance(field.dataType, BooleanType):
        return f"CASE {column} WHEN true THEN 'TRUE' WHEN false THEN 'FALSE' END"
    return (
        f"to_json({column})"
        if isinstance(field.dataType, _NESTED_TYPES)
        else f"string({column})"
    )


def contains_separator(field: StructField, sep: str) -> str:
    """Build a predicate for values whose separators or line breaks would corrupt unquoted output."""
    return " OR ".join(
        f"contains({_cast_to_string(field)}, chr({ord(char)}))" for char in sep + "\r\n"
    )


def format_release_value(field: StructField, sep: str) -> str:
    """Format a value for release: unquoted, with separators and line breaks replaced by spaces."""
    text = _cast_to_string(field)
    for char in sep + "\r\n" if is_text(field) else "":
        text = f"replace({text}, chr({ord(char)}), ' ')"
    return text


def format_audit_value(field: StructField, sep: str) -> str:
    """Format a value for audit: text is double-quoted, so an unquoted ``NA`` always means null."""
    text = format_release_value(field, sep)
    if is_text(field):
        text = f"""'"' || replace({text}, '"', chr(92) || '"') || '"'"""
    return f"coalesce({text}, 'NA')"
