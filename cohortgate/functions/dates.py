"""Date parsing and generalisation for de-identification."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName, as_column

MID_MONTH_DAY = 15

# M/YYYY or MM/YYYY, with optional leading and trailing spaces.
MONTH_TEXT_PATTERN = r"^ *(0?[1-9]|1[0-2])/[0-9]{4} *\z"
# YYYY-MM-DD or YYYY/MM/DD at the start of a string.
DATE_PREFIX_PATTERN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"


def is_month_text(value: ColumnOrName) -> Column:
    """Check whether a string is a valid month and year. Null input returns null."""
    return as_column(value).rlike(MONTH_TEXT_PATTERN)


def month_to_date(
    value: ColumnOrName, day: int = MID_MONTH_DAY, strict: bool = False
) -> Column:
    """Parse ``03/2011`` as 2011-03-15. Invalid text returns null, or raises if ``strict``."""
    text = as_column(value)
    month, year = (F.substring_index(text, "/", count).cast("int") for count in (1, -1))
    date = F.when(is_month_text(text), F.make_date(year, month, F.lit(day)))
    if strict:
        return date.when(
            text.isNotNull(), F.raise_error(F.format_string("not a month: %s", text))
        )
    return date


def birth_year(value: ColumnOrName) -> Column:
    """Extract the year from a date or a string that starts with a valid date; otherwise null."""
    date_prefix = F.regexp_extract(
        as_column(value).cast("string"), DATE_PREFIX_PATTERN, 0
    )
    return F.year(F.replace(date_prefix, F.lit("/"), F.lit("-")).try_cast("date"))


def to_date_only(value: ColumnOrName) -> Column:
    """Truncate a timestamp to a date."""
    return as_column(value).cast("date")


def register_sql_functions(spark: SparkSession) -> None:
    """Register :func:`month_to_date` as a SQL UDF. Spark inlines it, so it benefits from codegen."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION month_to_date(month_text STRING) RETURNS DATE
        RETURN CASE WHEN month_text RLIKE r'{MONTH_TEXT_PATTERN}' THEN make_date(
            int(substring_index(month_text, '/', -1)),
            int(substring_index(month_text, '/', 1)),
            {MID_MONTH_DAY}) END
        """)
