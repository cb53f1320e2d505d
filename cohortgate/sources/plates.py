"""Parse laboratory plate files, which map samples to wells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.functions.identifiers import repair_platekey
from cohortgate.sources.delimited import field_named, parse_records, split_fields

PREAMBLE_LINES = 6
SAMPLE_HEADER, WELL_HEADER = HEADERS = "Sample ID", "Sample Well"

# A line with both required headers outscores any number of non-empty fields.
_EXACT_HEADER_SCORE = 2**31 - 1


def _has_required_headers(fields: ColumnOrName) -> Column:
    return F.array_contains(fields, SAMPLE_HEADER) & F.array_contains(
        fields, WELL_HEADER
    )


def header_score(fields: Column) -> Column:
    """Score a candidate header line by the required names, or else by its non-empty field count."""
    n_non_empty = F.size(F.array_remove(fields, ""))
    return F.when(_has_required_headers(fields), _EXACT_HEADER_SCORE).otherwise(
        n_non_empty
    )


def read_plates(plate_files: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Parse each file into its 1-based ``header_line``, a ``named`` flag and its filled ``wells``.

    The header is the first line with the highest :func:`header_score`; an empty file has none. If
    it lacks the required names, ``named`` is false and the first two columns are used instead.
    Lines are split independently, so an unmatched quote in the preamble cannot affect later lines.
    No shuffle is required.
    """
    lines = F.transform(F.split("body", r"\r?\n"), lambda line: split_fields(line, ","))
    scored = plate_files.select(
        *keep_columns, F.when(F.col("body") != "", lines).alias("lines")
    ).withColumn("scores", F.transform("lines", header_score))
    with_header = scored.selectExpr(
        "*",
        "int(array_position(scores, array_max(scores))) AS header_line",
        f"array_max(scores) <=> {_EXACT_HEADER_SCORE} AS named",
    )
    header = F.expr("get(lines, header_line - 1)")
    named_indices = (F.array_position(header, name) - 1 for name in HEADERS)
    column_indices = (
        F.when(F.col("named"), F.array(*named_indices))
        .otherwise(F.lit([0, 1]))
        .cast("array<int>")
    )
    wells_expr = """filter(
        transform(lines, (fields, n) -> struct(
            n + 1 AS line_no,
            get(fields, places[0]) AS sample_id,
            get(fields, places[1]) AS sample_well)),
        well -> well.line_no > header_line AND well.sample_id <> '' AND well.sample_well <> '')"""
    return with_header.withColumn("places", column_indices).select(
        *keep_columns, "header_line", "named", F.expr(wells_expr).alias("wells")
    )


def explode_filled_wells(plates: DataFrame) -> DataFrame:
    """Explode :func:`read_plates` into ``line_no``, ``sample_id`` and repaired ``sample_well``."""
    wells = plates.selectExpr("* EXCEPT (named, wells)", "inline_outer(wells)")
    return wells.filter("line_no > 0").withColumn(
        "sample_well", repair_platekey("sample_well")
    )


def odd_plates(plates: DataFrame) -> DataFrame:
    """Report file anomalies in the output of :func:`read_plates`, one row per ``finding``."""
    findings_expr = f"""explode(array_compact(array(
        IF(header_line <> {PREAMBLE_LINES + 1}, 'unusual_preamble', NULL),
        IF(header_line IS NOT NULL AND NOT named, 'unnamed_columns', NULL),
        IF(n_rows = 0, 'no_rows', NULL)))) AS finding"""
    with_counts = plates.selectExpr(
        "* EXCEPT (wells)", "coalesce(array_size(wells), 0) AS n_rows"
    )
    return with_counts.selectExpr("* EXCEPT (named)", findings_expr)


def parse_plate_samples(
    plate_files: DataFrame,
    keep_columns: Sequence[str] = (),
    skip: int | Column | None = PREAMBLE_LINES,
) -> DataFrame:
    """Return the ``sample_id`` and repaired ``sample_well`` of each filled well in CSV plate files.

    Each file is parsed using its own header, which follows ``skip`` lines. Pass a column to vary
    this per file, or ``None`` to detect the header with :func:`read_plates`. Files without the
    required column names fall back to the first two columns. Streaming DataFrames are supported.
    """
    if skip is None:
        return explode_filled_wells(read_plates(plate_files, keep_columns)).select(
            *keep_columns, "sample_id", "sample_well"
        )
    sample, well = (
        F.when(_has_required_headers("header"), field_named(name)).otherwise(
            F.get("fields", index)
        )
        for index, name in enumerate(HEADERS)
    )
    # Projecting through a generator keeps the filter from parsing each record a second time.
    sample_columns = F.inline(
        F.array(F.struct(sample.alias("sample_id"), well.alias("sample_well")))
    )
    return (
        parse_records(plate_files, ",", keep_columns, skip)
        .filter("record_no > 0")
        .select(*keep_columns, sample_columns)
        .filter("sample_id <> '' AND sample_well <> ''")
        .withColumn("sample_well", repair_platekey("sample_well"))
    )
