"""Detect record boundaries in delimited files of any size, regardless of how Spark splits them.

A quote opens a value only as the first character of a field, and is literal data elsewhere.
Counting quotes therefore cannot determine whether a line break ends a record, and neither can a
task that starts mid-file. However, a line break is either outside or inside a quoted value, so each
line, and by extension each split, is a transition of a two-state machine:

1. A single pass over the files evaluates every split for both entry states, and materializes its
   lines with their record position under each.
2. The split transitions are composed in file order to resolve each split's actual entry state.
3. A line that is a complete data record under that state stays in its partition. Only headers and
   the lines of multiline records are shuffled and concatenated.

The files are read once, so the result does not depend on split boundaries being deterministic.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass
from typing import NoReturn

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.functions.text import decode_bytes
from cohortgate.operators.joins import drop_members, measured
from cohortgate.sources import record_tasks
from cohortgate.sources.folders import list_single_file, read_lines
from cohortgate.sources.record_tasks import BEGAN_EARLIER, INSIDE, OUTSIDE, STATES
from cohortgate.workspace import discard, materialize, materialize_counted

cloudpickle.register_pickle_by_value(record_tasks)

# Matches the text between opening and closing quotes. Possessive, to avoid a backtracking stack.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
UNCLOSED_QUOTE_MESSAGE = "ends inside a quoted value"

_PARSE_STATE_SCHEMA = "n long" + "".join(
    f", back_{s} long, open_{s} boolean, begun_{s} long" for s in STATES
)
# Fits the entry states for 400 TB in 128 MB splits. Larger inputs fall back to a shuffle join.
_MAX_ENTRY_STATE_BYTES = 256 * 2**20


class UnclosedQuoteError(ValueError):
    """A file ends inside a quoted value, so it is cut off or a quote is out of place."""


def ends_in_quotes(text: Column, sep: str) -> Column:
    """Check whether text that starts outside a quoted value ends inside one."""
    delimiters = rf"{re.escape(sep)}\n"
    field_pattern = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^{delimiters}]*+'
    return text.rlike(rf'\A(?:{field_pattern}[{delimiters}])*+"{QUOTED_TEXT_PATTERN}\z')


def line_state_transition(line: Column, sep: str) -> Column:
    """Encode a line's transition as a bitmask whose bit ``s`` is the next state from ``s``."""
    from_outside, from_inside = (
        ends_in_quotes(text, sep).cast("int")
        for text in (line, F.concat(F.lit('"'), line))
    )
    return F.when(line.contains('"'), from_outside + 2 * from_inside).otherwise(
        2 * INSIDE
    )


def _needs_custom_reader(spark: SparkSession, path: str) -> bool:
    """Check for a file that Spark's readers skip as hidden or reject for a colon in its name."""
    name = posixpath.basename(path)
    return (name.startswith((".", "_")) or ":" in name) and not files.is_folder(
        spark, path
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under a path in the format of :func:`cohortgate.sources.folders.read_lines`."""
    literal_path = re.sub(r"\\(.)", r"\1", path)
    if _needs_custom_reader(spark, literal_path):
        folder = posixpath.dirname(literal_path) or "."
        name = posixpath.basename(literal_path)
        return read_lines(list_single_file(spark, folder, name), folder).withColumn(
            "file", F.lit(literal_path)
        )
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "string(NULL) AS problem",
        "value AS line",
    )


def _with_parse_state(lines: DataFrame, sep: str) -> DataFrame:
    lines = lines.selectExpr(
        "*", "xxhash64(file, start) AS split", r"line IN ('', '\r') AS blank"
    )
    parse_state_udf = F.arrow_udf(record_tasks.follow_quotes, _PARSE_STATE_SCHEMA)
    parse_state = parse_state_udf(
        "split", line_state_transition(F.col("line"), sep), "blank"
    )
    return lines.withColumn("reading", parse_state).select(*lines.columns, "reading.*")


def summarise_splits(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per split.

    Includes the line count and, for each entry state, the exit state, the record count and the
    start of the last record.
    """
    state_aggregates = (
        F.expr(agg_expr)
        for state in STATES
        for agg_expr in (
            f"int(max_by(open_{state}, n)) AS exit_{state}",
            f"max(begun_{state}) AS n_records_{state}",
            f"max(n) FILTER (WHERE back_{state} = 0) AS last_start_{state}",
        )
    )
    return lines.groupBy("file", "start", "split").agg(
        F.count("*").alias("n_lines"),
        F.collect_set("problem").alias("problems"),
        *state_aggregates,
    )


def resolve_split_states(summaries: DataFrame) -> DataFrame:
    """Resolve each split's actual ``entry`` state and ``first_line`` number.

    ``carried_line`` is the first line of the record that continues into the split,
    ``records_before`` counts the records that began earlier in the file, and ``unclosed_line`` is
    the first line of an unterminated record. The windows process only one row per split.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_reset = F.last(F.expr("IF(exit_0 = exit_1, exit_0 ^ flips, NULL)"), True).over(
        running_window
    )
    last_start = F.expr(
        f"first_line + IF(entry = {INSIDE}, last_start_1, last_start_0)"
    )
    n_records = F.expr(f"IF(entry = {INSIDE}, n_records_1, n_records_0)")
    is_unclosed = (F.col("exit") == INSIDE) & F.lead("start").over(file_window).isNull()
    return (
        summaries.withColumn(
            "flips", F.count_if(F.expr("exit_0 > exit_1")).over(running_window) % 2
        )
        .withColumn(
            "first_line", F.sum("n_lines").over(running_window) - F.col("n_lines") + 1
        )
        .withColumn(
            "exit", F.coalesce(last_reset, F.lit(OUTSIDE)).bitwiseXOR(F.col("flips"))
        )
        .withColumn("entry", F.lag("exit", default=OUTSIDE).over(file_window))
        .withColumn("last_start", F.max(last_start).over(running_window))
        .select(
            "file",
            "split",
            "entry",
            "first_line",
            F.lag("last_start").over(file_window).alias("carried_line"),
            (F.sum(n_records).over(running_window) - n_records).alias("records_before"),
            F.when(is_unclosed, F.col("last_start")).alias("unclosed_line"),
            F.array_max("problems").alias("problem"),
        )
    )


@dataclass(frozen=True)
class Records:
    """Parsed records, with each file's first record in ``headers`` and the rest in ``data``.

    Both have ``file``, a 1-based ``line_no``, a 0-based ``record_no``, and the ``record`` without
    its trailing LF or CRLF. Blank lines between records are skipped. A file that ends inside a
    quoted value or has an unreadable split produces no records, and is listed in ``unusable`` with
    its ``problem``.
    """

    headers: DataFrame
    data: DataFrame
    unusable: DataFrame
    stored: tuple[DataFrame, ...]

    def discard(self) -> None:
        """Delete the materialized lines. The records must not be read afterwards."""
        discard(*self.stored)


def scan_records(
    spark: SparkSession, path: str, sep: str, encoding: str = "utf-8"
) -> Records:
    """Read records from a single file with any name, or from the non-hidden files in a folder."""
    return assemble_records(
        _scan_lines(spark, path).withColumn("line", decode_bytes("line", encoding)), sep
    )


def _raise_parse_error(file: str, problem: str, line_no: int | None) -> NoReturn:
    if problem == UNCLOSED_QUOTE_MESSAGE:
        raise UnclosedQuoteError(
            f"{file}: the record on line {line_no} never closes its quote"
        )
    raise OSError(f"{file} {problem}")


def assemble_records(lines: DataFrame, sep: str, strict: bool = True) -> Records:
    """Assemble physical lines into records whose fields are delimited by ``sep``.

    If ``strict``, a file that ends inside a quoted value raises :class:`UnclosedQuoteError`, and
    any other file problem raises :class:`OSError`.
    """
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(
            "the separator must be one character, and no quote or line break"
        )
    lines = materialize(_with_parse_state(lines, sep))
    has_error = "unclosed_line IS NOT NULL OR problem IS NOT NULL"
    splits, n_errors = materialize_counted(
        resolve_split_states(summarise_splits(lines)), has_error
    )
    # Read errors take precedence: an unclosed quote is meaningless if part of the file is missing.
    problem = F.coalesce(F.max("problem"), F.lit(UNCLOSED_QUOTE_MESSAGE)).alias(
        "problem"
    )
    errors = (
        splits.filter(has_error).groupBy("file").agg(problem, F.max("unclosed_line"))
    )
    if n_errors and strict:
        _raise_parse_error(*errors.first())
    invalid_files = errors.select("file", "problem")
    valid_splits = (
        drop_members(splits, invalid_files, "file", unique=True) if n_errors else splits
    )
    entry_states = measured(
        valid_splits.drop("file", "unclosed_line", "problem"), _MAX_ENTRY_STATE_BYTES
    )

    def select_by_state(prefix: str) -> str:
        return f"IF(entry = {INSIDE}, {prefix}_1, {prefix}_0)"

    numbered_lines = (
        lines.join(entry_states, "split")
        .selectExpr(
            "file",
            "line",
            "first_line + n AS place",
            f"{select_by_state('back')} AS back",
            f"IF(back = {BEGAN_EARLIER}, carried_line, place - back) AS line_no",
            f"records_before + {select_by_state('begun')} - 1 AS record_no",
            f"back = 0 AND record_no > 0 AND NOT {select_by_state('open')} AS stays",
            "back = 0 AND blank AS skipped",
        )
        .filter("NOT skipped")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    assembled = materialize(
        numbered_lines.filter("NOT stays")
        .groupBy("file", "line_no", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )

    def to_records(df: DataFrame) -> DataFrame:
        # Trim by bytes, or a malformed character before the CR would be removed along with it.
        trim_expr = "string(substring(binary(line), 1, octet_length(line) - 1))"
        record_expr = rf"IF(endswith(line, '\r'), {trim_expr}, line) AS record"
        return df.selectExpr("file", "line_no", "record_no", record_expr)

    data = to_records(numbered_lines.filter("stays")).union(
        to_records(assembled.filter("record_no > 0"))
    )
    return Records(
        to_records(assembled.filter("record_no = 0")),
        data,
        invalid_files,
        (lines, splits, assembled),
    )
