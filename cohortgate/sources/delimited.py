"""Read delimited text: large files with a shared header, or many small files with their own."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortgate import files
from cohortgate.functions.columns import quoted
from cohortgate.functions.text import null_if_missing
from cohortgate.sources.folders import list_files, read_files
from cohortgate.sources.records import QUOTED_TEXT_PATTERN, scan_records
from cohortgate.workspace import map_concurrently

# Files are split into chunks of this many records so that tasks can parse fields in parallel.
RECORDS_PER_CHUNK = 2_000

# The types that can be inferred, narrowest first, and the regex their values must match. A number
# with a leading zero is treated as a code and stays a string.
_TYPE_PATTERNS = {
    "boolean": "TRUE|FALSE|true|false",
    "bigint": "-?(0|[1-9][0-9]{0,17})",
    "double": r"-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:.]+)?",
}


def _make_unique_column_names(header: Sequence[str]) -> list[str]:
    """Return the header's names, appending the column index to empty or duplicate ones."""
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]


class DelimitedText:
    """Reader for a file with a header and double-quote quoting, or a folder sharing one header.

    A quote opens a quoted value only as the first character of a field; elsewhere it is literal, as
    are ``#``, backslashes and surrounding spaces. Empty fields and ``NA``, quoted or not, are null.
    The result does not depend on file size or split boundaries. A record that is not valid UTF-8 is
    malformed, unless the file's ``encoding`` is specified, such as ``cp1252``.
    """

    def __init__(
        self, spark: SparkSession, path: str, sep: str = "|", encoding: str = "utf-8"
    ):
        self.path, self.sep = path, sep
        self.records = scan_records(spark, path, sep, encoding)
        column_names = split_fields(F.col("record"), sep)
        headers = (
            self.records.headers.groupBy(F.transform(column_names, F.lower))
            .agg(
                F.min("file").alias("file"),
                F.min_by(column_names, "file").alias("names"),
            )
            .take(2)
        )
        if len(headers) > 1:
            first_file, second_file = sorted(header.file for header in headers)
            raise ValueError(
                f"{second_file}: the header does not conform to that of {first_file}"
            )
        self.names = _make_unique_column_names(headers[0].names if headers else [])

    def schema(
        self, declared_ddl: str | None = None, infer_types: bool = False
    ) -> StructType:
        """Return the declared schema, or derive one from the header if none is declared.

        A declared schema must list the header's columns in order. Derived columns are strings,
        unless ``infer_types`` is set, which takes an extra pass over all values.
        """
        if declared_ddl:
            schema = StructType.fromDDL(declared_ddl)
            if self.names and [*map(str.lower, schema.names)] != [
                *map(str.lower, self.names)
            ]:
                raise ValueError(
                    f"{self.path}: the header does not conform to {schema.names}"
                )
            return schema
        if not (infer_types and self.names):
            return StructType([StructField(name, StringType()) for name in self.names])
        data_types = (
            self._fields()
            .agg(*map(_infer_narrowest_type, range(len(self.names))))
            .first()
        )
        return StructType.fromDDL(
            ", ".join(map("{} {}".format, map(quoted, self.names), data_types))
        )

    def table(
        self, schema: StructType, origin: str | None = None, strict: bool = True
    ) -> DataFrame:
        """Return the records as typed rows, with an optional source file column named ``origin``.

        A malformed record fails the job if ``strict``, and is otherwise dropped; see
        :meth:`misfits`.
        """
        parse_error = F.raise_error(
            F.format_string("%s, line %d: %s", "file", "line_no", "problem")
        )
        is_valid = F.when(F.col("problem").isNull(), True).otherwise(
            parse_error if strict else False
        )
        origin_columns = [F.col("file").alias(origin)] if origin else []
        return self._checked(schema).filter(is_valid).select("row.*", *origin_columns)

    def misfits(self, schema: StructType) -> DataFrame:
        """Return the ``file``, ``line_no``, ``record`` and ``problem`` of each malformed record."""
        malformed_df = (
            self._checked(schema).filter("problem IS NOT NULL").drop("record_no", "row")
        )
        return malformed_df.withColumn("record", F.make_valid_utf8("record"))

    def _fields(self) -> DataFrame:
        return self.records.data.withColumn(
            "fields", split_fields(F.col("record"), self.sep)
        )

    def _checked(self, schema: StructType) -> DataFrame:
        """Validate each record, adding its typed ``row`` and its first ``problem``, if any."""
        n_actual = F.size("fields")
        n_expected = len(schema)
        errors = [
            F.when(~F.is_valid_utf8("record"), "not valid UTF-8"),
            F.when(
                n_actual != n_expected,
                F.format_string(f"%d fields instead of {n_expected}", n_actual),
            ),
        ]
        values = []
        for index, field in enumerate(schema):
            raw_value = _value(index)
            cast_error = f"{field.name} is no {field.dataType.simpleString()}"
            value = raw_value.try_cast(field.dataType)
            values.append(value.alias(field.name))
            if field.dataType != StringType():
                errors.append(
                    F.when(value.isNull() & raw_value.isNotNull(), cast_error)
                )
        first_error = F.slice(F.array_compact(F.array(*errors)), 1, 1)
        validated_df = self._fields().withColumns(
            {"row": F.struct(*values), "problem": first_error}
        )
        # The generator blocks pushdown of filters on ``problem``, which would reparse each record.
        return validated_df.withColumn("problem", F.explode_outer("problem")).drop(
            "fields"
        )


def _value(place: int) -> Column:
    return null_if_missing(F.get("fields", place))


def _infer_narrowest_type(place: int) -> Column:
    value = _value(place)

    def type_if_all_match(data_type: str, pattern: str) -> Column:
        is_match = (
            value.rlike(rf"\A({pattern})\z") & value.try_cast(data_type).isNotNull()
        )
        return F.when(F.every(F.when(value.isNotNull(), is_match)), data_type)

    return F.coalesce(
        *(type_if_all_match(*entry) for entry in _TYPE_PATTERNS.items()),
        F.lit("string"),
    )


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "|",
    schema: str | None = None,
    origin: str | None = None,
    infer_types: bool = False,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read delimited text with :class:`DelimitedText`. A malformed record fails the job.

    Columns are strings, which preserves leading zeros, unless a schema is given or types are
    inferred. ``origin`` names an optional extra column holding each row's source file.
    """
    reader = DelimitedText(spark, path, sep, encoding)
    return reader.table(reader.schema(schema, infer_types), origin)


def scan_table_set(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.txt",
    sep: str = "|",
    schemas: Mapping[str, str] | None = None,
    encoding: str = "utf-8",
) -> dict[str, DataFrame]:
    """Read each matching file in a folder as its own table, keyed by the file's stem.

    Tables not declared in ``schemas`` have string columns. Dotfiles and marker files without an
    extension, such as ``_SUCCESS``, are skipped.
    """
    paths = {
        name.rsplit(".", 1)[0]: files.escape_glob(f"{folder}/{name}")
        for name in files.list_names(spark, folder, hidden=r"\.|_[^.]*\Z")
        if fnmatchcase(name, pattern)
    }

    def scan_table(name: str) -> DataFrame:
        return scan_delimited(
            spark, paths[name], sep, (schemas or {}).get(name), encoding=encoding
        )

    return map_concurrently(spark, scan_table, paths)


def decode_text_content() -> Column:
    """Decode a binary file's ``content`` as text, stripping any byte order mark."""
    return F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", "")


def scan_received_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read the files under a folder, one row per file, in the schema the intake steps expect.

    ``pattern`` matches file names, with ``*`` as a wildcard. ``body`` is the content as text and
    ``workbook`` as bytes; ``form_name`` is the file's stem. An unreadable file fails the job.
    """
    file_name = F.substring_index("file_path", "/", -1)
    name_regex = rf"(?s)\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"
    files_df = read_files(
        list_files(spark, folder).filter(file_name.rlike(name_regex)), folder
    )
    read_error = F.raise_error(F.concat_ws(" ", "file_path", "problem"))
    return files_df.filter(
        F.when(F.col("problem").isNull(), True).otherwise(read_error)
    ).select(
        "file_path",
        F.regexp_replace(file_name, r"\.[^.]*\z", "").alias("form_name"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"),
        decode_text_content().alias("body"),
        F.col("content").alias("workbook"),
    )


def _field_pattern(sep: str) -> str:
    """Build a field regex: an optional quoted part, then anything up to a separator or line end.

    The quantifiers are possessive, so matching needs no backtracking stack and takes linear time.
    """
    return rf'(?:"{QUOTED_TEXT_PATTERN}")?+(?:[^{re.escape(sep)}\r\n]++|\r(?!\n))*+'


def split_fields(record: Column, sep: str) -> Column:
    """Split a record into fields and unquote them. Text after a closing quote is preserved."""
    quoted_pattern = rf'\A"({QUOTED_TEXT_PATTERN})"?'

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, quoted_pattern, "")
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    pattern = F.lit(rf"({_field_pattern(sep)}){re.escape(sep)}")
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(sep)), pattern), unquote
    )
    has_quoted_field = record.startswith('"') | record.contains(f'{sep}"')
    return F.when(has_quoted_field, parsed_fields).otherwise(
        F.split(record, re.escape(sep))
    )


def _split_records(sep: str, skip_lines: int | Column | None) -> Column:
    """Split ``body`` into records, header first. A quoted line break does not end a record."""
    if skip_lines is None:
        text = F.regexp_replace("body", r"\A(?:\r?\n)++", "")
    else:
        text = F.get(
            F.split("body", F.lit("\n"), F.lit(skip_lines) + 1), F.lit(skip_lines)
        )
    field_pattern = _field_pattern(sep)
    record_pattern = (
        rf"(?!\z)({field_pattern}(?:{re.escape(sep)}{field_pattern})*+)(?:\r?\n)*+"
    )
    return F.regexp_extract_all(text, F.lit(record_pattern))


def parse_records(
    files_df: DataFrame,
    sep: str,
    keep_columns: Sequence[str],
    skip_lines: int | Column | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Split each file's ``body`` into rows of ``record_no``, ``header`` and ``fields``.

    The header is the first non-blank line or, with ``skip_lines``, the line after that many. It is
    also emitted as record 0, so that a file without records still reports its columns. Blank lines
    are not counted. ``keep_columns`` are passed through, and each partition is sorted by
    ``cluster_by``.

    Only finding record boundaries needs a whole file in one task. The rest of the work on a large
    file is distributed across tasks.
    """
    # Extract the header inside the generator; otherwise every chunk would carry all the records.
    chunks_expr = f"""inline(transform(
        sequence(0, greatest(size(records) - 1, 0), {RECORDS_PER_CHUNK}),
        n -> struct(n first_no, get(records, 0) header, slice(records, n + 1, {RECORDS_PER_CHUNK}) run)
    ))"""
    chunks_df = (
        files_df.select(*keep_columns, _split_records(sep, skip_lines).alias("records"))
        .selectExpr(*keep_columns, chunks_expr)
        .repartition(*keep_columns, "first_no", F.get("run", 1))
    )
    if cluster_by:
        chunks_df = chunks_df.sortWithinPartitions(cluster_by)
    records_df = chunks_df.withColumn(
        "header", split_fields(F.col("header"), sep)
    ).selectExpr(
        *keep_columns, "header", "first_no", "posexplode_outer(run) AS (n, record)"
    )
    return records_df.filter("record IS NOT NULL").select(
        *keep_columns,
        F.expr("bigint(first_no + n) AS record_no"),
        "header",
        split_fields(F.col("record"), sep).alias("fields"),
    )


def field_named(name: str, header: Column | str = "header") -> Column:
    """Return the ``fields`` value for the first header column called ``name``, or null if none."""
    return F.get("fields", F.array_position(header, name).cast("int") - 1)
