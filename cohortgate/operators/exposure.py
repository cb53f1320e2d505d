"""Audit queries for identifying fields using column lineage rather than output column names."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.operators.lineage import UNTRACED, Source, Use, trace
from cohortgate.operators.tablesets import (
    TableSet,
    create_literal_df,
    union_with_table_name,
)

_AUDIT_SCHEMA = """extract_name string, column_no int, column_name string, sources array<string>,
    exposed boolean, releasable boolean, exposed_sources array<string>"""


class ExposedFieldError(ValueError):
    """Raised when an extract would expose an identifying field."""


@dataclass(frozen=True)
class FieldPolicy:
    """Fields that released columns must not use at all, or may use only to derive a year.

    Names match case-insensitively, in any table and at any nesting depth. A source that cannot be
    traced to an input table could contain anything, so it is always forbidden.
    """

    denied: Collection[str] = ()
    year_only: Collection[str] = ()

    def forbids(self, source: Source) -> bool:
        forbidden_fields = (
            self.denied if source.use is Use.YEAR else (*self.denied, *self.year_only)
        )
        source_names = {name.lower() for name in source.names}
        return source.table == UNTRACED or any(
            name.lower() in source_names for name in forbidden_fields
        )


def _format_sources(sources: Iterable[Source]) -> list[str]:
    return sorted(set(map(str, sources)))


class ExtractAudit:
    """Audit of extracts against a policy. Only query plans are read unless values are counted."""

    def __init__(self, spark: SparkSession, extracts: TableSet, policy: FieldPolicy):
        self._spark, self._extracts = spark, extracts
        self._columns, self._conditions = [], []
        for name, df in extracts.items():
            lineage = trace(df)
            exposed = [
                _format_sources(filter(policy.forbids, sources))
                for _, sources in lineage.columns
            ]
            self._columns += [
                {
                    "extract_name": name,
                    "column_no": index + 1,
                    "column_name": column,
                    "sources": _format_sources(sources),
                    "exposed": bool(exposed[index]),
                    "releasable": not any(exposed),
                    "exposed_sources": exposed[index],
                }
                for index, (column, sources) in enumerate(lineage.columns)
            ]
            self._conditions += [
                {"extract_name": name, "source": source}
                for source in _format_sources(
                    filter(policy.forbids, lineage.row_conditions)
                )
            ]

    def columns(self) -> DataFrame:
        """Return each column's ``sources`` and ``exposed`` flag, and its extract's ``releasable``."""
        return create_literal_df(self._spark, self._columns, _AUDIT_SCHEMA)

    def findings(self) -> DataFrame:
        """Return the exposed columns, with all their sources and those that violate the policy."""
        exposed = self.columns().filter("exposed")
        return exposed.select(
            "extract_name", "column_name", "sources", "exposed_sources"
        )

    def row_conditions(self) -> DataFrame:
        """Return the identifying fields that each extract uses to filter, join, group or sort.

        These expose no values and don't block a release, but they should be reviewed manually.
        """
        return create_literal_df(
            self._spark, self._conditions, "extract_name string, source string"
        )

    def counted_columns(self) -> DataFrame:
        """Return :meth:`columns` with the non-null count ``n_values``, in one pass per extract."""
        if not self._extracts:
            return self.columns().withColumn("n_values", F.lit(0).cast("long"))

        def count_non_nulls(df: DataFrame) -> DataFrame:
            positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
            return positional_df.agg(
                F.array(*map(F.count, positional_df.columns)).alias("counts")
            )

        counts_by_extract = {
            name: count_non_nulls(df) for name, df in self._extracts.items()
        }
        return (
            self.columns()
            .join(
                union_with_table_name(counts_by_extract, "extract_name"), "extract_name"
            )
            .selectExpr(
                "* EXCEPT (counts)", "element_at(counts, column_no) AS n_values"
            )
        )

    def refuse_exposed(self) -> None:
        """Raise :class:`ExposedFieldError` listing every exposed column, if there are any."""
        violations = [
            f"{row['extract_name']}.{row['column_name']} uses {', '.join(row['exposed_sources'])}"
            for row in self._columns
            if row["exposed"]
        ]
        if violations:
            raise ExposedFieldError("; ".join(violations))
