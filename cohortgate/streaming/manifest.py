"""Maintain the sequencing manifest incrementally from streams of plate samples and report lines.

Either side may arrive first, with unbounded delay, so both are buffered by well in the RocksDB
state of a stream-stream join. Each batch looks up only its own wells and stores only its new rows.

A skewed well, such as a placeholder with many rows on either side, would overload one state store.
Its samples and report lines are therefore salted into buckets (``lots``), and each pair of buckets
becomes a separate join key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortgate import files
from cohortgate.functions.columns import quoted
from cohortgate.functions.identifiers import genome_build, patient_from_sample
from cohortgate.operators.genomes import DELIVERY_FIELDS, MANIFEST_FIELDS, SAMPLE_FIELDS
from cohortgate.operators.joins import drop_members, aggregate_by_key
from cohortgate.operators.tablesets import union_by_name
from cohortgate.sinks.store import Transaction, TableStore
from cohortgate.sources.tables import SCHEMAS
from cohortgate.streaming.batches import Trigger, start_foreach_batch, starting_with
from cohortgate.streaming.keyed import ROCKSDB_SETTINGS
from cohortgate.workspace import discard, materialize

# Maximum number of salt buckets per join side, and minimum target row count per bucket.
MOST_LOTS, LOT_ROWS = 256, 10_000

# Maps each well to its number of salt buckets for samples and for report lines.
SaltBuckets = Mapping[str, Sequence[int]]

_SAMPLES, _LINES = _SIDES = 0, 1
# This state format keeps both join sides of a partition in one state store instead of four.
_JOIN_STATE = {**ROCKSDB_SETTINGS, "spark.sql.streaming.join.stateFormatVersion": "3"}
_ROWS = "manifest_rows"


def crowded_wells(samples: DataFrame, report: DataFrame) -> SaltBuckets:
    """Return salt bucket counts for the skewed wells in two stored tables.

    Each side has fewer than ``MOST_LOTS`` skewed wells.
    """
    wells = samples.selectExpr("sample_well", f"{_SAMPLES} AS side").union(
        report.selectExpr("platekey", str(_LINES))
    )
    count_exprs = (
        F.count_if(F.col("side") == side).alias(f"n_{side}") for side in _SIDES
    )
    well_counts = materialize(aggregate_by_key(wells, "sample_well", *count_exprs))
    totals = well_counts.selectExpr(
        *(f"coalesce(sum(n_{side}), 0)" for side in _SIDES)
    ).first()
    lots = (
        F.col(f"n_{side}") / max(totals[side] / MOST_LOTS, LOT_ROWS) for side in _SIDES
    )
    lots = F.array(*(F.greatest(F.ceil(count), F.lit(1)) for count in lots)).alias(
        "lots"
    )
    skewed_wells = dict(
        well_counts.select("sample_well", lots).filter("array_max(lots) > 1").collect()
    )
    discard(well_counts)
    return skewed_wells


def _salt_and_replicate(
    rows: DataFrame, side: int, lots: SaltBuckets, columns: Sequence[str]
) -> DataFrame:
    """Hash each row to one salt bucket on its side and replicate it across the other side's."""

    def bucket_count(join_side: int) -> Column:
        map_entries = (
            F.lit(item) for well in lots for item in (well, lots[well][join_side])
        )
        buckets_by_well = F.create_map(*map_entries).cast("map<string, int>")
        return F.coalesce(
            F.try_element_at(buckets_by_well, F.col("sample_well")), F.lit(1)
        )

    salt = F.pmod(F.hash(*map(quoted, rows.columns)), bucket_count(side)).alias(
        f"lot_{side}"
    )
    other_salts = F.explode(F.sequence(F.lit(0), bucket_count(1 - side) - 1)).alias(
        f"lot_{1 - side}"
    )
    return rows.select(*columns, salt, other_salts)


def track_manifest(
    samples: DataFrame,
    report: DataFrame,
    path: str,
    trigger: Trigger = None,
    history: tuple[DataFrame, DataFrame] | None = None,
) -> StreamingQuery:
    """Maintain the result of :func:`cohortgate.operators.genomes.join_deliveries` for two streams.

    ``history`` holds the stored samples and report lines used to detect skewed wells. It is read
    only on the first start, because the state's join keys must not change. A well that becomes
    skewed later slows down one task, but its state stays on disk.
    """
    spark = samples.sparkSession
    lots_path = f"{path}/lots.json"
    if not files.exists(spark, lots_path):
        files.write_json(spark, lots_path, crowded_wells(*history) if history else {})
    lots = files.read_json(spark, lots_path)
    plate_samples = samples.withColumn("patientid", patient_from_sample("sample_id"))
    report_lines = report.withColumn("sample_well", F.col("platekey"))
    matched = _salt_and_replicate(plate_samples, _SAMPLES, lots, SAMPLE_FIELDS).join(
        _salt_and_replicate(
            report_lines, _LINES, lots, ["sample_well", *DELIVERY_FIELDS]
        ),
        ["sample_well", *(f"lot_{side}" for side in _SIDES)],
    )
    delivered = matched.selectExpr(
        *SAMPLE_FIELDS, *DELIVERY_FIELDS, "true AS delivered"
    )
    updates = union_by_name(
        [delivered, plate_samples.selectExpr(*SAMPLE_FIELDS, "false AS delivered")]
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(_ROWS, batch.withColumn("build", genome_build()))
        txn.fold(_ROWS)

    with starting_with(spark, _JOIN_STATE):
        return start_foreach_batch(updates, path, process_batch, trigger)


def read_current_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest written by :func:`track_manifest`.

    Each sample appears once per matching report line, or once if it has no match.
    """
    schema = f"{SCHEMAS['sequencing_manifest']}, delivered boolean"
    rows = TableStore(spark, path).read(_ROWS, schema)
    delivered = rows.filter("delivered")
    undelivered = drop_members(rows.filter("NOT delivered"), delivered, "sample_well")
    return delivered.union(undelivered).select(*MANIFEST_FIELDS)
