"""Streaming jobs that track plate registrations and genome deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortgate.functions.identifiers import genome_build, is_germline
from cohortgate.operators.joins import (
    drop_members,
    keep_members,
    get_latest_per_key,
    aggregate_by_key,
)
from cohortgate.operators.tablesets import union_by_name
from cohortgate.sinks.store import Transaction, TableStore
from cohortgate.sources.plates import parse_plate_samples
from cohortgate.streaming.batches import Trigger, start_foreach_batch
from cohortgate.streaming.keyed import StateFeedback, start_stateful_aggregation
from cohortgate.workspace import discard, materialize, run_concurrently

# Maximum samples kept in state per well. Samples of skewed wells are stored in a table instead.
MAX_SAMPLES_IN_STATE = 16

_REGISTRY_SCHEMA = """sample_well string, sample_id string, file_path string, received_at timestamp_ntz,
    n_files bigint"""
_TOTALS_SCHEMA = "week_start date, build string, status string, n_deliveries bigint, total_bytes bigint"
_DATES_SCHEMA = "patientid string, germline_date date, tumour_date date"
_WELLS_SCHEMA = (
    "sample_well string, samples array<struct<patientid string, germline boolean>>"
)
_TOTALS_GROUP_KEY = ("week_start", "build", "status")
_DELIVERY_KEY = ["platekey", "deliveryid"]
_PAIRED_CONDITION = "germline_date IS NOT NULL AND tumour_date IS NOT NULL"


def _get_latest_registrations(bookings: DataFrame) -> DataFrame:
    order_by = ["received_at", "file_path", "sample_id"]
    return get_latest_per_key(
        bookings, "sample_well", order_by, n_files=F.sum("n_files")
    )


def register_plates(
    plates: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert each well's sample from its latest plate file. Each file must arrive exactly once."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        registrations = batch.groupBy("sample_well", "file_path", "received_at").agg(
            F.max("sample_id").alias("sample_id"), F.expr("1L AS n_files")
        )
        txn.merge("register", registrations, _get_latest_registrations)

    return start_foreach_batch(
        parse_plate_samples(plates, ["file_path", "received_at"]),
        path,
        process_batch,
        trigger,
    )


def plate_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the wells written by :func:`register_plates`, with the file count for each well."""
    registry = TableStore(spark, path).read_merged(
        "register", _get_latest_registrations, _REGISTRY_SCHEMA
    )
    return registry.select(
        "sample_well", "sample_id", "file_path", "received_at", "n_files"
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_TOTALS_GROUP_KEY).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def track_delivery_totals(
    report: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain weekly delivery totals per build and status, retracting superseded report lines.

    The state holds two report lines per delivery: the latest one (``stated``) and the one included
    in the totals (``counted``). When they differ, the first is added and the second is retracted.
    """
    report_line = F.struct(
        "report_no",
        F.trunc("delivery_date", "week").alias("week_start"),
        genome_build().alias("build"),
        "status",
        "bam_size",
    )
    deliveries = report.dropna(subset=_DELIVERY_KEY).select(
        *_DELIVERY_KEY, report_line.alias("stated")
    )
    feedback = StateFeedback(
        report.sparkSession, path, deliveries.toDF(*_DELIVERY_KEY, "counted").schema
    )
    state = (
        union_by_name([deliveries, feedback.stream])
        .groupBy(*_DELIVERY_KEY)
        .agg(F.max("stated").alias("stated"), F.max("counted").alias("counted"))
    )

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        deltas = (
            updates.selectExpr(
                "stack(2, counted, -1L, stated, 1L) AS (line, n_deliveries)"
            )
            .filter("line IS NOT NULL")
            .selectExpr(
                *(f"line.{name}" for name in _TOTALS_GROUP_KEY),
                "n_deliveries",
                "n_deliveries * coalesce(line.bam_size, 0) AS total_bytes",
            )
        )
        run_concurrently(
            txn.store.spark,
            lambda: txn.merge("totals", deltas, _sum_totals),
            lambda: feedback.send(
                updates.selectExpr(*_DELIVERY_KEY, "stated AS counted")
            ),
        )

    return start_stateful_aggregation(
        state, "NOT stated <=> counted", path, process_batch, trigger
    )


def delivery_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals written by :func:`track_delivery_totals`."""
    return (
        TableStore(spark, path)
        .read_merged("totals", _sum_totals, _TOTALS_SCHEMA)
        .filter("n_deliveries > 0")
    )


def _get_earliest_dates(dates: DataFrame) -> DataFrame:
    return dates.groupBy("patientid").agg(
        F.min("germline_date").alias("germline_date"),
        F.min("tumour_date").alias("tumour_date"),
    )


def _split_dates_by_sample_type(deliveries: DataFrame) -> DataFrame:
    return deliveries.selectExpr(
        "patientid",
        "IF(germline, delivery_date, NULL) AS germline_date",
        "IF(germline, NULL, delivery_date) AS tumour_date",
    )


def _seed_pair_state(
    txn: Transaction, manifest: DataFrame, feedback: StateFeedback
) -> None:
    """Seed the state with the wells and known delivery dates of patients who have no pair yet."""
    manifest_samples = manifest.filter("patientid IS NOT NULL").select(
        "sample_well",
        "patientid",
        is_germline().alias("germline"),
        F.expr("IF(path IS NULL, NULL, delivery_date) AS delivery_date"),
    )
    unpaired = materialize(
        _get_earliest_dates(_split_dates_by_sample_type(manifest_samples)).filter(
            f"NOT ({_PAIRED_CONDITION})"
        )
    )
    distinct_samples = manifest_samples.drop("delivery_date").distinct()
    samples = materialize(
        keep_members(distinct_samples, unpaired, "patientid", unique=True)
    )
    skewed_wells = aggregate_by_key(
        samples, "sample_well", F.count("*").alias("n")
    ).filter(F.col("n") > MAX_SAMPLES_IN_STATE)
    skewed_wells = txn.append(
        "crowded_wells", keep_members(samples, skewed_wells, "sample_well")
    )
    sample_list = F.collect_list(F.struct("patientid", "germline")).alias("samples")
    wells = aggregate_by_key(
        drop_members(samples, skewed_wells, "sample_well"), "sample_well", sample_list
    )
    # An empty sample list marks a well as skewed.
    skew_markers = skewed_wells.select(
        "sample_well", F.array().alias("samples")
    ).distinct()
    feedback.send(union_by_name([wells.union(skew_markers), unpaired.dropna(thresh=2)]))
    discard(unpaired, samples)


def track_completed_pairs(
    report: DataFrame, manifest: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Track the patients whose germline and tumour pair is completed by the report stream.

    Pairs already complete in the manifest are not emitted. A late report line can still move an
    emitted patient's dates earlier. The manifest is read only on the first start. After that, the
    state holds each well's samples and earliest delivery date, and each patient's earliest germline
    and tumour dates. A report line updates its well, which propagates the date to its patients.
    """
    store = TableStore(report.sparkSession, path)
    feedback = StateFeedback(
        report.sparkSession, path, f"{_WELLS_SCHEMA}, {_DATES_SCHEMA}"
    )
    if not store.version:
        with store.change("manifest") as txn:
            _seed_pair_state(txn, manifest, feedback)
    deliveries = report.dropna(subset=["platekey", "path", "delivery_date"])
    date_columns = ("delivery_date", "germline_date", "tumour_date")
    state = (
        union_by_name(
            [
                deliveries.selectExpr("platekey AS sample_well", "delivery_date"),
                feedback.stream,
            ]
        )
        .groupBy("sample_well", "patientid")
        .agg(
            F.max("samples").alias("samples"),
            *(F.min(name).alias(name) for name in date_columns),
        )
    )

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        wells = updates.filter("samples IS NOT NULL")
        skewed_wells = wells.filter("size(samples) = 0").select(
            "sample_well", "delivery_date"
        )
        delivered_samples = union_by_name(
            [
                wells.selectExpr("inline(samples)", "delivery_date"),
                txn.store.read("crowded_wells").join(skewed_wells, "sample_well"),
            ]
        )
        n_wells, n_updates = updates.selectExpr("count(samples)", "count(*)").first()
        if n_wells:
            feedback.send(_split_dates_by_sample_type(delivered_samples))
        if n_wells < n_updates:
            txn.merge("ready", updates.filter(_PAIRED_CONDITION), _get_earliest_dates)

    condition = (
        f"samples IS NOT NULL AND delivery_date IS NOT NULL OR {_PAIRED_CONDITION}"
    )
    return start_stateful_aggregation(state, condition, path, process_batch, trigger)


def ready_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the patients emitted by :func:`track_completed_pairs`, with pair completion dates."""
    pairs = TableStore(spark, path).read_merged(
        "ready", _get_earliest_dates, _DATES_SCHEMA
    )
    return pairs.withColumn("ready_date", F.greatest("germline_date", "tumour_date"))
