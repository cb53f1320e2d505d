"""Tests for the stream-stream join that builds the sequencing manifest."""

from pyspark.sql import functions as F

from cohortgate.operators.genomes import join_deliveries
from cohortgate.sources.plates import parse_plate_samples
from cohortgate.sources.tables import TrialTables, get_received_files
from cohortgate.streaming import manifest
from cohortgate.streaming.batches import read_parquet_stream
from tests.support import row_multiset, make_df

SAMPLE_SCHEMA = "sample_id string, sample_well string"


class ManifestStreamHarness:
    """Landing directories and Parquet streams for samples and delivery report rows."""

    def __init__(self, folder, samples, report):
        self.folders = f"{folder}/samples", f"{folder}/report"
        self.deliver(samples, report)
        self.streams = [
            read_parquet_stream(df.sparkSession, folder, df.schema)
            for folder, df in zip(self.folders, (samples, report))
        ]

    def deliver(self, *dfs):
        for folder, df in zip(self.folders, dfs):
            df.coalesce(1).write.mode("append").parquet(folder)


def test_join_handles_either_arrival_order_and_keeps_skewed_well_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "LOT_ROWS", 10)

    def make_join_inputs(samples, wells):
        report_rows = [
            {"report_no": report_no, "platekey": well, "delivery_version": "V2"}
            for report_no, well in enumerate(wells)
        ]
        return make_df(spark, SAMPLE_SCHEMA, samples), make_df(
            spark, "delivery_report", report_rows
        )

    skewed_samples = [(f"P{n}_GL", "hot") for n in range(25)]
    first_batch = make_join_inputs(
        [*skewed_samples, ("A_T1", "a"), ("C", "c"), ("N", None)],
        ["hot"] * 35 + ["b", None],
    )
    second_batch = make_join_inputs(
        [skewed_samples[0], ("B_GL", "b"), ("B_GL", "b")],
        ["hot", "a", "a", "elsewhere"],
    )
    assert manifest.crowded_wells(*first_batch) == {"hot": [3, 4]}

    harness = ManifestStreamHarness(tmp_path, *first_batch)
    store_path = f"{tmp_path}/store"
    manifest.track_manifest(
        *harness.streams, store_path, history=first_batch
    ).awaitTermination()
    assert row_multiset(
        manifest.read_current_manifest(spark, store_path)
    ) == row_multiset(join_deliveries(*first_batch))
    harness.deliver(*second_batch)
    manifest.track_manifest(
        *harness.streams, store_path, history=second_batch
    ).awaitTermination()
    combined_dfs = (
        first_df.union(second_df)
        for first_df, second_df in zip(first_batch, second_batch)
    )
    assert row_multiset(
        manifest.read_current_manifest(spark, store_path)
    ) == row_multiset(join_deliveries(*combined_dfs))


def test_new_report_rows_only_read_state_for_their_own_wells(
    spark, medium_dir, tmp_path
):
    data = TrialTables(spark, medium_dir)
    samples_df = parse_plate_samples(get_received_files(data, "plate"))
    report_df = data["delivery_report"]
    latest_df = report_df.orderBy(F.desc("report_no")).limit(20)
    harness = ManifestStreamHarness(
        tmp_path, samples_df, report_df.exceptAll(latest_df)
    )
    trigger = {"processingTime": "0 seconds"}
    query = manifest.track_manifest(*harness.streams, f"{tmp_path}/store", trigger)
    query.processAllAvailable()
    harness.deliver(samples_df.limit(0), latest_df)
    query.processAllAvailable()
    query.stop()
    initial_reads, *incremental_reads = (
        progress.stateOperators[0].customMetrics["rocksdbGetCount"]
        for progress in query.recentProgress
        if progress.numInputRows
    )
    assert 0 < sum(incremental_reads) <= 10 * 20 < initial_reads / 10
