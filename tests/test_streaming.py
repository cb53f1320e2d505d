import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortgate import files
from cohortgate.jobs import streams, streams_sql
from cohortgate.sinks.store import TableStore
from cohortgate.sources.tables import SCHEMAS
from cohortgate.streaming import consent, samples, visits
from cohortgate.streaming.batches import read_parquet_stream
from tests.support import CONSENT_REFUSED, assert_matches_sql, row_multiset, make_df


@pytest.mark.parametrize(
    "name, committed",
    [
        ("stream_consent_state", True),
        ("stream_withdrawal_alerts", False),
        ("stream_gated_visits", True),
        ("stream_entry_quality", True),
        ("stream_entry_quality", False),
        ("stream_plate_intake", True),
        ("stream_sequencing_manifest", False),
        ("stream_sequencing_manifest", True),
        ("stream_delivery_totals", False),
        ("stream_delivery_totals", True),
        ("stream_pair_ready", False),
        ("stream_pair_ready", True),
    ],
)
def test_output_is_exactly_once_after_crash_before_or_after_commit(
    spark, small_dir, tmp_path, monkeypatch, name, committed
):
    job = getattr(streams, name)
    write_json = files.write_json
    # Lower the threshold so that the crashing batch also compacts the stored folders.
    monkeypatch.setattr("cohortgate.sinks.store.FOLD_PARTS", 2)

    # With keyed state, the micro-batch after each input batch only processes its feedback.
    crash_batch = (
        "batch-2"
        if name in ("stream_delivery_totals", "stream_pair_ready")
        else "batch-1"
    )

    def crash_in_second_batch(session, path, state):
        should_crash = "batches" in state and state["batches"][-1] == crash_batch
        if committed or not should_crash:
            write_json(session, path, state)
        if should_crash:
            raise OSError("power cut")

    with monkeypatch.context() as patched:
        patched.setattr(files, "write_json", crash_in_second_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, small_dir, str(tmp_path))
    result = job(spark, small_dir, str(tmp_path))
    assert_matches_sql(result, getattr(streams_sql, name.upper()), small_dir)


@pytest.mark.parametrize(
    "name, growing, rewritten",
    [
        ("stream_consent_state", ["consent_updates"], False),
        ("stream_withdrawal_alerts", ["consent_updates", "visits"], False),
        ("stream_gated_visits", ["visits"], False),
        ("stream_entry_quality", ["visits"], False),
        ("stream_entry_quality", ["visits"], True),
        ("stream_plate_intake", ["inbox_files"], False),
        ("stream_delivery_totals", ["delivery_report"], False),
        ("stream_pair_ready", ["delivery_report"], False),
    ],
)
def test_rerun_processes_new_rows_incrementally(
    spark, small_dir, tmp_path, name, growing, rewritten
):
    job = getattr(streams, name)
    data_dir = tmp_path / "data"
    full_tables = {
        table: pq.read_table(f"{small_dir}/{table}.parquet") for table in growing
    }
    for table, rows in full_tables.items():
        (data_dir / f"{table}.parquet").mkdir(parents=True)
        pq.write_table(rows[: len(rows) // 2], data_dir / f"{table}.parquet/first")
    for table in SCHEMAS.keys() - full_tables.keys():
        shutil.copy(f"{small_dir}/{table}.parquet", data_dir)
    job(spark, str(data_dir), f"{tmp_path}/out")
    for table, rows in full_tables.items():
        new_rows, file_name = (
            (rows, "first") if rewritten else (rows[len(rows) // 2 :], "second")
        )
        pq.write_table(new_rows, data_dir / f"{table}.parquet/{file_name}")
    job(spark, str(data_dir), f"{tmp_path}/out")
    result = job(spark, str(data_dir), f"{tmp_path}/out")
    assert_matches_sql(result, getattr(streams_sql, name.upper()), small_dir)
    assert len(TableStore(spark, f"{tmp_path}/out").batches) <= 2


def _make_history_rows(spark, table, start, stop):
    """Generate rows with the table's schema, in arrival order and numbered from ``start``."""
    timestamp_expr = "timestamp_ntz'2012-01-01' + make_interval(0, 0, 0, 0, 0, 10 * id)"
    column_exprs = {
        **dict.fromkeys(
            ["visit_id", "update_id", "consent_id", "report_no", "bam_size"], "id"
        ),
        **dict.fromkeys(["entered_at", "changed_at", "delivery_date"], timestamp_expr),
        **dict.fromkeys(
            ["platekey", "sample_well"], "printf('LP%07d-DNA_%02d', id DIV 96, id % 96)"
        ),
        **dict.fromkeys(["trial", "deliveryid", "path"], "'T'"),
        "patientid": "md5(string(id DIV 2))",
        "patno": "1",
    }
    fields = make_df(spark, table, []).dtypes
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) {name}"
        for name, dtype in fields
    )
    return spark.range(start, stop, numPartitions=1).selectExpr(*columns)


@pytest.mark.parametrize("job", ["release", "consent", "alerts"])
def test_small_batch_bytes_read_do_not_scale_with_history_size(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    statistics = (
        session._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    links = make_df(session, "trial_links", [(1, "T", "N")])

    def measure_bytes_read(size):
        path = f"{tmp_path}/{size}/store"
        empty_stream = TableStreamHarness(
            session, tmp_path / f"quiet{size}", "consent_updates"
        ).stream
        forms = make_df(session, "consent_manifest", [])
        table, start_query = {
            "release": ("visits", lambda df: visits.release_visits(df, links, path)),
            "consent": (
                "consent_updates",
                lambda df: consent.track_consent(df, forms, path),
            ),
            "alerts": (
                "visits",
                lambda df: consent.monitor_withdrawals(empty_stream, df, links, path),
            ),
        }[job]
        source = TableStreamHarness(session, tmp_path / str(size), table)
        late_df = _make_history_rows(session, table, 5, 6)
        recent_df = _make_history_rows(session, table, size - 9, size + 9)
        for batch_df in (
            _make_history_rows(session, table, 0, size),
            late_df.union(recent_df),
        ):
            batch_df.write.mode("append").parquet(source.folder)
            bytes_before = statistics.get("file").getLong("bytesRead")
            start_query(source.stream).awaitTermination()
        return statistics.get("file").getLong("bytesRead") - bytes_before

    assert measure_bytes_read(400_000) < 1.3 * measure_bytes_read(100_000)


@pytest.mark.parametrize("job", ["totals", "pairs"])
def test_multi_plate_batch_cost_does_not_scale_with_history_size(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    statistics = (
        session._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )

    def measure_cost(size):
        path = f"{tmp_path}/{size}/store"
        trigger = {"processingTime": "0 seconds"}
        source = TableStreamHarness(session, tmp_path / str(size), "delivery_report")
        history_df = _make_history_rows(session, "delivery_report", 0, size)
        updates_df = history_df.filter(f"report_no % {size // 500} = 0").withColumn(
            "report_no", history_df.report_no + size
        )
        history_df.write.mode("append").parquet(source.folder)
        manifest = _make_history_rows(session, "sequencing_manifest", 0, size)
        query = {
            "totals": lambda: samples.track_delivery_totals(
                source.stream, path, trigger
            ),
            "pairs": lambda: samples.track_completed_pairs(
                source.stream, manifest, path, trigger
            ),
        }[job]()
        query.processAllAvailable()
        last_batch_id = query.lastProgress.batchId
        bytes_before = statistics.get("file").getLong("bytesRead")
        updates_df.write.mode("append").parquet(source.folder)
        query.processAllAvailable()
        query.stop()
        new_progress = [
            progress
            for progress in query.recentProgress
            if progress.batchId > last_batch_id
        ]
        lookups = sum(
            progress.stateOperators[0].customMetrics["rocksdbGetCount"]
            for progress in new_progress
        )
        return statistics.get("file").getLong("bytesRead") - bytes_before, lookups

    (small_bytes, small_lookups), (large_bytes, large_lookups) = measure_cost(
        100_000
    ), measure_cost(400_000)
    assert (
        large_bytes < 1.3 * small_bytes and 0 < large_lookups == small_lookups < 5_000
    )


def _make_report_line(report_no, well, day, **fields):
    base_fields = {
        "report_no": report_no,
        "platekey": well,
        "delivery_date": date(2020, 1, day),
    }
    return {**base_fields, "deliveryid": "D", "path": "/run", **fields}


def test_out_of_order_delivery_updates_are_deduplicated_to_latest_report(
    spark, tmp_path
):
    report_source = TableStreamHarness(spark, tmp_path, "delivery_report")
    path = f"{tmp_path}/store"
    rate_limited_stream = spark.readStream.load(
        report_source.folder,
        "parquet",
        SCHEMAS[report_source.table],
        maxFilesPerTrigger=1,
    )
    for report_nos in ([2, 3], [9, 5], [1], [7]):
        lines = [
            _make_report_line(n, "W", n, status=f"s{n}", bam_size=n) for n in report_nos
        ]
        make_df(spark, report_source.table, lines).coalesce(1).write.mode(
            "append"
        ).parquet(report_source.folder)
    samples.track_delivery_totals(rate_limited_stream, path).awaitTermination()
    assert row_multiset(samples.delivery_totals(spark, path)) == row_multiset(
        [(date(2020, 1, 6), None, "s9", 1, 9)]
    )
    with pytest.raises(ValueError, match="processingTime"):
        samples.track_delivery_totals(
            report_source.stream, path, {"availableNow": True}
        )


def test_well_exceeding_state_limit_completes_pairs_for_all_patients(spark, tmp_path):
    patients = [f"P{n}" for n in range(samples.MAX_SAMPLES_IN_STATE + 1)]
    rows = [(patient, "crowded", f"{patient}_T1") for patient in patients]
    rows += [
        (p, f"own {p}", f"{p}_GL", "D", date(2020, 1, 5), "/run") for p in patients[1:]
    ]
    manifest = make_df(spark, "sequencing_manifest", [*rows, ("P0", "own", "P0_GL")])
    report_source = TableStreamHarness(spark, tmp_path, "delivery_report")
    path = f"{tmp_path}/store"
    for lines in (
        [_make_report_line(1, "crowded", 9)],
        [_make_report_line(2, "crowded", 2), _make_report_line(3, "own", 5)],
    ):
        report_source.deliver(*lines)
        samples.track_completed_pairs(
            report_source.stream, manifest, path
        ).awaitTermination()
    expected_dates = [date(2020, 1, day) for day in (5, 2, 5)]
    assert row_multiset(samples.ready_pairs(spark, path)) == row_multiset(
        (patient, *expected_dates) for patient in patients
    )


class TableStreamHarness:
    """A landing folder for one table and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = str(folder / table)
        self.table = table
        files.make_folder(spark, self.folder)
        self.stream = read_parquet_stream(spark, self.folder, SCHEMAS[table])

    def deliver(self, *rows):
        make_df(self.spark, self.table, rows).write.mode("append").parquet(self.folder)


def _make_visit(visit_id, entered_at, patno=1):
    return {
        "visit_id": visit_id,
        "entered_at": entered_at,
        "trial": "T",
        "patno": patno,
    }


def test_alert_window_is_inclusive_regardless_of_arrival_order(spark, tmp_path):
    update_source = TableStreamHarness(spark, tmp_path, "consent_updates")
    visit_source = TableStreamHarness(spark, tmp_path, "visits")
    links = make_df(spark, "trial_links", [(1, "T", "N")] * 2)
    path = f"{tmp_path}/store"
    start = datetime(2019, 1, 31, 23, 59, 59, 999_999)
    epsilon = timedelta(microseconds=1)
    end = start + timedelta(days=30)
    withdrawal = {
        "update_id": 1,
        "changed_at": start,
        "deleted": False,
        "trial": "T",
        "trialno": "N",
        **CONSENT_REFUSED,
    }

    visit_source.deliver(_make_visit(1, start - epsilon), _make_visit(2, end))
    for late_visits in (
        [_make_visit(2, end)],
        [_make_visit(3, start), _make_visit(4, end + epsilon)],
        [],
    ):
        consent.monitor_withdrawals(
            update_source.stream, visit_source.stream, links, path
        ).awaitTermination()
        update_source.deliver(withdrawal)
        visit_source.deliver(*late_visits)
    assert row_multiset(
        consent.withdrawal_alerts(spark, path).select("visit_id")
    ) == row_multiset([(2,), (3,)])


def test_release_visits_deduplicates_and_quarantines_null_keys(spark, tmp_path):
    visit_source = TableStreamHarness(spark, tmp_path, "visits")
    path = f"{tmp_path}/store"
    cohort = make_df(spark, "trial string, patno long", [("T", 1)])
    early = datetime(2012, 1, 1)
    late = datetime(2019, 1, 1)
    batches = [
        [_make_visit(1, late), _make_visit(2, late, None)],
        [_make_visit(1, early), _make_visit(3, late, 2)],
    ]
    for batch in batches * 2:
        visit_source.deliver(*batch)
        visits.release_visits(visit_source.stream, cohort, path).awaitTermination()
    released_df = visits.read_released_visits(spark, path)
    assert row_multiset(released_df.select("visit_id", "entered_at")) == row_multiset(
        [(1, early), (1, late)]
    )
    assert all("/trial_folder=T/" in file for file in released_df.inputFiles())
    assert row_multiset(
        TableStore(spark, path).read("quarantine").select("visit_id")
    ) == row_multiset([(2,)])


def test_release_visits_supports_trial_names_invalid_in_partition_paths(
    spark, tmp_path
):
    trials = ["", "a\0b", "é/..", "x" * 300]
    visit_source = TableStreamHarness(spark, tmp_path, "visits")
    path = f"{tmp_path}/store"
    visit_source.deliver(
        *((n, 1, trial, None, datetime(2019, 1, 1)) for n, trial in enumerate(trials))
    )
    cohort = make_df(
        spark, "trial string, patno long", [(trial, 1) for trial in trials]
    )
    visits.release_visits(visit_source.stream, cohort, path).awaitTermination()
    assert row_multiset(
        visits.read_released_visits(spark, path).select("trial", "patno")
    ) == row_multiset(cohort)


def test_entry_quality_limits_state_partitions_without_changing_session_conf(
    spark, settings, small_dir, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "500"})
    streams.stream_entry_quality(spark, small_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
