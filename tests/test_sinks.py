from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.operators.profiling import table_dims
from cohortgate.plans.release import finalize_export
from cohortgate.sinks import snapshots, text
from cohortgate.sinks.ordered import write_sorted
from cohortgate.sinks.resumable import is_complete
from cohortgate.sinks.store import TableStore
from cohortgate.sources.released import scan_release, scan_released_table
from tests.support import row_multiset, make_df, read_file_lines


def test_release_format_is_unquoted_and_untrimmed(spark, tmp_path):
    rows = [
        ("#1", 1e10, True, date(2011, 3, 15), ' "a"\\\0 '),
        (None, float("nan"), None, None, "a\tb\r\nc"),
        ("", 0.00004, False, None, None),
    ]
    df = make_df(
        spark, "`a.b` string, n double, ok boolean, day date, note string", rows
    )
    write_stats = text.write_release_tsv(df.coalesce(1), f"{tmp_path}/t")
    assert write_stats == (3, 5, 1)
    assert read_file_lines(tmp_path / "t") == [
        [
            "a.b\tn\tok\tday\tnote",
            '#1\t10000000000\tTRUE\t2011-03-15\t "a"\\\0 ',
            "\t\t\t\ta b  c",
            "\t0.00004\tFALSE\t\t",
        ]
    ]
    with pytest.raises(ValueError, match="separators"):
        text.write_release_tsv(df, f"{tmp_path}/strict", replace_separators=False)
    assert not (tmp_path / "strict").exists()


@pytest.mark.parametrize("schema", ["a string, b string", "a string"])
def test_blank_rows_round_trip(spark, tmp_path, schema):
    df = make_df(spark, schema, [(None, None), (" ", None), ('"', "x"), (None, None)])
    text.write_release_tsv(df.repartition(6), f"{tmp_path}/t")
    assert row_multiset(scan_released_table(spark, f"{tmp_path}/t")) == row_multiset(df)


@pytest.mark.parametrize(
    "kept", ["id < 0", "id >= 2"], ids=["no rows", "empty first partition"]
)
def test_every_file_starts_with_a_one_line_header(spark, tmp_path, kept):
    df = spark.range(0, 4, 1, 4).filter(kept).toDF("a\tb\n")
    text.write_release_tsv(df, f"{tmp_path}/t")
    assert {lines[0] for lines in read_file_lines(tmp_path / "t")} == {"a b "}
    assert scan_released_table(spark, f"{tmp_path}/t").count() == df.count()


def test_scan_release_reads_single_file_tables(spark, tmp_path):
    (tmp_path / "rand.txt").write_bytes(b'TrialNo\tx\r\n"1\t\r\n')
    assert {
        name: row_multiset(df)
        for name, df in scan_release(spark, str(tmp_path)).items()
    } == {"rand": row_multiset([('"1', None)])}


def test_audit_format_distinguishes_null_from_text(spark, tmp_path):
    rows = [(1, "NA", True), (None, None, None), (3, 'a"b\\\n', False), (4, "", None)]
    text.write_audit_tsv(
        make_df(spark, "id long, t string, ok boolean", rows).coalesce(1),
        f"{tmp_path}/t",
    )
    assert read_file_lines(tmp_path / "t") == [
        [
            '"id"\t"t"\t"ok"',
            '1\t"NA"\tTRUE',
            "NA\tNA\tNA",
            '3\t"a\\"b\\ "\tFALSE',
            '4\t""\tNA',
        ]
    ]


def test_write_sorted_orders_rows_and_spreads_duplicates_across_files(spark, tmp_path):
    spark.range(0, 900, 1, 4).selectExpr("IF(id < 600, 700, id) AS k").write.parquet(
        f"{tmp_path}/in"
    )
    df = spark.read.parquet(f"{tmp_path}/in")
    numbered_df = write_sorted(
        df, f"{tmp_path}/t", ["k", "_metadata.row_index"], n_files=12
    )
    expected = sorted([700] * 600 + list(range(600, 900)))
    assert row_multiset(numbered_df) == row_multiset(enumerate(expected, 1))
    parts = [
        pq.read_table(path)["k"].to_pylist()
        for path in sorted(tmp_path.glob("t/part-*"))
    ]
    assert sum(parts, []) == expected and max(map(len, parts)) < 300


def test_tsv_part_files_preserve_sort_order(spark, tmp_path):
    df = spark.range(500).selectExpr("id * 7919 % 100 AS k", "0 AS v")
    text.write_release_tsv(
        df.repartitionByRange(12, "k").sortWithinPartitions("k"), f"{tmp_path}/t"
    )
    lines_per_file = read_file_lines(tmp_path / "t")
    assert len(lines_per_file) == 12
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        f"{n // 5}\t0" for n in range(500)
    ]


@pytest.mark.parametrize(
    "damage", [None, "lost line", "extra field", "lost table", "stray table"]
)
def test_export_is_marked_complete_only_if_verification_passes(spark, tmp_path, damage):
    df = spark.range(0, 6, 1, 2).selectExpr("id", "'x' AS v")
    for name in ("a", "_b é/1+1"):
        text.write_release_tsv(
            df, f"{tmp_path}/tables/{files.encode_folder_name(name)}"
        )
    expected = {"a": df, "_b é/1+1": df}
    if damage == "lost line":
        expected["a"] = df.union(df.limit(1))
    elif damage == "extra field":
        (tmp_path / "tables/a/extra.txt").write_text("id\tv\tw\n")
    elif damage == "lost table":
        expected["c"] = df
    elif damage == "stray table":
        del expected["a"]
    report = finalize_export(str(tmp_path), table_dims(expected))
    assert report.filter("NOT ok").count() == (damage is not None)
    assert is_complete(spark, str(tmp_path)) == (damage is None)


def test_snapshot_write_is_atomic_and_preserves_types(spark, tmp_path):
    df = make_df(spark, "`a b` date, n long", [(date(2011, 3, 15), 2**60)])
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("stopped")).cast("int").alias("x")
    )
    with pytest.raises(Exception, match="stopped"):
        snapshots.write_snapshot(spark, {"t/1": df, "u": failing_df}, f"{tmp_path}/s")
    assert not (tmp_path / "s").exists()
    snapshots.write_snapshot(spark, {"t/1": df}, f"{tmp_path}/s")
    reloaded_df = snapshots.read_snapshot(spark, f"{tmp_path}/s")["t/1"]
    assert reloaded_df.dtypes == df.dtypes and row_multiset(
        reloaded_df
    ) == row_multiset(df)
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(spark, {}, f"{tmp_path}/s")


def test_interrupted_batch_leaves_last_committed_version_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change("first") as txn:
        txn.append("t", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.change("second") as txn:
        txn.replace("t", spark.range(5))
        raise KeyboardInterrupt
    reopened = TableStore(spark, str(tmp_path))
    assert reopened.batches == ["first"] and reopened.read("t").count() == 2
    assert [Path(folder).exists() for folder in reopened.superseded()] == [True]
    with pytest.raises(ValueError, match="already applied"), reopened.change("first"):
        pass


def test_automatic_and_explicit_compaction_preserve_merged_table(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    monkeypatch.setattr("cohortgate.sinks.store.FOLD_PARTS", 2)
    batch_df = make_df(spark, "k int, n long", [(1, 1), (1, 1)])
    for version, n_parts in enumerate([1, 1, 2, 1, 2, 1, 2], 1):
        store = TableStore(spark, str(tmp_path))
        with store.change(str(version)) as txn:
            txn.merge("t", batch_df, sum_by_key, compact=version == 6)
        assert (store.version, store.read("t").count()) == (version, n_parts)
        assert row_multiset(store.read_merged("t", sum_by_key)) == row_multiset(
            [(1, 2 * version)]
        )
