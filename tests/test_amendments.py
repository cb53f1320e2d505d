from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortgate.jobs import releases, releases_sql
from cohortgate.plans import amendments
from cohortgate.plans.release import ReleaseRun
from cohortgate.sinks import file_index
from cohortgate.sinks.store import TableStore
from tests.support import assert_matches_sql, row_multiset

RELEASE_DATE = date(2020, 3, 1)

pytestmark = pytest.mark.filterwarnings("ignore:the purge is unfinished")


def people(spark, withdrawn=()):
    participants_df = spark.range(200).selectExpr("'T' AS trial", "id AS patno")
    return participants_df.filter(~participants_df.patno.isin(*withdrawn))


def holders(folder, *patnos):
    """Map each Parquet file under a folder to whether it contains any of ``patnos``."""
    return {
        str(path): not set(patnos).isdisjoint(
            pq.ParquetFile(path).read()["patno"].to_pylist()
        )
        for path in Path(folder).rglob("*.parquet")
    }


@pytest.fixture
def forms(spark, settings, tmp_path):
    """Store ten rows for each of 200 participants across many files, from interleaved input."""
    settings({"spark.sql.files.maxRecordsPerFile": "50"})
    forms_df = spark.range(2000).selectExpr("'T' AS trial", "id % 200 AS patno", "id")
    amendments.append_new_members(
        TableStore(spark, str(tmp_path)), {"forms": forms_df}, people(spark)
    )
    return forms_df


def test_purge_skips_files_without_withdrawn_participants(spark, forms, tmp_path):
    files_before = holders(tmp_path / "tables/forms", 7, 150)
    assert len(files_before) >= 40 and sum(files_before.values()) == 2
    unaffected_files = {
        Path(path): Path(path).read_bytes()
        for path, affected in files_before.items()
        if not affected
    }
    # Temporarily corrupt the unaffected files so the purge fails if it opens any of them.
    for path, content in unaffected_files.items():
        path.write_bytes(bytes(len(content)))
    with pytest.warns(amendments.PurgeUnfinishedWarning):
        store = TableStore(spark, str(tmp_path))
        removed_df = amendments.purge_withdrawn(store, people(spark, [7, 150]))
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    assert row_multiset(removed_df) == row_multiset([("T", 7, 10), ("T", 150, 10)])
    assert len(holders(tmp_path / "tables/forms")) <= len(files_before) + 2
    [deletion_manifest] = tmp_path.glob("to_destroy/v*.txt")
    paths_to_delete = set(deletion_manifest.read_text().split())
    assert paths_to_delete & files_before.keys() == {
        path for path, affected in files_before.items() if affected
    }
    for path in paths_to_delete:
        Path(path).unlink()
    for table in ("forms", "members", file_index.INDEX_TABLE):
        assert not any(holders(tmp_path / "tables" / table, 7, 150).values())
    assert row_multiset(store.read("forms")) == row_multiset(
        forms.filter("patno NOT IN (7, 150)")
    )


def test_file_index_tracks_rewrites_and_readded_participants(spark, forms, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for withdrawn in ([7], [7, 8, 199], [8], [7, 9]):
        amendments.append_new_members(store, {"forms": forms}, people(spark, withdrawn))
        amendments.purge_withdrawn(store, people(spark, withdrawn))
        assert row_multiset(store.read("forms")) == row_multiset(
            forms.filter(~forms.patno.isin(withdrawn))
        )
    index_rows = (
        store.read(file_index.INDEX_TABLE).filter("table_name = 'forms'").collect()
    )
    folder = tmp_path / "tables/forms"
    assert row_multiset(
        (row.patno, f"{folder}/{row.data_file}") for row in index_rows
    ) == row_multiset(
        (patno, path)
        for path in holders(folder).keys() - store.superseded()
        for patno in set(pq.ParquetFile(path).read()["patno"].to_pylist())
    )


def test_first_purge_builds_missing_file_index(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change("by hand") as change:
        for name in ("forms", "members"):
            change.append(name, people(spark))
    assert row_multiset(
        amendments.purge_withdrawn(store, people(spark, [3]))
    ) == row_multiset([("T", 3, 1)])
    assert row_multiset(store.read("forms")) == row_multiset(people(spark, [3]))


def test_missing_table_is_backfilled_before_publishing(spark, small_dir, tmp_path):
    releases.withdrawal_purge(spark, small_dir, f"{tmp_path}/store")
    n_other_trial_members = (
        TableStore(spark, f"{tmp_path}/store")
        .read("members")
        .filter("trial = 'Cedar'")
        .count()
    )
    result = releases.publish_amended_release(
        spark, small_dir, None, RELEASE_DATE, f"{tmp_path}/store"
    )
    assert_matches_sql(result, releases_sql.PUBLISH_AMENDED_RELEASE, small_dir)
    members_df = TableStore(spark, f"{tmp_path}/store").read("members")
    assert members_df.filter("trial = 'Cedar'").count() == n_other_trial_members > 0


def test_backfilled_table_flags_members_added_by_earlier_amendments(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    participants_df = people(spark)
    for cohort_df in (people(spark, [1, 2]), people(spark, [2])):
        amendments.append_new_members(store, {"forms": participants_df}, cohort_df)
    tables = {"forms": participants_df, "links": participants_df}
    amendments.append_new_members(store, tables, participants_df, {"links": "added"})
    assert row_multiset(store.read("links")) == row_multiset(
        ("T", patno, patno in (1, 2)) for patno in range(200)
    )


def test_append_rejects_mismatched_tables_or_columns(spark, forms, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for tables, error_pattern in (
        ({"forms": forms.drop("id")}, "'id'"),
        ({"other": forms}, "not offered"),
    ):
        with pytest.raises(amendments.StoredReleaseMismatchError, match=error_pattern):
            amendments.append_new_members(store, tables, people(spark))
    assert store.version == 1


@pytest.mark.parametrize(
    "name", ["publish_amended_release", "release_sequenced_cohort"]
)
def test_interrupted_release_resumes_with_original_date(
    spark, small_dir, tmp_path, monkeypatch, name
):
    job = getattr(releases, name)
    output_dir = tmp_path / "text"
    options = {"stored": f"{tmp_path}/store"} if "amended" in name else {}
    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(ReleaseRun, "seal", None)
        job(spark, small_dir, str(output_dir), RELEASE_DATE, **options)
    result = job(spark, small_dir, str(output_dir), **options)
    assert_matches_sql(result, getattr(releases_sql, name.upper()), small_dir)
    assert {marker.parent.name for marker in output_dir.rglob("_COMPLETE")} == {
        "2020-03-01"
    }
