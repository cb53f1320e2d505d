"""Tests for folder listing and ingestion. The unusual names and truncated files are synthetic."""

import io
import os
import random
from codecs import BOM_UTF8

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from cohortgate.jobs import intake
from cohortgate.sinks.store import TableStore
from cohortgate.sources import folder_tasks, folders, inbox
from cohortgate.sources.records import assemble_records
from tests.support import row_multiset, get_file_mtimes

PLATE_CSV = "\n" * 6 + "Sample ID,Sample Well\nP_GL,L_DNA_A1\n"


def deliver(folder, contents):
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)


@pytest.fixture
def opened(monkeypatch):
    """Record the paths passed to ``inbox.read_files`` in a list that tests can clear."""
    paths = []

    def read_files_spy(files_df, folder):
        paths.extend(row.file_path for row in files_df.collect())
        return folders.read_files(files_df, folder)

    monkeypatch.setattr(inbox, "read_files", read_files_spy)
    monkeypatch.delattr(DataFrame, "inputFiles")
    return paths


@pytest.mark.parametrize("through_arrow", [False, True])
def test_lists_and_reads_nested_files_with_special_names(
    spark, tmp_path, monkeypatch, through_arrow
):
    names = ["a", "_late", ".git", "x=1", "10:30", "é [1]*", "50%+"]
    rng = random.Random(1)
    root = tmp_path / "in box"
    contents = {
        "/".join(rng.choices(names, k=rng.randint(1, 5))) + f"{n}.gz": "x" * (n % 4)
        for n in range(150)
    }
    deliver(root, contents)
    (root / "no/files/here").mkdir(parents=True)
    if through_arrow:
        remote_folder = folder_tasks.RemoteFolder(root.as_uri())
        monkeypatch.setattr(folder_tasks, "folder_at", lambda *_: remote_folder)
    listing_df = folders.list_files(spark, str(root))
    assert row_multiset(
        listing_df.selectExpr("file_path", "n_bytes", "unix_micros(modified)")
    ) == row_multiset(
        (path, len(text), (root / path).stat().st_mtime_ns // 1000)
        for path, text in contents.items()
    )
    contents_df = folders.read_files(listing_df, str(root)).selectExpr(
        "file_path", "string(content)"
    )
    assert row_multiset(contents_df) == row_multiset(contents.items())


def test_large_directory_stat_calls_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_tasks, "MEASURED_WHILE_LISTING", 10)
    contents = {f"plates/{number}.csv": "x" * number for number in range(300)}
    deliver(tmp_path, contents)
    listing_df = folders.list_files(spark, str(tmp_path))
    assert row_multiset(listing_df.drop("modified")) == row_multiset(
        zip(contents, map(len, contents.values()))
    )
    assert len(listing_df.inputFiles()) > 4


def test_intake_tolerates_symlinks_and_undecodable_names(spark, tmp_path):
    deliver(
        tmp_path,
        {"in/plates/a.csv": PLATE_CSV, os.fsdecode(b"in/plates/\xff.csv"): PLATE_CSV},
    )
    (tmp_path / "in/plates/again").symlink_to(tmp_path / "in")
    (tmp_path / "in/plates/gone.csv").symlink_to(tmp_path / "nowhere")
    registry = intake.intake_inbox_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert row_multiset(registry.select("file_path", "n_records")) == row_multiset(
        [("plates/a.csv", 1), ("plates/\\xff.csv", 0)]
    )


def test_files_deleted_or_modified_after_listing_get_per_file_errors(spark, tmp_path):
    deliver(tmp_path, dict.fromkeys(["gone", "growing", "steady"], "x"))
    listing_df = folders.list_files(spark, str(tmp_path))
    (tmp_path / "gone").unlink()
    deliver(tmp_path, {"growing": "xx"})
    contents_df = folders.read_files(listing_df, str(tmp_path))
    assert dict(contents_df.select("file_path", "problem").collect()) == {
        "gone": folder_tasks.UNOPENED,
        "growing": folder_tasks.STILL_CHANGING,
        "steady": None,
    }


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.list_files(spark, f"{tmp_path}/mistyped")


def test_intake_is_incremental_and_idempotent(spark, tmp_path, opened):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    first_batch = {
        "forms/a/sent 10:30.txt": "N\n1\n",
        "forms/_late/doses.txt": "N\n2\n",
        "forms/b/doses.txt": "",
        "forms/c/doses.txt": "N\n3\n4",
        "plates/p.csv": PLATE_CSV,
        "_notes.txt": "not a form",
    }
    second_batch = {
        "forms/b/doses.txt": "N\n5\n",
        "forms/c/doses.txt": "N\n3\n44\n",
        "plates/old.csv": PLATE_CSV,
    }
    deliver(input_dir, first_batch)
    registry = intake.intake_inbox_folder(spark, str(input_dir), output_dir)
    assert dict(registry.select("file_path", "n_records").collect()) == dict(
        zip(first_batch, [1, 1, 0, 2, 1, 0])
    )

    deliver(input_dir, second_batch)
    os.utime(input_dir / "plates/old.csv", (0, 0))
    opened.clear()
    expected_backlog = [
        ("forms/b/doses.txt", "form", "changed", 4, 0),
        ("forms/c/doses.txt", "form", "changed", 7, 2),
        ("plates/old.csv", "plate", "new", len(PLATE_CSV), 0),
    ]
    assert (
        row_multiset(intake.inbox_backlog(spark, str(input_dir), output_dir))
        == row_multiset(expected_backlog)
        and not opened
    )
    plate_files = get_file_mtimes(f"{output_dir}/tables/plate_rows")
    registry = row_multiset(
        intake.intake_inbox_folder(spark, str(input_dir), output_dir)
    )
    assert sorted(opened) == sorted(second_batch)
    store = TableStore(spark, output_dir)
    assert row_multiset(store.read("form-doses").select("N")) == row_multiset(
        [("2",), ("3",), ("44",), ("5",)]
    )
    assert row_multiset(store.read("unusable_files")) == row_multiset(
        [("_notes.txt", "of no known kind")]
    )
    assert not any(str(path) in store.superseded() for path in plate_files)

    opened.clear()
    assert (
        row_multiset(intake.intake_inbox_folder(spark, str(input_dir), output_dir))
        == registry
        and not opened
    )
    assert (
        row_multiset(
            intake.intake_inbox_folder(spark, str(input_dir), f"{tmp_path}/afresh")
        )
        == registry
    )

    (input_dir / "plates/p.csv").unlink()
    assert (
        row_multiset(intake.intake_inbox_folder(spark, str(input_dir), output_dir))
        == registry
    )
    deleted_file_row = "plates/p.csv", "plate", "gone", None, 1
    assert row_multiset(intake.inbox_backlog(spark, str(input_dir), output_dir)) == {
        deleted_file_row: 1
    }


def test_split_reads_match_whole_file_reads_for_any_form_file_name(
    spark, settings, tmp_path, monkeypatch, opened
):
    records = '1|5" node\r\n\r\n2|"a\r\n|b"\r\n3\r\n' * 20
    deliver(
        tmp_path / "in 1+1",
        {
            "forms/a [1]/doses é.txt": f"\ufeff\nPatNo|_metadata\r\n{records}",
            "forms/_b/doses é.txt": f"_metadata|PatNo\n{records}4|end",
            "forms/c/_sent 10:30.txt": f"N|Note\n{records}",
            "forms/c/cut.txt": f'N|Note\n{records}5|"cut of',
        },
    )

    def ingest_tables(output_dir):
        intake.intake_inbox_folder(spark, f"{tmp_path}/in 1+1", output_dir)
        store = TableStore(spark, output_dir)
        return {name: row_multiset(store.read(name)) for name in store.table_names}

    unsplit_tables = ingest_tables(f"{tmp_path}/whole")
    assert unsplit_tables["unusable_files"] == row_multiset(
        [("forms/c/cut.txt", "ends inside a quoted value")]
    )
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    monkeypatch.setattr(inbox, "TASK_BYTES", 200)
    opened.clear()
    assert (
        ingest_tables(f"{tmp_path}/shared") == unsplit_tables
        and unsplit_tables["form-doses é"].total() == 81
    )
    assert not opened


@examples(deadline=None)
@given(
    st.lists(st.sampled_from([b"\n", b"\r\n", b"a", b"\xff", BOM_UTF8])),
    st.integers(1, 12),
)
def test_every_line_belongs_to_exactly_one_split(chunks, split_bytes):
    content = b"".join(chunks)
    actual = [
        line
        for start in range(0, len(content), split_bytes)
        for lines in folder_tasks.read_lines_in_range(
            io.BytesIO(content), start, start + split_bytes
        )
        for line in lines.to_pylist()
    ]
    expected = content.removeprefix(BOM_UTF8).removesuffix(b"\n").split(b"\n")
    assert actual == (expected if content else [])


@pytest.mark.parametrize("through_arrow", [False, True])
def test_split_file_deleted_or_modified_after_listing_yields_no_records(
    spark, settings, tmp_path, monkeypatch, through_arrow
):
    text = "n|v\n" + '1|"x\ny"\n' * 20
    deliver(tmp_path, dict.fromkeys(["gone", "cut", "rewritten", "steady"], text))
    os.utime(tmp_path / "rewritten", (0, 0))
    if through_arrow:
        remote_folder = folder_tasks.RemoteFolder(tmp_path.as_uri())
        monkeypatch.setattr(folder_tasks, "folder_at", lambda *_: remote_folder)
    settings({"spark.sql.files.maxPartitionBytes": "30"})
    lines = folders.read_lines(folders.list_files(spark, str(tmp_path)), str(tmp_path))
    (tmp_path / "gone").unlink()
    deliver(tmp_path, {"cut": text[:-3], "rewritten": text.upper()})
    records = assemble_records(lines, "|", strict=False)
    assert row_multiset(records.data.select("file", "record")) == {
        ("steady", '1|"x\ny"'): 20
    }
    assert dict(records.unusable.collect()) == {
        "gone": folder_tasks.UNOPENED,
        **dict.fromkeys(["cut", "rewritten"], folder_tasks.STILL_CHANGING),
    }
    with pytest.raises(OSError, match="changed while|could not be opened"):
        assemble_records(lines, "|")
