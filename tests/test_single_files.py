from datetime import date

import pytest

from cohortgate import files
from cohortgate.jobs import releases
from cohortgate.plans import handover, release
from cohortgate.sinks import single_file
from cohortgate.sinks.snapshots import write_snapshot
from cohortgate.sinks.text import verify_export, write_release_tsv
from cohortgate.sources.released import scan_release
from tests.support import row_multiset, get_file_mtimes, make_df

RELEASE_DATE = date(2020, 3, 1)


def list_visible_files(folder):
    return sorted(path.name for path in folder.iterdir() if path.name[0] != ".")


@pytest.mark.parametrize("by_the_file_system", [False, True])
def test_part_files_are_concatenated_in_order_with_one_header(
    spark, tmp_path, monkeypatch, by_the_file_system
):
    monkeypatch.setattr(single_file, "TASK_BYTES", 1000)
    if by_the_file_system:
        # The raw local file system (no checksums) supports concat, as HDFS does.
        resolve = files._resolve
        raw_fs = resolve(spark, "/")[0].getRawFileSystem()
        monkeypatch.setattr(
            files, "_resolve", lambda *args: (raw_fs, resolve(*args)[1])
        )
    assert files.can_concatenate(spark, str(tmp_path)) == by_the_file_system
    df = (
        spark.range(0, 3000, 1, 12)
        .filter("id > 600")
        .selectExpr("id", "'é\t' || id AS note")
    )
    assert write_release_tsv(df, f"{tmp_path}/t.txt", single_file=True) == (
        2399,
        2,
        2399,
    )
    lines = ["id\tnote", *(f"{n}\té {n}" for n in range(601, 3000))]
    assert (tmp_path / "t.txt").read_bytes() == "".join(
        f"{line}\n" for line in lines
    ).encode()
    assert [path.name for path in tmp_path.iterdir()] == ["t.txt"]
    with pytest.raises(FileExistsError):
        write_release_tsv(df, f"{tmp_path}/t.txt", single_file=True)


def test_failed_write_leaves_no_file_at_target_path(spark, tmp_path):
    df = spark.range(0, 80, 1, 8).selectExpr(
        "IF(id = 77, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        write_release_tsv(df, f"{tmp_path}/t.txt", single_file=True)
    assert not (tmp_path / "t.txt").exists()


def test_single_file_release_is_verified_and_matches_multipart_release(
    spark, small_dir, tmp_path
):
    folders = [
        tmp_path / f"{single}/Alder/2020-03-01/tables" for single in (False, True)
    ]
    for single in (False, True):
        releases.release_linked_study(
            spark, small_dir, f"{tmp_path}/{single}", RELEASE_DATE, single
        )
    multipart_tables, single_file_tables = (
        {
            name: row_multiset(df)
            for name, df in scan_release(spark, str(folder)).items()
        }
        for folder in folders
    )
    assert single_file_tables == multipart_tables and list_visible_files(
        folders[1]
    ) == [f"{name}.txt" for name in multipart_tables]
    assert (folders[1].parent / "_COMPLETE").exists()
    # Append a synthetic malformed line.
    with open(folders[1] / "deaths.txt", "a") as corrupt_file:
        corrupt_file.write("one field\n")
    expected = make_df(
        spark, "table_name string, nrows long, ncols int", [("deaths", 1, 9)]
    )
    report = (
        verify_export(expected, str(folders[1])).filter("table_name = 'deaths'").first()
    )
    assert (report.found_rows, report.min_fields) == (
        multipart_tables["deaths"].total() + 1,
        1,
    )


@pytest.fixture
def tables(spark):
    return {
        "people": make_df(
            spark, "n int, PatNo string", enumerate(["7", "7", "PatNo", None])
        ),
        "none/yet": make_df(spark, "patno long", []),
        "notes": make_df(spark, "note string", [(None,), ("a\r\nb",)]),
    }


PACKED_FILE_ROWS = [
    ("none%2Fyet.txt", "patno", 0, 0, 1, 1, 6),
    ("notes.txt", "note", 2, None, 1, 1, 11),
    ("people.txt", "n\tPatNo", 4, 2, 2, 2, 27),
]


def test_handover_contains_only_tables_and_packing_list(tables, tmp_path):
    assert row_multiset(
        handover.hand_over(tables, str(tmp_path), RELEASE_DATE)
    ) == row_multiset(PACKED_FILE_ROWS)
    folder = tmp_path / "2020-03-01"
    assert list_visible_files(folder) == [
        "_COMPLETE",
        "_packing_list.txt",
        *(entry[0] for entry in PACKED_FILE_ROWS),
    ]
    packing_list = [
        line.split("\t")
        for line in (folder / "_packing_list.txt").read_text().splitlines()
    ]
    assert (
        packing_list[-1] == ["people.txt", "n PatNo", "4", "2", "2", "2", "27"]
        and len(packing_list) == 4
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="is complete"):
        handover.hand_over(tables, str(tmp_path), RELEASE_DATE)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "last_step", ["/tables/notes.txt", "/2020-03-01", "/_COMPLETE"]
)
def test_interrupted_handover_resumes_with_original_date(
    tables, tmp_path, monkeypatch, last_step
):
    move = files.move

    def failing_move(spark, source, target):
        if target.endswith(last_step) and "_unfinished" not in target:
            raise OSError("power cut")
        move(spark, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(files, "move", failing_move)
        handover.hand_over(tables, str(tmp_path), RELEASE_DATE)
    assert not (tmp_path / "2020-03-01").exists()
    staged_mtime = (
        (tmp_path / "_preparing/2020-03-01/tables/people.txt").stat().st_mtime_ns
    )
    assert row_multiset(handover.hand_over(tables, str(tmp_path))) == row_multiset(
        PACKED_FILE_ROWS
    )
    assert (tmp_path / "2020-03-01/people.txt").stat().st_mtime_ns == staged_mtime


def test_handover_accepts_any_snapshot(spark, tables, tmp_path):
    write_snapshot(spark, tables, f"{tmp_path}/typed")
    packing_list_df = releases.hand_over_single_files(
        spark, "", str(tmp_path), RELEASE_DATE, f"{tmp_path}/typed"
    )
    assert (
        row_multiset(packing_list_df) == row_multiset(PACKED_FILE_ROWS)
        and len(list((tmp_path / "2020-03-01").iterdir())) == 5
    )


def test_handover_fails_on_row_count_mismatch(tables, tmp_path, monkeypatch):
    def write_without_first_row(df, path, **options):
        return write_release_tsv(df.offset(1), path, **options)._replace(
            nrows=df.count()
        )

    monkeypatch.setattr(release, "write_release_tsv", write_without_first_row)
    with pytest.raises(release.ExportMismatchError, match="notes.txt', 'people.txt"):
        handover.hand_over(tables, str(tmp_path), RELEASE_DATE)
    assert not (tmp_path / "2020-03-01").exists()
