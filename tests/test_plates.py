"""Tests for header detection in plate files. The malformed preambles are synthetic."""

from cohortgate.jobs import intake
from cohortgate.operators.genomes import join_deliveries
from cohortgate.plans.intake import load_plates
from cohortgate.sinks.snapshots import read_snapshot
from cohortgate.sources.tables import TrialTables
from tests.support import row_multiset, make_df

PLATE_CSV = "Tube,Sample Well,Sample ID\r\n1,L_DNA_A1,P_GL\r\n2,L_DNA_A2,\r\n\r\n1,L_DNA_A1,P_GL"
PREAMBLE = 'Plate,"L\n\nSample ID,a,b,c,d,wider than the header\n'


def test_loads_plate_directory_with_any_preamble(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for n_lines in (0, 3, 6, 12):
        text = "\ufeff" + PREAMBLE * (n_lines // 3) + PLATE_CSV
        (tmp_path / f"in/{n_lines}.csv").write_bytes(text.encode())
    (tmp_path / "in/empty.csv").touch()
    plates_df = intake.load_plates_any_preamble(
        spark, "unused", f"{tmp_path}/out", f"{tmp_path}/in"
    )
    assert row_multiset(plates_df) == row_multiset(
        (f"{n_lines}.csv", n_lines + offset, n_lines + 1, "P_GL", "L-DNA_A01", "P")
        for n_lines in (0, 3, 6, 12)
        for offset in (2, 5)
    )
    assert row_multiset(
        read_snapshot(spark, f"{tmp_path}/out/snapshot")["odd_plates"]
    ) == row_multiset(
        [
            (f"{n_lines}.csv", n_lines + 1, 2, "unusual_preamble")
            for n_lines in (0, 3, 12)
        ]
        + [("empty.csv", None, 0, "no_rows")]
    )


def test_header_falls_back_to_first_line_with_most_populated_fields(spark, tmp_path):
    file_contents = {
        "other names": 'note,,,,,\n"a,b,c,d"\nId,Well,Volume\n s ,w,5\n"t,1",w\nu\n',
        "other case": "\n" * 6 + "sample well,sample id\nW,S\n",
        "twice": "\n" * 6 + '"Sample ID",Sample Well\n' * 2,
        "header only": "\n" * 6 + "Sample ID,Sample Well",
        "absent": None,
    }
    files_df = make_df(spark, "file_path string, body string", file_contents.items())
    snapshot = load_plates(files_df, f"{tmp_path}/out")
    assert row_multiset(snapshot["plate_rows"].drop("patientid")) == row_multiset(
        [
            ("other names", 4, 3, " s ", "w"),
            ("other names", 5, 3, "t,1", "w"),
            ("other case", 8, 7, "W", "S"),
            ("twice", 8, 7, "Sample ID", "Sample Well"),
        ]
    )
    assert row_multiset(
        snapshot["odd_plates"].select("file_path", "finding")
    ) == row_multiset(
        [
            ("other names", "unusual_preamble"),
            ("other names", "unnamed_columns"),
            ("other case", "unnamed_columns"),
            ("header only", "no_rows"),
            ("absent", "no_rows"),
        ]
    )


def test_detected_and_fixed_header_lines_produce_same_manifest(spark, small_dir):
    expected = row_multiset(intake.build_sequencing_manifest(spark, small_dir))
    plates_df = intake.load_plates_any_preamble(spark, small_dir)
    assert (
        row_multiset(
            join_deliveries(plates_df, TrialTables(spark, small_dir)["delivery_report"])
        )
        == expected
    )
    assert (
        row_multiset(
            intake.build_sequencing_manifest(spark, small_dir, any_preamble=True)
        )
        == expected
    )
