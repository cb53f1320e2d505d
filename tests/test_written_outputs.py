"""Check job output files against hand-computed expected rows. All personal data is synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from cohortgate.jobs import consent, exports, feed, intake, linkage, quality, releases
from cohortgate.sinks.snapshots import read_snapshot
from cohortgate.sinks.store import TableStore
from cohortgate.sources.tables import SCHEMAS
from cohortgate.sources.workbooks import CONSENT_HEADERS
from tests.support import (
    CONSENT_REFUSED,
    CONSENT_GIVEN,
    row_multiset,
    get_file_mtimes,
    make_df,
    read_tsv_rows,
    workbook,
)

DAY = date(2020, 3, 1)
NOON = datetime(2019, 1, 1, 12)
SENSITIVE_VALUES = ("ZQ", "9990001111", "1950-03-02", "Ann")


def _make_consent_form(consent_id, trial, patientid, trialno, flags=CONSENT_GIVEN):
    return {
        "consent_id": consent_id,
        "trial": trial,
        "patientid": patientid,
        "trialno": trialno,
        **flags,
    }


def _make_consent_update(form):
    timestamps = {"changed_at": NOON, "arrived_at": NOON}
    return {**form, **timestamps, "update_id": form["consent_id"], "deleted": False}


ROWS = {
    "consent_manifest": [
        _make_consent_form(1, "Rowan", "R1", "011-0001"),
        _make_consent_form(2, "Rowan", "R2", "011-0002", CONSENT_REFUSED),
        _make_consent_form(3, "Fern/Cedar", None, "020-0007"),
        _make_consent_form(4, "Cedar", "C1", None),
        _make_consent_form(5, "Alder", "A1", "030-0001"),
        _make_consent_form(6, "Alder", "A2", "030-0002", CONSENT_REFUSED),
        _make_consent_form(7, "Alder", "A3", "030-0003"),
    ],
    "consent_updates": [
        _make_consent_update(
            _make_consent_form(5, "Alder", "A1", "030-0001", CONSENT_REFUSED)
        ),
        _make_consent_update(_make_consent_form(6, "Alder", "A2", "030-0002")),
    ],
    "trial_links": [(n, "Alder", f"030-000{n}") for n in (1, 2, 3)]
    + [(1, "Fern", "020-0001")],
    "sequencing_manifest": [
        ("R1", "W1", "R1_GL"),
        ("R1", "W2", "R1_T1"),
        ("A1", "W3", "A1_GL"),
        ("C1", "W4", "C1_GL", "D", DAY, "/run"),
    ],
    "biobank_manifest": [
        ("F1", "020-0007", "first"),
        ("F1", "020-0007", "second"),
        ("F1", "000-0000", "first"),
        ("C1", "040-0001", "first"),
        ("C1", "040-0002", "first"),
    ],
    "randomisations": [(7, "Fern"), (1, "Alder", "ZQ", date(1950, 3, 2), "9990001111")],
    "visits": [
        {
            "visit_id": n,
            "patno": n,
            "trial": "Alder",
            "entered_at": NOON,
            "comments": comment,
        }
        for n, comment in ((1, "ask\tAnn"), (2, "ask\nAnn"), (3, None))
    ],
    "registrations": [
        (1, "Rowan", 1, 11, None, "1950-03-02", "F", "ZQ", "9990001111", "Ann"),
        (9, "Rowan", 9, 11),
    ],
    "baselines": [
        (
            1,
            "Rowan",
            None,
            None,
            "2015-01-02",
            "2015-01-03",
            80.0,
            None,
            None,
            None,
            "Ann",
        )
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by_hand")
    for name in SCHEMAS:
        pq.write_table(
            make_df(spark, name, ROWS.get(name, [])).toArrow(),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def written(table_dir, *columns):
    """Read the given columns of a release or audit TSV as sorted tuples, with quotes stripped."""
    rows = [
        {key.strip('"'): value.strip('"') for key, value in row.items()}
        for row in read_tsv_rows(table_dir)
    ]
    return sorted(tuple(row[column] for column in columns) for row in rows)


def contains_sensitive_value(tables_dir):
    return any(
        value in str(read_tsv_rows(table_dir))
        for table_dir in tables_dir.iterdir()
        for value in SENSITIVE_VALUES
    )


def test_inferred_links_are_written_with_existing_links(spark, data_dir, tmp_path):
    linkage.infer_link_by_suffix(spark, data_dir, str(tmp_path))
    links_df = spark.read.parquet(f"{tmp_path}/trial_links").select(
        "trial", "trialno", "patno", "inferred"
    )
    assert row_multiset(links_df) == row_multiset(
        [("Fern", "020-0001", 1, False), ("Fern", "020-0007", 7, True)]
    )


def test_participant_manifest_keeps_unmatched_rows_from_both_sides(
    spark, data_dir, tmp_path
):
    linkage.participant_manifest(spark, data_dir, str(tmp_path))
    columns = (
        "trialno",
        "personid",
        "consent_id",
        "in_genome_manifest",
        "export_to_research",
    )
    assert written(tmp_path / "participant_manifest", *columns) == [
        ("011-0001", "1", "1", "TRUE", "TRUE"),
        ("011-0002", "NA", "2", "FALSE", "FALSE"),
        ("011-0009", "9", "NA", "FALSE", "NA"),
    ]


def test_reconciliation_report_has_one_row_per_candidate(spark, data_dir, tmp_path):
    linkage.reconcile_identifiers(spark, data_dir, str(tmp_path))
    assert written(
        tmp_path / "reconciliation", "consent_id", "category", "trialno_biobank"
    ) == [
        ("1", "biobank_disagrees", "NA"),
        ("2", "no_external_record", "NA"),
        ("3", "partial_biobank_match", "NA"),
        ("4", "trialno_suspect", "040-0001"),
        ("4", "trialno_suspect", "040-0002"),
        ("5", "biobank_disagrees", "NA"),
        ("6", "NA", "NA"),
        ("7", "NA", "NA"),
    ]


def test_profiling_jobs_write_reports(spark, data_dir, tmp_path):
    quality.table_dims(spark, data_dir, str(tmp_path))
    quality.null_profile(spark, data_dir, str(tmp_path))
    assert written(
        tmp_path / "table_dims", "trial", "table_name", "nrows", "ncols"
    ) == [
        ("Alder", "randomisations", "1", "8"),
        ("Alder", "trial_links", "3", "3"),
        ("Alder", "visits", "3", "17"),
        ("Fern", "randomisations", "1", "8"),
        ("Fern", "trial_links", "1", "3"),
        ("Rowan", "baselines", "1", "14"),
        ("Rowan", "registrations", "2", "13"),
    ]
    null_counts = written(
        tmp_path / "null_profile", "table_name", "column_name", "n_missing", "n_rows"
    )
    assert {
        ("visits", "comments", "1", "3"),
        ("consent_manifest", "trialno", "1", "7"),
    } < set(null_counts)


def test_export_reports_replaced_delimiter_count(spark, data_dir, tmp_path):
    exports.write_release_tsv(spark, data_dir, str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {
        "nrows": 3,
        "ncols": len(read_tsv_rows(tmp_path / "visits")[0]),
        "n_replaced": 2,
    }


def test_genomes_only_release_writes_participant_manifest(spark, data_dir, tmp_path):
    releases.release_genomes_only(spark, data_dir, str(tmp_path), DAY)
    manifest_dir = tmp_path / "Cedar-genomes/2020-03-01/audit/participant_manifest"
    columns = "consent_id", "trialno", "in_genome_manifest", "export_to_research"
    assert written(manifest_dir, *columns) == [("4", "", "TRUE", "TRUE")]


def test_feed_writes_all_four_tables(spark, data_dir, tmp_path):
    feed.interpretation_feed(spark, data_dir, str(tmp_path))
    expected = {
        "participant": {"sex": "F", "yearOfBirth": 1950},
        "germlineSamples": {"source": "SALIVA", "clinicSampleDateTime": "2015-01-02"},
        "tumourSamples": {"tumourContent": 80.0, "clinicSampleDateTime": "2015-01-03"},
        "matchedSamples": {"germlineSampleId": "W1", "tumourSampleId": "W2"},
    }
    snapshot = read_snapshot(spark, f"{tmp_path}/feed")
    for name, values in expected.items():
        assert row_multiset(
            snapshot[name].select("individualId", *values)
        ) == row_multiset([("011-0001", *values.values())])


def test_backfilled_consent_is_written_with_provenance_and_ambiguous_forms(
    spark, data_dir, tmp_path
):
    consent.complete_consent_from_biobank(spark, data_dir, str(tmp_path))
    snapshot = read_snapshot(spark, f"{tmp_path}/snapshot")
    expected = [
        {**form, "patientid": form["patientid"] or "F1"}
        for form in ROWS["consent_manifest"]
    ]
    assert row_multiset(snapshot["consent_manifest"]) == row_multiset(
        make_df(spark, "consent_manifest", expected)
    )
    assert row_multiset(snapshot["filled_identifiers"]) == row_multiset(
        [
            (3, "patientid_filled", "F1", "020-0007", origin)
            for origin in ("first", "second")
        ]
    )
    assert row_multiset(
        snapshot["ambiguous_forms"].select("consent_id")
    ) == row_multiset([(4,)])


def test_amended_release_includes_newly_consented_and_excludes_withdrawn(
    spark, data_dir, tmp_path
):
    args = spark, data_dir, f"{tmp_path}/text", DAY, f"{tmp_path}/store"
    summary = row_multiset(releases.publish_amended_release(*args))
    tables_dir = tmp_path / "text/Alder/2020-03-01/tables"
    assert written(tables_dir / "trial_links", "patno", "v5_addition") == [
        ("2", "TRUE"),
        ("3", "FALSE"),
    ]
    assert written(tables_dir / "visits", "patno") == [("2",), ("3",)]
    assert len(
        list(tmp_path.glob("text/*/2020-03-01/_COMPLETE"))
    ) == 3 and not contains_sensitive_value(tables_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    assert row_multiset(releases.publish_amended_release(*args)) == summary
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("required", [True, False])
def test_sequenced_cohort_release_lists_excluded_participants(
    spark, data_dir, tmp_path, required
):
    releases.release_sequenced_cohort(spark, data_dir, str(tmp_path), DAY, required)
    release_dir = tmp_path / "2020-03-01"
    unsequenced = [] if required else [("Alder", "3")]
    members = written(release_dir / "tables/cohort", "trial", "clinical_id")
    assert members == [("Alder", "1"), *unsequenced, ("Rowan", "1")]
    assert written(release_dir / "tables/genomes", "sample_well") == [
        ("W1",),
        ("W2",),
        ("W3",),
    ]
    assert written(release_dir / "tables/registrations", "regyob") == [("1950",)]
    excluded = written(
        release_dir / "audit/left_out", "consent_id", "sequenced", "has_clinical_id"
    )
    assert (
        excluded
        == [("3", "FALSE", "FALSE"), ("4", "TRUE", "FALSE"), ("7", "FALSE", "TRUE")][
            : 2 + required
        ]
    )
    assert (release_dir / "_COMPLETE").exists() and not contains_sensitive_value(
        release_dir / "tables"
    )


def test_inbox_files_are_ingested_once_and_not_modified(spark, tmp_path):
    plate_csv = b"\n" * 6 + b"Sample ID,Sample Well\nP_GL,L_DNA_A1\n,L_DNA_A2\n"
    first_delivery = {
        "plates/a 1+1%é[x].csv": (plate_csv, "plate", None, 1),
        "plates/deeper/b.csv": (plate_csv, "unknown", None, 0),
        "plates/c.CSV": (plate_csv, "unknown", None, 0),
        "plates/empty.csv": (b"", "plate", None, 0),
        "biobank/cut.xlsx": (b"PK", "biobank", None, 0),
        "consent/c.xlsx": (
            workbook([list(CONSENT_HEADERS), (4, "Alder")]),
            "consent",
            None,
            1,
        ),
        "forms/x=1/doses.v2.txt": (b"PatNo|Dose\n1|2\n1|2\n3\n", "form", "doses.v2", 2),
    }
    second_delivery = {
        "biobank/b.xlsx": (
            workbook([("PatientID", "TrialNo"), ("P", "1/2")]),
            "biobank",
            None,
            1,
        ),
        "forms/x=2/doses.v2.txt": (b"Dose|PatNo\n5|4\n", "form", "doses.v2", 1),
    }
    inbox, expected = tmp_path / "in box", []
    for delivery in (first_delivery, second_delivery, {}):
        for path, (content, kind, form_name, n_records) in delivery.items():
            (inbox / path).parent.mkdir(parents=True, exist_ok=True)
            (inbox / path).write_bytes(content)
            expected.append((path, kind, form_name, len(content), n_records))
        mtimes_before = get_file_mtimes(inbox)
        assert row_multiset(
            intake.intake_inbox_folder(spark, str(inbox), f"{tmp_path}/out")
        ) == row_multiset(expected)
        assert get_file_mtimes(inbox) == mtimes_before
    store = TableStore(spark, f"{tmp_path}/out")
    assert store.version == 2
    assert row_multiset(store.read("plate_rows")) == row_multiset(
        [("plates/a 1+1%é[x].csv", "P_GL", "L-DNA_A01")]
    )
    assert row_multiset(store.read("biobank_pairs")) == row_multiset(
        [("P", "1-2", "biobank/b.xlsx")]
    )
    assert row_multiset(store.read("form-doses.v2").select("PatNo", "Dose")) == {
        ("1", "2"): 2,
        ("4", "5"): 1,
    }
    unusable_paths = {row.file_path for row in store.read("unusable_files").collect()}
    assert unusable_paths == {path for path, *_, n_records in expected if not n_records}
