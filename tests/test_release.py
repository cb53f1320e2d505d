import warnings
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortgate.jobs import releases, releases_sql, shared_sql
from cohortgate.operators import doubts
from cohortgate.operators.projection import UnknownFieldError, mid_month_field
from cohortgate.plans import amendments, programme, refresh
from cohortgate.plans.release import (
    ExportMismatchError,
    release_extract_folder,
    release_study,
    write_release_set,
)
from cohortgate.plans.studies import Extract, PackedTrialNumbers, RosterStudy
from cohortgate.sinks.resumable import AlreadyCompleteError, is_complete
from cohortgate.sinks.store import TableStore
from cohortgate.sources.delimited import scan_table_set
from cohortgate.sources.tables import SCHEMAS, TrialTables
from cohortgate.sources.workbooks import CONSENT_HEADERS
from tests.support import (
    CONSENT_REFUSED,
    CONSENT_GIVEN,
    row_multiset,
    connect_duckdb,
    get_file_mtimes,
    make_df,
    read_file_lines,
    read_tsv_rows,
    workbook,
)

RELEASE_DATE = date(2020, 3, 1)
IDENTIFYING_COLUMNS = {
    *(
        "initf03",
        "nhsnof03",
        "dob",
        "compby",
        "comment_flagged",
        "regdob",
        "patinitials",
    ),
    *("nhsno", "regconsultant", "invname", "form_initials", "form_dob"),
}


def _make_trial_tables(spark, trial="Alder", **extra_rows):
    """Build synthetic tables where participant 1 consents, 2 refuses, and 3 consents but is unlinked."""
    trial_field = {"trial": trial}
    rows_by_table = {
        "consent_manifest": [
            {
                "consent_id": n,
                "patientid": f"P{n}",
                "trialno": f"T{n}",
                **trial_field,
                **flags,
            }
            for n, flags in (
                (1, CONSENT_GIVEN),
                (2, CONSENT_REFUSED),
                (3, CONSENT_GIVEN),
            )
        ],
        "trial_links": [(1, trial, "T1"), (2, trial, "T2"), (2, "Other", "T1")],
        "sequencing_manifest": [(f"P{n}", f"W{n}", f"P{n}_GL") for n in (1, 2, 3)],
        "randomisations": [
            (n, trial, "AB", date(1950, 3, 2), "9990001111", "F") for n in (1, 2)
        ],
        "visits": [
            {
                "visit_id": n,
                "patno": n,
                "assessdaten": "3/2011",
                "comments": "call Ann",
                **trial_field,
            }
            for n in (1, 1, 2)
        ],
        "deaths": [(1, trial, "13/2011", "Other", "at home in Elm Lane"), (1, "Other")],
    }
    return {
        name: make_df(spark, name, rows + extra_rows.get(name, []))
        for name, rows in rows_by_table.items()
    }


def test_release_contains_only_consenting_participants_and_allowed_fields(
    spark, tmp_path
):
    release = release_study(
        programme.ALDER, _make_trial_tables(spark), str(tmp_path), RELEASE_DATE
    )
    assert release.path == f"{tmp_path}/Alder/2020-03-01" and is_complete(
        spark, release.path
    )
    written_tables = {
        path.name: read_tsv_rows(path)
        for path in Path(release.path, "tables").iterdir()
    }
    assert {
        name: [row["patno"] for row in rows] for name, rows in written_tables.items()
    } == {
        **dict.fromkeys(["deaths", "randomisations", "trial_links", "genomes"], ["1"]),
        "visits": ["1", "1"],
    }
    assert written_tables["randomisations"][0]["yobf03"] == "1950"
    assert written_tables["visits"][0]["assessdate"] == "2011-03-15"
    assert written_tables["deaths"][0]["deaddate"] == ""
    for pii_value in ("AB", "1950-03-02", "9990001111", "Ann", "Elm"):
        assert pii_value not in str(written_tables)
    with pytest.raises(AlreadyCompleteError):
        release_study(
            programme.ALDER, _make_trial_tables(spark), str(tmp_path), RELEASE_DATE
        )


def test_genomes_keyed_by_patient_do_not_require_trial_link(spark, tmp_path):
    data = _make_trial_tables(spark, "Fern")
    release = release_study(programme.FERN, data, str(tmp_path), RELEASE_DATE)
    assert row_multiset(
        release.tables["genomes"].select("patientid", "patno", "trialno")
    ) == row_multiset([("P1", 1, "T1"), ("P3", None, None)])
    counts_df = programme.FERN.row_counts(programme.FERN.load(data)).filter(
        "table_name = 'genomes'"
    )
    assert row_multiset(counts_df) == row_multiset(
        [("genomes", 1, 1), ("genomes", None, 1)]
    )


def test_require_sequenced_excludes_unsequenced_participants(spark):
    data = _make_trial_tables(spark, trial_links=[(3, "Alder", "T3")])
    data["sequencing_manifest"] = data["sequencing_manifest"].filter(
        "patientid <> 'P1'"
    )
    study = replace(programme.ALDER, require_sequenced=True)
    assert row_multiset(study.members(study.load(data))) == row_multiset([(3,)])


@pytest.mark.parametrize(
    "extra, finding",
    [
        (
            {
                "consent_manifest": [
                    {
                        "consent_id": 9,
                        "trial": "Alder",
                        "trialno": "T1",
                        **CONSENT_GIVEN,
                    }
                ]
            },
            ("repeated_key", "trialno", "T1", 2),
        ),
        ({"trial_links": [(1, "Alder", "T3")]}, ("repeated_key", "patno", "1", 2)),
        ({"deaths": [(None, "Alder")]}, ("null_key", "deaths", "patno", 1)),
    ],
)
def test_key_violation_is_reported_and_blocks_release(spark, tmp_path, extra, finding):
    release = release_study(
        programme.ALDER, _make_trial_tables(spark, **extra), str(tmp_path), RELEASE_DATE
    )
    assert not release.published and row_multiset(release.findings) == row_multiset(
        [finding]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["_findings"]


def test_excluded_extract_is_not_validated_or_written(spark, tmp_path):
    data = _make_trial_tables(spark, "Birch", deaths=[(None, "Birch")])
    release = release_study(programme.BIRCH, data, str(tmp_path), RELEASE_DATE)
    assert release.published and not Path(release.path, "tables/deaths").exists()


def test_extract_requires_key_column():
    with pytest.raises(ValueError, match="must release patno"):
        Extract("visits", ["hb"])


def test_failed_release_resumes_with_original_cohort(spark, tmp_path):
    data = _make_trial_tables(spark)
    failing_df = (
        data["visits"]
        .repartition(2)
        .withColumn("hb", F.expr("double(raise_error('disk full'))"))
    )
    with pytest.raises(Exception, match="disk full"):
        release_study(
            programme.ALDER, {**data, "visits": failing_df}, str(tmp_path), RELEASE_DATE
        )
    release_dir = tmp_path / "Alder/2020-03-01"
    assert (
        not is_complete(spark, str(release_dir))
        and not (release_dir / "tables/visits").exists()
    )
    mtimes_before = get_file_mtimes(release_dir / "tables")

    data["consent_manifest"] = data["consent_manifest"].withColumn(
        "valid_consent", F.lit(True)
    )
    release = release_study(programme.ALDER, data, str(tmp_path))
    assert release.path == str(release_dir)
    assert (release.receipts["deaths"]["run"], release.receipts["visits"]["run"]) == (
        1,
        2,
    )
    assert mtimes_before.items() <= get_file_mtimes(release_dir / "tables").items()
    assert [row["patno"] for row in read_tsv_rows(release_dir / "tables/visits")] == [
        "1",
        "1",
    ]


def test_roster_release_aborts_before_write_on_unknown_field_or_strict_key_check(
    spark, awkward_dir, tmp_path
):
    data = TrialTables(spark, awkward_dir)
    with pytest.raises(UnknownFieldError):
        release_study(
            replace(programme.ROWAN, denylist=["NHSNumber"]),
            data,
            str(tmp_path),
            RELEASE_DATE,
        )
    strict_study = replace(programme.ROWAN, require_unique_keys=True)
    assert not release_study(strict_study, data, str(tmp_path), RELEASE_DATE).published
    assert not (tmp_path / "Rowan").exists()


def test_sql_extracts_are_scoped_to_study_filtered_by_consent_and_validated(
    spark, tmp_path
):
    (tmp_path / "deaths.sql").write_text(
        "SELECT patno, count(*) AS n FROM deaths GROUP BY patno"
    )
    (tmp_path / "visits.sql").write_text("SELECT visit_id AS patno FROM visits")
    data = _make_trial_tables(spark)
    output_dir = f"{tmp_path}/out"
    release = release_extract_folder(
        programme.ALDER, data, str(tmp_path), output_dir, RELEASE_DATE
    )
    assert read_tsv_rows(f"{release.path}/tables/deaths") == [{"patno": "1", "n": "1"}]
    assert read_tsv_rows(f"{release.path}/tables/visits") == [{"patno": "1"}] * 2

    (tmp_path / "keyless.sql").write_text("SELECT hb FROM visits")
    rejected_release = release_extract_folder(
        programme.ALDER, data, str(tmp_path), output_dir
    )
    assert row_multiset(rejected_release.findings) == row_multiset(
        [("no_key_column", "keyless.sql", "patno", 3)]
    )


def test_releases_study_from_directory_of_delimited_files(spark, tmp_path):
    # The staff name and birth dates are synthetic.
    (tmp_path / "Reg.txt").write_text(
        "PersonId|REGTrialNo|REGDOB|CompBy\n1|110675|1950/03/02|Ann\n2|110676|1951/01/01|Ann\n"
    )
    (tmp_path / "Lab.txt").write_text("PersonId|Hb.g\n1|9.50\n2|8\nNA|7\n")
    (tmp_path / "Sites.txt").write_text("Site|Contact\n11|Ann\n")
    forms = scan_table_set(spark, str(tmp_path))
    study = RosterStudy(
        name="Elm",
        key="personid",
        forms=list(forms),
        numbers=PackedTrialNumbers({"Reg": "REGTrialNo"}),
        denylist=["CompBy"],
        birth_years={"REGDOB": "REGYOB"},
    )
    consent_form = {
        "consent_id": 9,
        "trial": "Elm",
        "trialno": "011-0675",
        **CONSENT_GIVEN,
    }
    data = {**_make_trial_tables(spark, consent_manifest=[consent_form]), **forms}
    release = release_study(study, data, f"{tmp_path}/out", RELEASE_DATE)
    assert {name: read_tsv_rows(f"{release.path}/tables/{name}") for name in forms} == {
        "Reg": [{"PersonId": "1", "REGYOB": "1950", "trialno": "011-0675"}],
        "Lab": [{"PersonId": "1", "Hb.g": "9.50", "trialno": "011-0675"}],
        "Sites": [],
    }


def test_headerless_file_does_not_leak_pii_through_column_names(spark, tmp_path):
    # The initials, NHS numbers and staff name are synthetic.
    file_contents = [
        "PatNo|PatInitials|NHSNo|CompBy|Arm\n1|AB|9990001111|Ann|x\n1|AB\n",
        "2|CD|9990002222",
    ]
    inbox_rows = [
        (f"f{n}", "form", "enrolment", None, body)
        for n, body in enumerate(file_contents)
    ]
    data = {
        **_make_trial_tables(spark, "Cedar"),
        "inbox_files": make_df(spark, "inbox_files", inbox_rows),
    }
    release = release_study(programme.CEDAR, data, str(tmp_path), RELEASE_DATE)
    assert read_tsv_rows(f"{release.path}/tables/enrolment") == [
        {"PatNo": "1", "Arm": "x", "trialno": "T1"}
    ]
    assert [
        row['"record_no"'] for row in read_tsv_rows(f"{release.path}/audit/quarantine")
    ] == ["2"]


def test_keyless_forms_redact_trial_number_and_withheld_files_are_reported(
    spark, tmp_path
):
    # The initials, NHS number and staff name are synthetic.
    file_contents = {
        "enrolment": "PatNo|PatInitials|NHSNo\n1|AB|9990001111\n",
        "drug_lots": "Lot|TrialNo\nL1|999-0001\n",
        "sites": "Site|CompBy\n1|Ann\n2|Ann\n",
    }
    inbox_rows = [
        (name, "form", name, None, body) for name, body in file_contents.items()
    ]
    data = {
        **_make_trial_tables(spark, "Cedar"),
        "inbox_files": make_df(spark, "inbox_files", inbox_rows),
    }
    assert release_study(
        programme.CEDAR_INTERIM, data, str(tmp_path), RELEASE_DATE
    ).published
    release = release_study(programme.CEDAR, data, str(tmp_path), RELEASE_DATE)
    assert read_tsv_rows(f"{release.path}/tables/drug_lots") == [
        {"Lot": "L1", "TrialNo": ""}
    ]
    [withheld_row] = read_tsv_rows(f"{release.path}/audit/withheld_files")
    assert list(withheld_row.values()) == ['"sites"', '"sites"', "2"]


def test_releases_wide_extract(spark, tmp_path):
    month_cols = [f"m{n}" for n in range(19)]
    value_cols = [f"v{n}" for n in range(63)]
    schema = ", ".join(
        [
            "patno long",
            *(f"{m} string" for m in month_cols),
            *(f"{v} double" for v in value_cols),
        ]
    )
    data = {
        **_make_trial_tables(spark),
        "history": make_df(spark, schema, [(1, *["3/2011"] * 19, *[4e-5] * 63)]),
    }
    data["trial_links"] = make_df(spark, "patno long, trialno string", [(1, "T1")])
    fields = [
        "patno",
        *(mid_month_field(column, column) for column in month_cols),
        *value_cols,
    ]
    study = replace(programme.ALDER, extracts={"history": Extract("history", fields)})
    [row] = read_tsv_rows(
        f"{release_study(study, data, str(tmp_path), RELEASE_DATE).path}/tables/history"
    )
    assert list(row.values()) == ["1", *["2011-03-15"] * 19, *["0.00004"] * 63]


def test_release_with_unexpected_table_is_not_marked_complete(spark, tmp_path):
    tables = {"t": make_df(spark, "a int, b int", [(1, 2)])}
    assert is_complete(spark, write_release_set(spark, tables, f"{tmp_path}/good").path)
    (tmp_path / "bad/tables/stray").mkdir(parents=True)
    (tmp_path / "bad/tables/stray/part.txt").write_text("a\n1\n")
    with pytest.raises(ExportMismatchError, match="stray"):
        write_release_set(spark, tables, f"{tmp_path}/bad")
    assert not is_complete(spark, f"{tmp_path}/bad")


# Overrides of the default column rules, keyed by (study, extract). Each column maps to its
# expected SQL expression, or to None if it is omitted.
COLUMN_OVERRIDES = {
    ("Alder", "trial_links"): {"v5_addition": "'TRUE'"},
    ("Birch", "trial_links"): {"v5_addition": "'TRUE'"},
    ("Alder", "seccandeath"): {"secctypeoth": None},
    ("Birch", "medhist"): {"lymassessdate": "NULL"},
    ("Fern", "randomisations"): {"racef03": None, "trialnof03": None},
}


def _expected_column_sql(columns):
    """Map each released column name to the SQL expression for its expected value."""
    expressions = {}
    for name, dtype in columns:
        if name.endswith("daten"):
            expressions[name[:-1]] = shared_sql.mid_month_date(name)
        elif name == "dob":
            expressions["yobf03"] = "year(dob)"
        elif name not in IDENTIFYING_COLUMNS:
            expressions[name] = (
                "NULL"
                if name.endswith("oth")
                else name + "::DATE" * (dtype == "TIMESTAMP")
            )
    return expressions


def _normalize_value(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return str(value or "")


def test_catalog_tables_match_source_forms_filtered_to_cohort(
    spark, medium_dir, tmp_path
):
    catalog_rows = releases.release_settled_catalog(
        spark, medium_dir, str(tmp_path), RELEASE_DATE
    ).collect()
    assert row_multiset([(row.trial,) for row in catalog_rows]) == {
        ("Alder",): 27,
        ("Birch",): 22,
        ("Fern",): 4,
    }
    conn = connect_duckdb(medium_dir)
    conn.sql(f"CREATE TABLE members AS WITH {releases_sql.SETTLED_COHORT} FROM members")
    source_queries = {
        "trial_links": "SELECT DISTINCT * FROM trial_links",
        **{
            form: f"SELECT trial, patno, unnest({form}) FROM {table} WHERE {form} IS NOT NULL"
            for table in SCHEMAS
            if table.startswith("form_")
            for form in conn.sql(f"FROM {table}").columns[2:]
        },
    }
    samples = {
        tuple(map(_normalize_value, row))
        for row in conn.sql("FROM sequencing_manifest").fetchall()
    }
    for trial, name, n_rows, _ in catalog_rows:
        table_dir = tmp_path / trial / "2020-03-01/tables" / name
        header = read_file_lines(table_dir)[0][0].split("\t")
        actual_rows = [
            tuple(map(_normalize_value, row.values()))
            for row in read_tsv_rows(table_dir)
        ]
        assert len(actual_rows) == n_rows > 0
        if name == "genomes":
            assert {row[:-2] for row in actual_rows} <= samples
            continue
        source = conn.sql(source_queries.get(name, f"FROM {name}"))
        expected_exprs = _expected_column_sql(
            zip(source.columns, map(str, source.types))
        )
        if trial == "Fern" and name in source_queries:
            expected_exprs = {column: column for column in source.columns}
        expected_exprs |= {"trial": None, **COLUMN_OVERRIDES.get((trial, name), {})}
        assert set(header) == {
            column for column, expr in expected_exprs.items() if expr
        }
        expected_rows = conn.sql(
            f"""SELECT {", ".join(expected_exprs[column] for column in header)} FROM source
            SEMI JOIN members USING (trial, patno) WHERE trial = '{trial}'"""
        )
        assert row_multiset(actual_rows) == row_multiset(
            map(_normalize_value, row) for row in expected_rows.fetchall()
        )


def test_rejected_catalog_study_is_not_written_and_does_not_block_others(
    spark, medium_dir, tmp_path
):
    releases.release_full_extract_catalog(
        spark, medium_dir, str(tmp_path), RELEASE_DATE
    )
    assert {marker.parts[-3] for marker in tmp_path.rglob("_COMPLETE")} == {
        "Alder",
        "Fern",
    }
    assert not (tmp_path / "Birch").exists() and list(
        tmp_path.glob("_findings/Birch-*")
    )


def test_null_key_in_filtered_out_rows_does_not_block_release(spark, tmp_path):
    data = _make_trial_tables(spark, deaths=[(None, "Alder", None, "Unknown")])
    study = replace(
        programme.ALDER, extracts={"d": Extract("deaths", rows="deadcaus = 'Other'")}
    )
    assert release_study(study, data, str(tmp_path), RELEASE_DATE).published


def test_refresh_resumes_and_excludes_identifying_fields(
    spark, medium_dir, tmp_path, monkeypatch
):
    data = TrialTables(spark, medium_dir)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "feed_tables", None)
        refresh.refresh_programme(spark, data, str(tmp_path), RELEASE_DATE)
    assert not is_complete(spark, str(tmp_path))
    mtimes_before = {
        **get_file_mtimes(tmp_path / "manifests"),
        **get_file_mtimes(tmp_path / "releases"),
    }

    summary_df = refresh.refresh_programme(spark, data, str(tmp_path))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert {path.name for path in tmp_path.glob("releases/[A-Z]*/*")} == {"2020-03-01"}
    steps = {row.step for row in summary_df.collect()}
    assert steps >= {
        "feed",
        "reconciliation",
        *(f"releases/{s.name}" for s in programme.STUDIES),
    }
    for row in summary_df.filter(
        "step LIKE 'releases/%' AND outcome = 'written'"
    ).collect():
        lines_per_file = read_file_lines(
            tmp_path / row.step / "2020-03-01/tables" / row.table_name
        )
        assert sum(len(lines) - 1 for lines in lines_per_file) == row.n_rows
        assert IDENTIFYING_COLUMNS.isdisjoint(lines_per_file[0][0].lower().split("\t"))
    assert {path.name for path in tmp_path.glob("releases/Poplar/*/audit/*")} == {
        *("participant_manifest", "table_dims", "null_profile", "free_text")
    }
    assert {
        row.step for row in summary_df.filter("outcome <> 'written'").collect()
    } == {"releases/Birch"}
    assert not is_complete(spark, str(tmp_path))

    deduped_links_df = (
        data["trial_links"]
        .filter("patno IS NOT NULL")
        .dropDuplicates(["trial", "patno"])
    )
    valid_forms = {
        name: data[name].filter("patno IS NOT NULL") for name in programme.LINKED_FORMS
    }
    release_mtimes = get_file_mtimes(tmp_path / "releases")
    summary_df = refresh.refresh_programme(
        spark, {**data, **valid_forms, "trial_links": deduped_links_df}, str(tmp_path)
    )
    assert release_mtimes.items() < get_file_mtimes(tmp_path / "releases").items()
    assert summary_df.filter("outcome <> 'written'").isEmpty() and is_complete(
        spark, str(tmp_path)
    )
    assert is_complete(spark, f"{tmp_path}/releases/Birch/2020-03-01")
    final_mtimes = get_file_mtimes(tmp_path)
    assert row_multiset(
        refresh.refresh_programme(spark, data, str(tmp_path))
    ) == row_multiset(summary_df)
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_refresh_releases_new_data_and_excludes_withdrawn_participants(spark, tmp_path):
    received_at = datetime(2019, 1, 1)
    consent_workbook = workbook(
        [
            list(CONSENT_HEADERS),
            (4, "Alder", "P4", "T4", True, False, False, False),
            (2, "Alder", "P2", "T2", True, False, False, False),
            (None, "Alder", "P5", "T5", True, False, False, False),
        ]
    )
    biobank_workbook = workbook([("PatientID", "TrialNo"), ("P4 (Poplar)", "T4")])
    rows_by_table = {
        "inbox_files": [
            ("c", "consent", None, received_at, None, consent_workbook),
            ("cut", "consent", None, received_at, None, consent_workbook[:99]),
            ("b", "biobank", None, received_at, None, biobank_workbook),
            (
                "p",
                "plate",
                None,
                received_at,
                "\n" * 6 + "Sample ID,Sample Well\nP4_T1,L_DNA_A1\n",
            ),
        ],
        "consent_updates": [(1, 1, received_at, received_at, True)] * 2,
        "delivery_report": [
            (n, None, "L-DNA_A01", "D", None, f"/run{n}") for n in (1, 2)
        ],
    }
    data = {name: make_df(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}
    data.update(
        _make_trial_tables(spark, trial_links=[(4, "Alder", "T4"), (5, "Alder", "T5")])
    )
    summary_df = refresh.refresh_programme(
        spark, data, str(tmp_path), RELEASE_DATE, [programme.ALDER]
    )

    tables_dir = tmp_path / "releases/Alder/2020-03-01/tables"
    assert read_tsv_rows(tables_dir / "trial_links") == [
        {"trialno": "T4", "patno": "4"}
    ]
    assert [row["path"] for row in read_tsv_rows(tables_dir / "genomes")] == ["/run2"]
    row_counts = {
        row.table_name: row.n_rows
        for row in summary_df.collect()
        if "consent" in row.step
    }
    assert row_counts == {
        "consent_manifest": 3,
        "forms_without_id": 1,
        "unusable_workbooks": 1,
    }
    report = {
        row['"consent_id"']: row for row in read_tsv_rows(tmp_path / "reconciliation")
    }
    assert report["4"]['"category"'] == '"all_agree"'


def test_deduplicates_matching_forms_and_withholds_conflicts(spark):
    id_pairs = [
        (None, "T1"),
        ("P1", "T1"),
        ("P1", "T1"),
        ("P1", None),
        ("P2", "T2"),
        ("P3", "T2"),
    ]
    forms = [
        {"consent_id": n, "patientid": p, "trialno": t, **CONSENT_GIVEN}
        for n, (p, t) in enumerate(id_pairs)
    ]
    refusal = {"consent_id": 9, "patientid": "P9", "trialno": "T1", **CONSENT_REFUSED}
    retained_df, removed_df = doubts.settle_forms(
        make_df(spark, "consent_manifest", [*forms, refusal])
    )
    assert row_multiset(retained_df.select("consent_id")) == row_multiset([(1,), (9,)])
    assert dict(removed_df.select("consent_id", "reason").collect()) == {
        **dict.fromkeys([0, 2, 3], "repeat"),
        **dict.fromkeys([4, 5], "conflict"),
    }


def _make_participants_df(spark, *patnos):
    return make_df(
        spark, "trial string, patno long", [("T", patno) for patno in patnos]
    )


def test_append_adds_only_new_members_and_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    tables = {"forms": _make_participants_df(spark, 1, 1, 2, 3)}
    marker_cols = {"forms": "added"}
    assert (
        amendments.append_new_members(
            store, tables, _make_participants_df(spark, 1), marker_cols
        )
        == 1
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        amendments.append_new_members(
            store, tables, _make_participants_df(spark, 2, 2), marker_cols
        )
        == 1
    )
    assert (
        amendments.append_new_members(
            store, tables, _make_participants_df(spark, 1, 2), marker_cols
        )
        == 0
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert row_multiset(store.read("forms")) == row_multiset(
        [("T", 1, False), ("T", 1, False), ("T", 2, True)]
    )


def test_purge_removes_only_withdrawn_members_and_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    amendments.append_new_members(
        store,
        {"forms": _make_participants_df(spark, 1, 1, 2)},
        _make_participants_df(spark, 1, 2, 3),
    )
    removed_df = amendments.purge_withdrawn(store, _make_participants_df(spark, 2, 4))
    assert (
        row_multiset(removed_df)
        == row_multiset(store.read("removal_log"))
        == row_multiset([("T", 1, 2), ("T", 3, 0)])
    )
    assert (
        row_multiset(store.read("forms"))
        == row_multiset(store.read("members"))
        == row_multiset([("T", 2)])
    )
    on_disk_df = spark.read.parquet(f"{tmp_path}/tables/forms")
    assert row_multiset(on_disk_df.select("trial", "patno")) == row_multiset([("T", 2)])
    assert (
        amendments.purge_withdrawn(store, _make_participants_df(spark, 2, 4)).count()
        == 0
    )
    assert store.version == 2


def test_purge_warns_until_files_from_previous_runs_are_deleted(spark, tmp_path):
    participants_df = _make_participants_df(spark, 1, 2)
    remaining_df = _make_participants_df(spark, 2)
    amendments.append_new_members(
        TableStore(spark, str(tmp_path)), {"forms": participants_df}, participants_df
    )
    stale_files = {str(path) for path in tmp_path.glob("tables/*/*/*.parquet")}
    for _ in range(2):
        with pytest.warns(amendments.PurgeUnfinishedWarning):
            amendments.purge_withdrawn(TableStore(spark, str(tmp_path)), remaining_df)
    for deletion_list in tmp_path.glob("to_destroy/v*.txt"):
        assert set(deletion_list.read_text().split()) == stale_files
    for path in stale_files:
        Path(path).unlink()
    with warnings.catch_warnings():
        warnings.simplefilter("error", amendments.PurgeUnfinishedWarning)
        amendments.purge_withdrawn(TableStore(spark, str(tmp_path)), remaining_df)
    assert row_multiset(TableStore(spark, str(tmp_path)).read("forms")) == row_multiset(
        remaining_df
    )
