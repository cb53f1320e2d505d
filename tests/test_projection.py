from datetime import date

import pytest

from cohortgate.operators import projection, tablesets
from cohortgate.operators.projection import UnknownFieldError
from tests.support import row_multiset, make_df


@pytest.fixture
def forms(spark):
    # The staff name and birth date are synthetic.
    return {
        "reg": make_df(
            spark,
            "`Sample.ID` string, compby string, DOB string",
            [("s", "Ann", "1950/03/02")],
        ),
        "lab": make_df(
            spark, "COMPBY string, hb double", [("Ann", 1.5), (None, float("nan"))]
        ),
    }


def test_allowlist_selects_only_listed_fields_in_order(spark):
    source_df = make_df(
        spark,
        "id long, month string, hb double, secret string",
        [(7, "3/2011", 1.0, "x")],
    )
    projected_df = projection.project_allowlist(
        source_df,
        [
            projection.mid_month_field("seen", "month"),
            projection.kept("patno", "id"),
            projection.null_field("hb"),
            projection.null_field("absent"),
            projection.constant_field("added", True),
        ],
    )
    assert projected_df.schema.simpleString() == (
        "struct<seen:date,patno:bigint,hb:double,absent:string,added:boolean>"
    )
    assert row_multiset(projected_df) == row_multiset(
        [(date(2011, 3, 15), 7, None, None, True)]
    )
    assert projection.project_allowlist(source_df).columns == source_df.columns


def test_deidentify_ignores_case_and_converts_birth_dates_to_years(forms):
    deidentified = projection.deidentify(forms, ["CompBy", "sample.id"], {"dob": "yob"})
    assert deidentified["lab"].columns == ["hb"]
    assert [row.asDict() for row in deidentified["reg"].collect()] == [{"yob": 1950}]


def test_unknown_denylist_field_raises(forms):
    with pytest.raises(UnknownFieldError, match="NHSNo"):
        projection.drop_denylist(forms, ["CompBy", "NHSNo"])
    with pytest.raises(UnknownFieldError, match="birthdate"):
        projection.deidentify(forms, [], {"birthdate": "yob"})


def test_read_denylist_handles_comments_blank_lines_and_crlf(spark, tmp_path):
    (tmp_path / "deny.txt").write_bytes(b"\xef\xbb\xbfCompBy\r\n\r\n# staff\r\nNHSNo ")
    assert projection.read_denylist(spark, f"{tmp_path}/deny.txt") == (
        "CompBy",
        "NHSNo",
    )


def test_renaming_redacting_and_dropping_incomplete_rows(forms):
    assert projection.select_rename(forms["reg"], {"Sample.ID": "id"}).columns == ["id"]
    redacted_df = projection.redact_columns(forms["lab"], ["hb"])
    assert redacted_df.dtypes == forms["lab"].dtypes
    assert row_multiset(redacted_df) == row_multiset([("Ann", None), (None, None)])
    assert projection.drop_incomplete(forms["lab"]).count() == 1
    assert projection.drop_incomplete(forms["lab"], ["hb"]).count() == 2


def test_table_sets_are_projected_and_unioned_by_column_name(forms):
    assert list(tablesets.select_existing_columns(forms, ["hb"])) == ["lab"]
    assert row_multiset(tablesets.union_manifests(forms, ["compby"])) == row_multiset(
        [("Ann",), ("Ann",), (None,)]
    )


def test_collect_distinct_keys_skips_empty_values_and_tables_without_key_column(
    spark, forms
):
    trial_numbers_df = make_df(
        spark, "TrialNo string", [("1",), ("1",), ("",), (None,), (" ",)]
    )
    keys_df = tablesets.collect_distinct_keys(
        {"b": {"t": trial_numbers_df, **forms}, "a": {"t": trial_numbers_df}}, "trialno"
    )
    assert row_multiset(keys_df) == row_multiset(
        [("1", ["a", "b"], 4), (" ", ["a", "b"], 2)]
    )
