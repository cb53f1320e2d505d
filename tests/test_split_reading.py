"""Tests that delimited parsing is independent of split boundaries. Malformed input is synthetic."""

import csv
import io
import random
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortgate.jobs import intake
from cohortgate.sinks.snapshots import read_snapshot
from cohortgate.sources import record_tasks
from cohortgate.sources.delimited import scan_delimited, scan_table_set, split_fields
from cohortgate.sources.records import UnclosedQuoteError, scan_records
from tests.support import row_multiset, get_executed_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TEXT_FRAGMENTS = ['"', '"', '""', "|", "|", "\n", "\r\n", "a", " ", "é", "#", "\\"]


@pytest.fixture(autouse=True)
def several_splits_per_task(settings):
    settings({"spark.sql.files.maxPartitionNum": "5"})


def parse_reference_records(text):
    """Return each record's start line and fields via ``csv``, or ``None`` on an unclosed quote."""
    reader = csv.reader(io.StringIO(text + "\nend", newline=""), delimiter="|")
    records, line_no = [], 1
    for fields in reader:
        records += [(line_no, fields)] * bool(fields)
        line_no = reader.line_num + 1
    return records[:-1] if records[-1][1] == ["end"] else None


@given(st.lists(st.integers(0, 3), min_size=1), st.integers(0, 1))
def test_composed_transitions_match_sequential_state_machine(
    transitions, initial_state
):
    states = [state := transitions[0] >> initial_state & 1] + [
        state := transition >> state & 1 for transition in transitions[1:]
    ]
    assert (
        record_tasks.apply_state_transitions(
            np.array(transitions), initial_state
        ).tolist()
        == states
    )


@examples(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(), split_bytes=st.integers(9, 90))
def test_scan_records_matches_sequential_reader_at_any_split_size(
    spark, settings, tmp_path_factory, seed, split_bytes
):
    rng = random.Random(seed)
    folder = tmp_path_factory.mktemp("texts")
    expected = []
    for file_no in range(12):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 90)))
        text += '"' * (parse_reference_records(text) is None)
        (folder / str(file_no)).write_bytes(text.encode())
        expected += [
            (str(file_no), n, *record)
            for n, record in enumerate(parse_reference_records(text))
        ]
    settings({MAX_PARTITION_BYTES_KEY: str(split_bytes)})
    records = scan_records(spark, str(folder), "|")
    file_name = F.substring_index("file", "/", -1)
    fields = split_fields(F.col("record"), "|")
    actual_df = records.headers.union(records.data).select(
        file_name, "record_no", "line_no", fields
    )
    assert row_multiset(actual_df) == row_multiset(expected)


@pytest.mark.parametrize("split_bytes", ["97", "1000", "128m"])
def test_parses_unescaped_quotes_and_multiline_fields_without_shuffle(
    spark, settings, tmp_path, split_bytes
):
    notes = [
        'node 2" wide',
        'two\nlines|5"',
        '"said"',
        "\n" * 300,
        ' 1" and 2" ',
        "a\r\nb\r",
        "\\",
    ]
    rows = [(row_id, notes[row_id % len(notes)]) for row_id in range(100)]

    def quote_if_needed(note):
        needs_quotes = note[0] == '"' or any(char in note for char in "|\r\n")
        return '"' + note.replace('"', '""') + '"' if needs_quotes else note

    text = "\ufeff\n\nid|note\n" + "".join(
        f"{n}|{quote_if_needed(note)}\n" for n, note in rows
    )
    (tmp_path / "notes [1].txt").write_bytes(text.encode())
    settings(
        {
            MAX_PARTITION_BYTES_KEY: split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    tables = scan_table_set(
        spark, str(tmp_path), schemas={"notes [1]": "id long, note string"}
    )
    assert row_multiset(tables["notes [1]"]) == row_multiset(rows)
    assert "ShuffleQueryStage" not in get_executed_plan(tables["notes [1]"])


def test_changing_split_size_after_scan_does_not_affect_rows(spark, settings, tmp_path):
    (tmp_path / "a.txt").write_text("n|v\n" + '1|"x\ny"\n' * 50)
    settings({MAX_PARTITION_BYTES_KEY: "31"})
    df = scan_delimited(spark, str(tmp_path))
    settings({MAX_PARTITION_BYTES_KEY: "128m"})
    assert row_multiset(df) == {("1", "x\ny"): 50}


def test_unclosed_quote_error_reports_line_number(spark, settings, tmp_path):
    (tmp_path / "cut.txt").write_text('n|v\n1|"a\nb"\n2|"cut off\n' + "3|x\n" * 40)
    settings({MAX_PARTITION_BYTES_KEY: "32"})
    with pytest.raises(UnclosedQuoteError, match="cut.txt: the record on line 4 "):
        scan_delimited(spark, str(tmp_path))


def test_malformed_records_fail_the_load_or_are_quarantined(spark, tmp_path):
    (tmp_path / "doses.txt").write_text('N|Dose\n1|2.5\n"2\n"|3|4\n3|much\nNA|""\n')
    args = spark, f"{tmp_path}/doses.txt", f"{tmp_path}/out", "n long, dose double"
    with pytest.raises(Exception, match=r"doses.txt, line [35]: "):
        intake.load_large_form_file(*args)
    assert not (tmp_path / "out/snapshot").exists()
    loaded_df = intake.load_large_form_file(*args, set_aside=True)
    assert row_multiset(loaded_df) == row_multiset([(1, 2.5), (None, None)])
    malformed_df = read_snapshot(spark, f"{tmp_path}/out/snapshot")["misfits"]
    assert row_multiset(malformed_df.drop("file")) == row_multiset(
        [(3, '"2\n"|3|4', "3 fields instead of 2"), (5, "3|much", "dose is no double")]
    )
    with pytest.raises(ValueError, match="header does not conform"):
        intake.load_large_form_file(*args[:3], "dose double, n long")


def test_schema_inference_uses_all_values_and_keeps_zero_padded_codes_as_strings(
    spark, tmp_path
):
    lines = [
        "n|n|site|flag|day|at||odd",
        "1|1|011|TRUE|2020-02-29|2020-01-01|NA|2020-02-28",
        "-2|1.5|12||2020-03-01|2020-01-01 10:30:00||2020-02-30",
    ]
    (tmp_path / "a.txt").write_text("\n".join(lines))
    df = intake.load_large_form_file(spark, f"{tmp_path}/a.txt")
    assert df.columns == ["n0", "n1", "site", "flag", "day", "at", "_c6", "odd"]
    first_row = (
        1,
        1.0,
        "011",
        True,
        date(2020, 2, 29),
        datetime(2020, 1, 1),
        None,
        "2020-02-28",
    )
    assert first_row in row_multiset(df) and dict(df.dtypes)["n1"] == "double"


@pytest.mark.parametrize("name", ["_late [1]", "sent 10:30"])
def test_file_with_name_unsupported_by_spark_is_read_in_splits(
    spark, settings, tmp_path, name
):
    (tmp_path / f"{name}.txt").write_text("\ufeffn|v\n" + '1|"x\ny"\n2|5" node\n' * 30)
    settings({MAX_PARTITION_BYTES_KEY: "23"})
    df = scan_table_set(spark, str(tmp_path))[name]
    assert df.columns == ["n", "v"] and row_multiset(df) == {
        ("1", "x\ny"): 30,
        ("2", '5" node'): 30,
    }
    with pytest.raises(FileNotFoundError):
        scan_delimited(spark, f"{tmp_path}/{name}.absent")


@pytest.mark.parametrize("text", ["", "\n\n", "n\n"])
def test_file_without_records_returns_empty_dataframe(spark, tmp_path, text):
    (tmp_path / "a.txt").write_text(text)
    df = scan_delimited(spark, str(tmp_path), schema="n long")
    assert df.dtypes == [("n", "bigint")] and not df.collect()


def test_non_utf8_input_requires_explicit_supported_encoding(spark, settings, tmp_path):
    rows = [("1", "plain"), ("2", "5 € “dose”\n±µg"), ("3", "café")]
    text = 'n|note\r\n1|plain\r\n2|"5 € “dose”\n±µg"\r\n3|café\r\n'
    (tmp_path / "a.txt").write_bytes(text.encode("cp1252"))
    settings({MAX_PARTITION_BYTES_KEY: "9"})
    path = f"{tmp_path}/a.txt"
    output = f"{tmp_path}/out"
    assert row_multiset(
        scan_table_set(spark, str(tmp_path), encoding="cp1252")["a"]
    ) == row_multiset(rows)
    loaded_df = intake.load_large_form_file(spark, path, output, set_aside=True)
    assert row_multiset(loaded_df) == {(1, "plain"): 1}
    malformed_df = read_snapshot(spark, f"{output}/snapshot")["misfits"].select(
        "line_no", "problem"
    )
    assert row_multiset(malformed_df) == row_multiset(
        (line_no, "not valid UTF-8") for line_no in (3, 5)
    )
    for encoding in ("utf-16", "shift_jis", "cp500"):
        with pytest.raises(ValueError, match="single bytes"):
            scan_delimited(spark, path, encoding=encoding)
