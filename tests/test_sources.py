import sys
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortgate.jobs import intake
from cohortgate.sinks.snapshots import read_snapshot
from cohortgate.sources import delimited, extracts, forms, workbook_tasks, workbooks
from cohortgate.sources.plates import parse_plate_samples
from cohortgate.sources.released import scan_released_table
from tests.support import row_multiset, make_df, read_file_lines, workbook


def test_scan_table_set_reads_delimited_folder(spark, tmp_path):
    (tmp_path / "doses.txt").write_text(
        'a.b|c\nNA|\n#x|"p|q"\n"say ""hi""\nthere"|""\n"NA"| y \n'
    )
    (tmp_path / "notes.md").write_text("not a table")
    tables = delimited.scan_table_set(spark, str(tmp_path))
    assert list(tables) == ["doses"] and tables["doses"].columns == ["a.b", "c"]
    assert row_multiset(tables["doses"]) == row_multiset(
        [(None, None), ("#x", "p|q"), ('say "hi"\nthere', None), (None, " y ")]
    )


def test_scan_delimited_applies_types_adds_source_file_and_rejects_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "a.txt").write_text("id|hb\n1|9.5\n")
    typed_df = delimited.scan_delimited(
        spark, str(tmp_path), schema="id long, hb double", origin="file"
    )
    assert row_multiset(typed_df) == row_multiset([(1, 9.5, f"file:{tmp_path}/a.txt")])
    assert row_multiset(
        delimited.scan_delimited(spark, str(tmp_path), infer_types=True)
    ) == row_multiset([(1, 9.5)])
    (tmp_path / "b.txt").write_text("hb|id\n8|2\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.scan_delimited(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "line_end, inner", [("\n", " "), ("\n", "\n\n"), ("\r\n", "\n")]
)
def test_large_delimited_file_is_split_across_partitions(
    spark, settings, tmp_path, line_end, inner
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(str(n), f'say "{n}"|{inner}' * (n % 4) or None) for n in range(500)]
    lines = [
        "a.b|c",
        *(
            f'{n}|"{text.replace(chr(34), chr(34) * 2)}"' if text else f"{n}|NA"
            for n, text in rows
        ),
    ]
    (tmp_path / "big.txt").write_bytes(line_end.join([*lines, "", ""]).encode())
    df = delimited.scan_delimited(spark, str(tmp_path))
    assert row_multiset(df) == row_multiset(rows) and df.columns == ["a.b", "c"]
    assert df.select(F.spark_partition_id()).distinct().count() > 3
    (tmp_path / "other.txt").write_text("c|a.b\nx|1\n")
    with pytest.raises(Exception, match="header"):
        delimited.scan_delimited(spark, str(tmp_path)).collect()


def test_scan_released_table_keeps_rows_equal_to_header(spark, tmp_path):
    (tmp_path / "a.txt").write_text("arm\nA\narm\nB\narm\n")
    (tmp_path / "b.txt").write_text("arm\n")
    assert row_multiset(scan_released_table(spark, str(tmp_path))) == {
        ("A",): 1,
        ("B",): 1,
        ("arm",): 2,
    }


def test_plate_files_are_parsed_with_per_file_header_and_preamble(spark, tmp_path):
    (tmp_path / "usual.csv").write_bytes(
        b"x\r\n" * 5 + b"\r\nSample Well,Sample ID\r\nP_DNA_A1,s\r\n"
    )
    (tmp_path / "short.csv").write_bytes(
        b"\xef\xbb\xbfSample Well,Sample ID\nP-DNA_B02,t\nP-DNA_B03,"
    )
    files_df = delimited.scan_received_files(spark, str(tmp_path), "*.csv")
    skip_lines = F.when(F.col("file_path").endswith("short.csv"), 0).otherwise(6)
    assert row_multiset(
        parse_plate_samples(files_df, ["form_name"], skip_lines)
    ) == row_multiset([("usual", "s", "P-DNA_A01"), ("short", "t", "P-DNA_B02")])


def _make_form_files_df(spark, *bodies):
    rows = [(f"f{index}", "doses", body) for index, body in enumerate(bodies)]
    return make_df(spark, "file_path string, form_name string, body string", rows)


def test_form_columns_align_by_name_and_malformed_records_are_rejected(spark):
    records = forms.form_records(
        _make_form_files_df(
            spark, 'A|B\r\n1|"x\r\ny"\r\n\r\n2\r\n3|5" node', "b|C|A\nNA|c|4\n1|2|3|4\n"
        )
    )
    df = forms.build_form_tables(records)["doses"].select(
        "A", "B", "C", *forms.LINEAGE_COLUMNS
    )
    assert row_multiset(df) == row_multiset(
        [
            ("1", "x\r\ny", None, "f0", 1),
            ("3", '5" node', None, "f0", 3),
            ("4", None, "c", "f1", 1),
        ]
    )
    assert row_multiset(
        forms.get_rejected_records(records).select(*forms.LINEAGE_COLUMNS)
    ) == row_multiset([("f0", 2), ("f1", 2)])


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a"|\n' * 100_000
    records = forms.form_records(
        _make_form_files_df(spark, 'A|B\n1|"' + value.replace('"', '""') + '"\n')
    )
    assert (
        forms.explode_form_cells(records).filter("column_name = 'B'").first().value
        == value
    )


def test_large_form_file_is_split_across_partitions_and_keeps_record_numbers(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    n_records = 10 * delimited.RECORDS_PER_CHUNK
    body = "N\n" + "".join(f"{record_no}\n\n" for record_no in range(1, n_records + 1))
    cells = forms.explode_form_cells(
        forms.form_records(_make_form_files_df(spark, body))
    )
    rows = cells.select("record_no", "value", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, str(n)) for n in range(1, n_records + 1)
    ]
    assert len({row[2] for row in rows}) > 2


def _scan_workbooks(spark, **workbooks_by_path):
    return workbooks.scan_workbooks(
        make_df(spark, "file_path string, workbook binary", workbooks_by_path.items())
    )


def test_sheet_cells_preserve_position_type_and_text(spark):
    sheet_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3"><v>1.5E-7</v></c><c><v>3.0</v></c><c r="D3" s="1"/>'
        '<c r="AB3" t="b"><v>0</v></c></row>'
        '<row><c t="str"><f>1+1</f><v>a_x000D_b</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
        "<c><v>0.10000000000000001</v></c><c><v>1E+21</v></c></row>"
    )
    shared_xml = (
        "<si><r><t> Na</t></r><r><t>mé</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si><si><t>NA</t></si>"
    )
    cells = workbooks.explode_sheet_cells(
        _scan_workbooks(spark, f=workbook(sheet_xml=sheet_xml, shared_xml=shared_xml))
    )
    assert row_multiset(cells.drop("file_path")) == row_multiset(
        [
            (3, 1, " Namé", "number", "0.00000015"),
            (3, 2, None, "number", "3"),
            (3, 28, None, "boolean", "FALSE"),
            (4, 1, " Namé", "text", "a\rb"),
            (4, 4, None, "number", "0.1"),
            (4, 5, None, "number", "1" + "0" * 21),
        ]
    )


def test_biobank_workbooks_are_cleaned_and_invalid_files_reported(spark):
    valid_workbook = workbook(
        [
            ("TrialNo", "Box", "PatientID"),
            ("011/0675", 1, "A1Z (P)"),
            (),
            (110675.0, None, "NA (P)"),
            ("NA", 2, ""),
            ("NA", 2, ""),
        ]
    )
    sheets = _scan_workbooks(
        spark,
        good=valid_workbook,
        cut=valid_workbook[:200],
        absent=None,
        other=workbook([("TrialNo",), (1,)]),
    )
    pairings_df, invalid_files_df = workbooks.parse_biobank_pairings(sheets, " (P)")
    assert row_multiset(pairings_df) == row_multiset(
        [
            ("A1Z", "011-0675", "good"),
            ("NA", "110675", "good"),
            *[(None, None, "good")] * 2,
        ]
    )
    errors = dict(invalid_files_df.collect())
    assert (
        set(errors) == {"cut", "absent", "other"}
        and errors["other"] == "lacks PatientID"
    )


@pytest.mark.parametrize("batch_rows", [3, 7, 8, 100])
def test_read_sheets_batches_rows_and_emits_only_an_error_for_corrupt_sheet(
    monkeypatch, batch_rows
):
    monkeypatch.setattr(workbook_tasks, "_BATCH_ROWS", batch_rows)
    numbered_values = [(n, n) for n in (2, 1, 3, 4, 5, 6, 9)] + [(3, 33)]
    sheet_xml = "".join(
        f'<row r="{n}"><c><v>{value}</v></c></row>' for n, value in numbered_values
    )
    # Synthetic corruption: the last cell references a shared string that does not exist.
    xml_by_path = {
        "sound": sheet_xml,
        "damaged": sheet_xml + '<row><c t="s"><v>7</v></c></row>',
    }
    input_batch = pa.record_batch(
        {
            "file_path": list(xml_by_path),
            "workbook": [workbook(sheet_xml=xml) for xml in xml_by_path.values()],
        }
    )
    batches = list(workbook_tasks.read_sheets([input_batch]))
    *valid_rows, error_row = pa.Table.from_batches(batches).to_pylist()
    assert max(map(len, batches)) <= batch_rows
    assert sorted(
        (row["row_no"], row["header"], row["fields"]) for row in valid_rows
    ) == sorted((n, ["1"], [str(value)]) for n, value in dict(numbered_values).items())
    assert error_row["file_path"] == "damaged" and error_row["problem"].startswith(
        "unreadable"
    )


def test_consent_workbooks_are_parsed_into_typed_columns(spark):
    headers = [f"{name} " for name in workbooks.CONSENT_HEADERS]
    workbook_bytes = workbook(
        [
            headers,
            (7.0, "Fern ", "NA", 12, True, "false", "?", 1),
            (7.5, "", None, None, "TRUE ", False, "True", None),
        ]
    )
    assert row_multiset(
        workbooks.parse_checked_consent_forms(
            _scan_workbooks(spark, f=workbook_bytes)
        ).rows
    ) == row_multiset(
        [
            ("f", 2, 7, "Fern ", "NA", "12", True, False, None, None),
            ("f", 3, None, None, None, None, None, False, True, None),
        ]
    )


def test_workbook_jobs_filter_by_kind_and_snapshot_their_results(spark, tmp_path):
    headers = [*workbooks.CONSENT_HEADERS, *workbooks.BIOBANK_HEADERS]
    workbook_bytes = workbook(
        [headers, (1, "T", None, None, True, None, None, None, "A (Poplar)", "1/2")]
    )
    inbox_rows = [
        (f"{kind} {state}", kind, None, None, None, content)
        for kind in ("biobank", "consent")
        for state, content in (
            ("good", workbook_bytes),
            ("cut", workbook_bytes[:-30]),
            ("absent", None),
        )
    ]
    make_df(spark, "inbox_files", inbox_rows).write.parquet(
        f"{tmp_path}/inbox_files.parquet"
    )
    for job, expected_row in (
        (intake.build_biobank_manifest, ("A", "1-2", "biobank good")),
        (
            intake.load_consent_workbooks,
            ("consent good", 2, 1, "T", None, None, True, *[None] * 3),
        ),
    ):
        output = f"{tmp_path}/{job.__name__}"
        result_df = job(spark, str(tmp_path), output)
        snapshot_df, invalid_files_df = read_snapshot(
            spark, f"{output}/snapshot"
        ).values()
        assert (
            row_multiset(result_df)
            == row_multiset(snapshot_df)
            == row_multiset([expected_row])
            and invalid_files_df.count() == 2
        )


def test_converted_sheets_round_trip(spark, medium_dir, tmp_path):
    cells = intake.scan_workbook_cells(spark, medium_dir, str(tmp_path))
    converted = delimited.scan_received_files(spark, f"{tmp_path}/sheets")
    parsed = forms.explode_form_cells(forms.form_records(converted)).filter(
        "value IS NOT NULL"
    )
    assert row_multiset(parsed.select("column_name", "value")) == row_multiset(
        cells.select("column_name", "value")
    )
    assert cells.count() > 0 and read_file_lines(tmp_path / "unreadable")


def test_run_extracts_skips_disabled_and_excluded_files(spark, tmp_path):
    people = make_df(spark, "patno long, `seen.n` string", [(1, "3/2011")])
    (tmp_path / "whole.sql").write_text(
        extracts.generate_starter_extract("people", people)
    )
    (tmp_path / "dated.sql").write_text(
        "WITH p AS (FROM people) SELECT month_to_date(`seen.n`), '{x}' FROM p; -- why\n"
    )
    for name in ("old._sql", "off.sql"):
        (tmp_path / name).write_text("SELECT * FROM absent")
    tables = extracts.run_extracts(
        spark, str(tmp_path), {"people": people}, exclude=["off"]
    )
    assert {name: row_multiset(df) for name, df in tables.items()} == {
        "dated": row_multiset([(date(2011, 3, 15), "{x}")]),
        "whole": row_multiset(people),
    }
    assert not spark.catalog.tableExists("people")
