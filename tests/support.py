"""Test helpers for building small inputs and comparing results."""

import io
import zipfile
from collections import Counter
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortgate.sources.tables import SCHEMAS

CONSENT_GIVEN = {
    "valid_consent": True,
    "outstanding_consent_query": False,
    "patient_deceased": False,
}
CONSENT_REFUSED = {**CONSENT_GIVEN, "valid_consent": False}


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def row_multiset(rows):
    """Return a DataFrame, Arrow table or list of rows as a Counter, ignoring row order."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if value != value else value


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate ``expression("x")`` for each input value, preserving order."""
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(expression("x")).collect()]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result, sql, data_dir):
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert getattr(actual_type, "value_type", actual_type) == getattr(
            expected_type, "value_type", expected_type
        )
    assert row_multiset(actual) == row_multiset(expected)


def read_file_lines(folder):
    """Return the lines of each data file in a folder, sorted by file name."""
    paths = sorted(path for path in Path(folder).iterdir() if path.name[0] not in "._")
    return [path.read_bytes().decode().split("\n")[:-1] for path in paths]


def read_tsv_rows(folder):
    """Read the data rows of a TSV table as dicts keyed by column name."""
    return [
        dict(zip(lines[0].split("\t"), line.split("\t"), strict=True))
        for lines in read_file_lines(folder)
        for line in lines[1:]
    ]


def get_file_mtimes(folder):
    """Map every file under a folder to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _cell_xml(address, value):
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def workbook(rows=(), sheet_xml=None, shared_xml=""):
    """Build an .xlsx file as bytes.

    The first sheet in workbook order is stored as sheet2.xml; sheet1.xml holds a decoy.
    """
    if sheet_xml is None:
        sheet_xml = "".join(
            f'<row r="{row_number}">'
            + "".join(
                _cell_xml(f"{chr(65 + col_index)}{row_number}", value)
                for col_index, value in enumerate(row)
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
        )
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_template = f"<worksheet {main_xmlns}><sheetData>{{}}</sheetData></worksheet>"
    decoy_xml = f'<row r="2">{_cell_xml("A2", "decoy")}</row>'
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "worksheets/sheet1.xml": sheet_template.format(decoy_xml),
        "worksheets/sheet2.xml": sheet_template.format(sheet_xml),
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()
