"""Generate empty and edge-case variants of the test tables that respect their key constraints.

All malformed text here is synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cohortgate.sources.tables import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "consent_manifest": {"consent_id"},
    "consent_updates": {
        "update_id",
        "consent_id",
        "changed_at",
        "arrived_at",
        "deleted",
    },
    "sequencing_manifest": {"sample_well"},
    "delivery_report": {"report_no"},
    "biobank_manifest": {"origin"},
    "visits": {"visit_id", "entered_at", "trial"},
}
UNIQUE_KEYS = {"consent_manifest": ["consent_id"], "delivery_report": ["report_no"]}
DEDUPLICATION_KEYS = {
    "consent_updates": ["update_id"],
    "visits": ["visit_id", "entered_at"],
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "#1",
    "a\tb",
    'say "x"\\',
    "{0}%s'",
    "é😀",
    "￮",
    "x\0y",
    "İß",
    "a:b",
]
EDGE_CASE_FLOATS = [
    float("nan"),
    float("inf"),
    -float("inf"),
    -0.0,
    1e22,
    -4e-9,
    1 / 3,
    1e300,
    5e-324,
]
EDGE_CASE_INTEGERS = [0, -7, 9999, 10000, 2**53 + 1]

_PREAMBLE = 'a\n\n"unclosed\n\r\nb\nc\n'
EDGE_CASE_FILES = [
    ("form", "doses", None),
    ("form", "doses", ""),
    ("form", "doses", "\n"),
    (
        "form",
        "doses",
        '\r\nComments|PatNo\r\n"a\r\n\r\nb"|0001\r\n\r\n"NA"|"2"\r\n""""|3\r\n|\r\n|||',
    ),
    (
        "form",
        "doses",
        "PatNo|Dose.mg|a `b`|Comments|Comments\n1|-1.5|TRUE|x\ry|z\n 2|1|FALSE|\0|\n",
    ),
    ("form", "doses", "PatNo\n" + "9" * 25 + "\n \n+1\n4"),
    ("form", "doses", "ChemoRecName\nunkeyed\n"),
    ("form", "drug_lots", "Lot|PatNo|TrialNo\nL1|1|x\nL2|tbc|y\n"),
    ("form", "sites/é 1+1%.txt", "Site|CompBy\n1|x\n"),
    ("form", "_extra", "PatNo|record_no||Empty\n1|7|x|\n2|8|y|NA\n3|9|z|\n"),
    ("form", None, "PatNo|Note\n1|a\n2|b\n3|c\n"),
    ("form", "", "PatNo|Note\n1|a\n2|b\n3|c\n"),
    ("plate", None, None),
    ("plate", None, "too\nshort\n"),
    ("plate", None, _PREAMBLE + "\nS1_GL,LP1_DNA_A1\n"),
    (
        "plate",
        None,
        _PREAMBLE
        + 'N,"Sample Well",Sample ID\n"x\ny",LP1_DNA_A1,"S,2_T1"\n,W,NA\n,W2\n,W,Z,9',
    ),
    (
        "plate",
        None,
        _PREAMBLE + 'Sample Well,Tube\r\n S3_T1_REPEAT1,LP1-DNA_I1 \r\n"",W\r\n',
    ),
    ("biobank", None, None),
    ("consent", None, None),
]


def _pick_edge_case_value(value, sampled_values, rng):
    if rng.random() < 0.5 or value is None:
        return rng.choice(sampled_values)
    if isinstance(value, str):
        return rng.choice(
            [*EDGE_CASE_STRINGS, value + "\n", value + " ", value.lower(), value + "é"]
        )
    if isinstance(value, float):
        return rng.choice(EDGE_CASE_FLOATS)
    if type(value) is int:
        return rng.choice(EDGE_CASE_INTEGERS)
    return rng.choice(sampled_values)


def _make_edge_case_rows(table_name, rows, rng):
    non_nullable_columns = NON_NULLABLE_COLUMNS.get(table_name, {"trial"})
    for column in rows[0]:
        sampled_values = [row[column] for row in rng.sample(rows, 4)]
        for row in rng.sample(rows, len(rows) // 12):
            row[column] = _pick_edge_case_value(row[column], sampled_values, rng)
        for row in rng.sample(
            rows, 0 if column in non_nullable_columns else len(rows) // 25
        ):
            row[column] = None
    if table_name in UNIQUE_KEYS or table_name in DEDUPLICATION_KEYS:
        key_columns = {**UNIQUE_KEYS, **DEDUPLICATION_KEYS}[table_name]
        rows = list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
    return (
        rows
        if table_name in UNIQUE_KEYS
        else rows + rng.choices(rows, k=len(rows) // 10)
    )


def _make_edge_case_files():
    return [
        {
            "file_path": f"odd/{index} é.txt",
            "kind": kind,
            "form_name": form_name,
            "received_at": datetime(2020, 1, 1) + timedelta(days=index // 4),
            "body": body,
        }
        for index, (kind, form_name, body) in enumerate(EDGE_CASE_FILES)
    ]


def write_edge_case_dataset(source_dir, target_dir, seed=1):
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        rows = (
            rows + _make_edge_case_files()
            if table_name == "inbox_files"
            else _make_edge_case_rows(table_name, rows, rng)
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
    return str(target_dir)


def write_empty_dataset(source_dir, target_dir):
    for table_name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), f"{target_dir}/{table_name}.parquet")
    return str(target_dir)
