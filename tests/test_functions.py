import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import isfinite

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cohortgate.functions import consent, dates, identifiers, text
from cohortgate.functions.rendering import format_plain_number
from tests.support import evaluate_expression, make_df

MONTH_CASES = {
    "03/2011": date(2011, 3, 15),
    "  3/2011 ": date(2011, 3, 15),
    "12/9999": date(9999, 12, 15),
    **dict.fromkeys(
        ["13/2011", "00/2011", "03/11", "NK/2011", "2011-03", "003/2011", "", None]
    ),
    **dict.fromkeys(["03/2011\n", "\t03/2011", "3 /2011", "٣/2011"]),
}

CASES = [
    (dates.month_to_date, "string", MONTH_CASES),
    (dates.birth_year, "date", {date(1950, 3, 2): 1950, None: None}),
    (
        dates.birth_year,
        "string",
        {
            "1950-03-02": 1950,
            "1950/03/02 00:00:00": 1950,
            "2000-02-29x": 2000,
            **dict.fromkeys(
                ["1900-02-29", "1950-03/02", " 1950-03-02", "02/03/1950", "1950", None]
            ),
        },
    ),
    (
        dates.to_date_only,
        "timestamp_ntz",
        {datetime(2015, 1, 31, 23, 59): date(2015, 1, 31)},
    ),
    (
        identifiers.unpack_trialno,
        "bigint",
        {
            110675: "011-0675",
            10000: "001-0000",
            2**53 + 1: "900719925474-0993",
            675: None,
            None: None,
        },
    ),
    (
        identifiers.normalize_trialno,
        "string",
        {"011/0675": "011-0675", "011-0675": "011-0675"},
    ),
    (
        identifiers.trialno_suffix,
        "string",
        {
            "1-2-007": 7,
            "-5": 5,
            "007": None,
            "1-7 ": None,
            "1-7\n": None,
            "1-" + "1" * 19: None,
        },
    ),
    (
        identifiers.repair_trialno,
        "string",
        {
            "11/675": "011-0675",
            " 1 - 2 ": "001-0002",
            "110675": None,
            "1a2": None,
            "1-2-3": None,
        },
    ),
    (
        identifiers.digits_to_key,
        "string",
        {"007": 7, "tbc": None, " 7": None, "9" * 20: None},
    ),
    (
        identifiers.patient_from_sample,
        "string",
        {
            "A1Z_T1_REPEAT1": "A1Z",
            "A1Z_CLL": "A1Z",
            "A_GL_T1": "A_GL",
            "A1Z_T3": "A1Z_T3",
        },
    ),
    (
        identifiers.is_germline,
        "string",
        {"A1Z_GL": True, "A1Z_GL_2": True, "AGLX_T1": False, None: False},
    ),
    (
        identifiers.repair_platekey,
        "string",
        {
            "L1_DNA_A01": "L1-DNA_A01",
            "L1-DNA_A1": "L1-DNA_A01",
            "L1-DNA_I1": "L1-DNA_I1",
        },
    ),
    (
        identifiers.genome_build,
        "string",
        {"V3": "b37", "V4": "b38", "v1": "b38", None: None},
    ),
    (text.letters_only, "string", {"j. m.": "JM", "é1": None, "": None}),
    (text.text_shape, "string", {"Ab-12 é": "Aa-99 é"}),
    (text.ascii_lower, "string", {"AÉİ": "aÉİ"}),
]


@pytest.mark.parametrize(
    "function, kind, cases", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_edge_cases(spark, function, kind, cases):
    assert evaluate_expression(spark, kind, cases, function) == list(cases.values())


def test_sql_month_to_date_matches_column_function(spark):
    dates.register_sql_functions(spark)
    actual = evaluate_expression(
        spark, "string", MONTH_CASES, lambda column: F.expr(f"month_to_date({column})")
    )
    assert actual == list(MONTH_CASES.values())


def test_strict_month_to_date_raises_on_invalid_text_but_allows_null(spark):
    def parse_strict(column):
        return dates.month_to_date(column, strict=True)

    assert evaluate_expression(spark, "string", ["1/2011", None], parse_strict) == [
        date(2011, 1, 15),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="not a month: 13/2011"):
        evaluate_expression(spark, "string", ["13/2011"], parse_strict)


def test_compose_trialno_pads_without_truncating(spark):
    parts_df = make_df(
        spark,
        "`site.no` long, n long",
        [(11, 675), (1234, 12345), (None, 5), (5, None)],
    )
    actual = parts_df.select(identifiers.compose_trialno("site.no", "n")).collect()
    assert [row[0] for row in actual] == ["011-0675", "1234-12345", None, None]


def test_strip_annotation_matches_literal_text(spark):
    def strip_marker(column):
        return identifiers.strip_annotation(column, " (P)")

    assert evaluate_expression(spark, "string", ["A (P) (P)", "A P"], strip_marker) == [
        "A",
        "A P",
    ]


def test_export_decision_is_null_iff_null_flags_could_change_it(spark):
    combinations = list(product([True, False, None], repeat=3))
    schema = "valid_consent boolean, patient_deceased boolean, outstanding_consent_query boolean"
    decisions_df = make_df(spark, schema, combinations).select(
        consent.export_decision(), consent.is_eligible()
    )
    for flags, (decision, eligible) in zip(combinations, decisions_df.collect()):
        assignments = product(
            *([True, False] if flag is None else [flag] for flag in flags)
        )
        outcomes = {
            (valid or deceased) and not has_query
            for valid, deceased, has_query in assignments
        }
        assert decision == (outcomes.pop() if len(outcomes) == 1 else None)
        assert eligible is (decision is True)


def _assert_plain_number_format(spark, numbers):
    expected = [
        format(Decimal(f"{number + 0.0:.15g}"), "f") if isfinite(number) else None
        for number in numbers
    ]
    assert (
        evaluate_expression(
            spark, "double", numbers, lambda column: F.expr(format_plain_number(column))
        )
        == expected
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.floats(), min_size=100, max_size=100))
def test_formats_any_double_to_15_significant_digits(spark, numbers):
    _assert_plain_number_format(spark, numbers)


def test_formats_measurements_to_15_significant_digits(spark):
    rng = random.Random(1)
    measurements = [
        rng.randrange(10 ** rng.randint(1, 16)) / 10 ** rng.randint(0, 12)
        for _ in range(20_000)
    ]
    _assert_plain_number_format(
        spark, [70.0, 0.00004, 1e10, 2e23, 0.1 + 0.2, -0.0, 5e-324, *measurements]
    )
