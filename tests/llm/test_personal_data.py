"""Tests for PII detection and redaction. All names, numbers and addresses are fictional."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortgate.llm.arrays import lengths_to_offsets
from cohortgate.llm.crf import LinearChainCRF
from cohortgate.llm.personal_data import PiiDetector, find_all_spans, find_pattern_spans
from cohortgate.llm.personal_data_examples import (
    LABELLED_TEXTS_SCHEMA,
    generate_synthetic_examples,
    build_seed_examples,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose


def is_luhn_valid(digits):
    doubled = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"@.-+_ (é😀",
    "a",
    "b.c",
    "x@y",
    "1",
    "007",
    "255.",
    "256.",
    "1.2.",
    "4111 1111",
    "0000",
]


def plain_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def finder(spark):
    return PiiDetector.fit(build_seed_examples(spark))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_rules(text):
    assert find_pattern_spans(pa.array([text])) == [plain_spans(text)]


def test_long_runs_take_linear_time():
    texts = ["a" * 500_000 + " @", "1" * 500_000, "0" * 5000 + ".1.2.3"]
    assert find_pattern_spans(pa.array(texts)) == [[], [], [("ip", 0, 5006)]]


@pytest.mark.parametrize("segment_tokens", [1, 2, 64])
def test_viterbi_and_marginals_match_brute_force(monkeypatch, segment_tokens):
    monkeypatch.setattr("cohortgate.llm.crf.SEGMENT_TOKENS", segment_tokens)
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 1, 5, 0, 4, 5])
    model = LinearChainCRF(
        *(rng.normal(size=shape).astype(np.float32) for shape in [(9, 3), (3, 3)])
    )
    features = rng.integers(9, size=(2, offsets[-1]))
    emissions = model.emissions(features)
    tags = model.decode(features, offsets)
    marginals, _ = model.expectations(features, offsets)
    for start, stop in zip(offsets, offsets[1:]):
        paths = np.array(
            [(0, *path) for path in product(range(3), repeat=stop - start)]
        )
        transitions = model.transitions[paths[:, :-1], paths[:, 1:]]
        path_weights = np.exp(
            (transitions + emissions[np.arange(start, stop), paths[:, 1:]]).sum(axis=1)
        )
        assert tags[start:stop].tolist() == paths[path_weights.argmax(), 1:].tolist()
        assert marginals[start:stop, 2] == pytest.approx(
            path_weights @ (paths[:, 1:] == 2) / path_weights.sum(), abs=1e-5
        )


def test_tagger_is_accurate_on_unseen_examples(finder):
    texts, spans = zip(*generate_synthetic_examples(1000, seed=99))
    expected = {
        (row, span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    actual = {
        (row, span)
        for row, row_spans in enumerate(finder.tagger.find(pa.array(texts)))
        for span in row_spans
    }
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


# Handwritten, independently of the training data generator. Braces mark PII spans.
ANNOTATED_TEXT = """{Maria Gonzalez} was admitted on Tuesday with a mild fever.
For access to the archive, contact {John Smith} before noon.
The parcel went to {12 High St} and was never collected.
You can reach me on {07700 900123} most evenings.
Yesterday {Peter Lindqvist} and {Sarah Okafor} presented the findings.
Our thanks go to Professor {Helen Marsh} for her comments.
She has lived at {48 Wrenfield Lane} since the spring.
The surgery's number is {020 7946 0018}, not the one on the letter.
Please forward this to Mr. {Tobias Wexley} when you can.
The patient, born {14/07/1962}, reported no side effects.
Send the forms to {7 Orchard Rd} by Friday.
Frau {Brandhorst} hat den Termin abgesagt.
Hi {Olivia}, the draft is attached.
A report by {Thomas Achterberg} disputes this.
If nobody answers, try {(202) 555-0188} instead.
Write to {j.doe at example dot com} for a copy.
{Zbigniew Wojtyla} signed the lease.
The keys are with {Emma van Dijk} next door.
Dear Customer, your order has shipped.
Name: Linux Kernel
The United Nations met in New York on 12 March 2019.
Chapter 12 covers the French Revolution and the Second Empire.
It costs 12 500 000 in total, up from 9 800 000.
Dear Colleagues, the Main Library closes at 18:00.
Install Visual Studio Code and Microsoft Office first.
The Royal Society published 48 papers that year.""".splitlines()


def test_tagger_has_high_recall_and_no_false_positives_on_handwritten_text(finder):
    texts = [re.sub("[{}]", "", line) for line in ANNOTATED_TEXT]
    expected = {
        value for line in ANNOTATED_TEXT for value in re.findall("{(.*?)}", line)
    }
    spans = find_all_spans(pa.array(texts), finder.tagger)
    actual = {
        text[start:end]
        for text, row_spans in zip(texts, spans)
        for _, start, end, _ in row_spans
    }
    assert {"Maria Gonzalez", "John Smith", "12 High St", "07700 900123"} <= actual
    assert len(actual & expected) >= 0.85 * len(expected) and actual <= expected


def test_long_name_is_fully_redacted(spark, finder):
    docs = documents(
        spark, [(1, "Ask Dr. Maria Elena Sofia Varn Quill Marsh Okafor about it.")]
    )
    assert finder.redact(docs).first().text == "Ask Dr. [NAME] about it."


REDACTION_CASES = {
    "😀 Write to kim.9@mail.example.org or 10.0.0.12": "😀 Write to [EMAIL] or [IP]",
    "Ask Dr. Elsa Varnholt about it.": "Ask Dr. [NAME] about it.",
    "We moved to 14 Larkspur Road, call (202) 555-0143.": "We moved to [ADDRESS], call [PHONE].",
    "mail quill at example dot org\nborn 03/11/1984": "mail [EMAIL]\nborn [BIRTHDATE]",
    "run together: +1 (202) 555-0143 4111111111111111 here": "run together: [PHONE] [CARD] here",
    "Apache License, Version 2.0 of 2004-01-15.": "Apache License, Version 2.0 of 2004-01-15.",
    "neither 999.1.1.1 nor 4111111111111112": "neither 999.1.1.1 nor 4111111111111112",
    f"{prose(30_000, 1)} 078-05-1120": f"{prose(30_000, 1)} [IDENTIFIER]",
}


def test_redaction_changes_only_pii(spark, finder):
    rows = [*make_edge_case_rows(), *enumerate(REDACTION_CASES)]
    expected = documents(
        spark, [(doc_id, REDACTION_CASES.get(text, text)) for doc_id, text in rows]
    )
    actual = finder.redact(documents(spark, rows))
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_spans_use_code_point_offsets_and_report_detection_source(spark, finder):
    docs = documents(spark, [(1, "😀 Mrs. Ada, a@b.example"), (2, None), (3, "")])
    actual = {
        row.doc_id: list(map(tuple, row.spans)) for row in finder.find(docs).collect()
    }
    assert actual == {
        1: [("name", 7, 10, False), ("email", 12, 23, True)],
        2: [],
        3: [],
    }
    assert finder.find(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labelled", [[], [(None, None), ("text", [(None, 0, 2), ("name", 3, 99)])]]
)
def test_pattern_redaction_works_without_valid_labels(spark, labelled):
    detector = PiiDetector.fit(spark.createDataFrame(labelled, LABELLED_TEXTS_SCHEMA))
    assert (
        detector.redact(documents(spark, [(1, "Mrs. Ada, a@b.example")])).first().text
        == "Mrs. Ada, [EMAIL]"
    )
