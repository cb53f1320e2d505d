"""Finds and redacts personal data: fixed patterns, and a trained tagger for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.llm.execution import cache_per_worker, make_text_udf, sanitize_text
from cohortgate.llm.span_tagger import Span, SpanTagger

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
# Limits on the tagger's training set: number of labelled texts, and code points per text.
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_CHARS = 1000

_BATCH_BYTES = 2**20


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return [
        len(octet) == 3 and octet.isdigit() and octet <= "255" for octet in octets
    ] == [True] * 4


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each PII kind to (prefilter regex, pattern, validator). Texts that fail the prefilter are
# skipped. The first two patterns skip a non-matching run instead of retrying at every offset in it.
_PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        "[0-9]",
        re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        _is_ip,
    ),
    "card": ("[0-9]", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("[+]", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
# The tagger only sees token shapes, so its spans of these kinds also need content validation.
_TAGGED_SPAN_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda text: bool(re.search(r"\w\.\w|\bdot\b", text, re.IGNORECASE)),
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
    "address": lambda text: bool(_extract_digits(text)),
}


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's valid leftmost regex matches per kind, sorted by start and then kind."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, is_valid) in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches = pattern.finditer(texts[row].as_py())
            spans_by_row[row] += [
                (kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def find_all_spans(
    texts: pa.Array, tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's regex spans (flagged True) and valid tagger spans not overlapping them."""
    spans_by_row = []
    for text, regex_spans, tagger_spans in zip(
        texts.to_pylist(), find_pattern_spans(texts), tagger.find(texts)
    ):
        starts = [start for _, start, _ in regex_spans]
        running_max_end = [0, *accumulate((end for _, _, end in regex_spans), max)]
        extra_spans = [
            (kind, start, end, False)
            for kind, start, end in tagger_spans
            if running_max_end[bisect_left(starts, end)] <= start
            and _TAGGED_SPAN_VALIDATORS.get(kind, bool)(text[start:end])
        ]
        spans_by_row.append(
            sorted(
                [(*span, True) for span in regex_spans] + extra_spans,
                key=lambda span: span[1],
            )
        )
    return spans_by_row


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII in the full ``text`` of each row independently, regardless of ids or duplicates.

    Null or empty texts have no spans, and empty input produces empty output. Very long texts are
    tagged in windows, even without line breaks, and need enough memory for a few copies of the text.
    """

    tagger: SpanTagger

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_chars: int = MAX_EXAMPLE_CHARS,
    ) -> PiiDetector:
        """Train on a small DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

        Uses a deterministic sample of up to ``max_examples`` texts no longer than ``max_chars``.
        Spans with a null field are ignored. With no labelled spans, only the regexes detect PII.
        """
        valid_span_predicate = "s -> s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end AND s.end <= len(text)"
        rows = (
            labelled_df.select(
                sanitize_text().alias("text"),
                F.expr(f"filter(spans, {valid_span_predicate}) AS spans"),
            )
            .filter(F.length("text") <= max_chars)
            .orderBy(F.xxhash64("text", "spans"))
            .take(max_examples)
        )
        spans = [
            [(span.kind, span.start, span.end) for span in row.spans or []]
            for row in rows
        ]
        return cls(
            SpanTagger.train(pa.array([row.text for row in rows], pa.string()), spans)
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column (``kind``, ``start``, ``end``, ``by_pattern``).

        Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then in the
        order email, ip, card, phone. Only regex spans of different kinds can overlap.
        """
        get_tagger = cache_per_worker(docs.sparkSession, SpanTagger, *self.tagger)
        span_fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }

        def detect_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                find_all_spans(texts, get_tagger()), pa.list_(pa.struct(span_fields))
            )

        return docs.withColumn(
            "spans", make_text_udf(detect_batch, SPANS_SCHEMA, _BATCH_BYTES)("text")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls are preserved."""
        get_tagger = cache_per_worker(docs.sparkSession, SpanTagger, *self.tagger)

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    _mask_spans, texts.to_pylist(), find_all_spans(texts, get_tagger())
                ),
                pa.string(),
            )

        redacted_text = make_text_udf(redact_batch, "string", _BATCH_BYTES)("text")
        return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted_text))
