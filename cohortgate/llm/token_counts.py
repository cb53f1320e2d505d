"""Exact token counting, with large documents encoded in parallel as overlapping chunks.

Tokens near the edges of a chunk may be wrong because context is missing. They are correct between
two *stable* boundaries: positions guaranteed to end a token regardless of the surrounding text.
Adjacent chunks are merged at the first stable boundary in their overlap, which must appear in the
token offsets of both. If the overlap has none, the earlier chunk is re-encoded with a larger one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortgate.llm.encoding import (
    supports_per_word_encoding,
    load_tokenizer,
    safe_cuts,
)
from cohortgate.llm.execution import (
    select_id_and_text,
    map_partition_rows,
    cache_per_worker,
    get_shuffle_partitions,
    make_text_udf,
)
from cohortgate.operators.joins import measured
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import materialize_counted

CHUNK_CHARS = 2**15
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8


class SentencePieceEncoder:
    """SentencePiece model wrapper. A position is stable if no vocabulary piece can span it.

    This only holds for models whose normaliser leaves the text unchanged. Other models have no
    stable positions, so the first chunk grows until it covers the whole text.
    """

    _SPACE = "▁"
    # Detects normalisation of whitespace, case, width, ligatures, accents and control characters.
    _PROBE = "  A\t\nＡ ﬁ é é \x01  "

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._pieces = set(self._model.id_to_piece(list(range(len(self._model)))))
        self.context = max(map(len, self._pieces))
        normalised = self._model.normalize(self._PROBE)
        preserves_text = normalised.endswith(self._PROBE.replace(" ", self._SPACE))
        # Without byte fallback, consecutive unknown characters would merge into one token.
        self._provable = preserves_text and "<0x00>" in self._pieces

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def starts(self, text: str) -> list[int]:
        """Return the start offset of each token, in code points."""
        return [
            start for start, _ in self._model.encode_as_offset_mapping(text)["offsets"]
        ]

    def is_stable(self, text: str, position: int) -> bool:
        if (
            not self._provable
            or not self.context <= position <= len(text) - self.context
        ):
            return False
        window = text[position - self.context : position + self.context].replace(
            " ", self._SPACE
        )
        return not any(
            window[start:stop] in self._pieces
            for start in reversed(range(self.context))
            for stop in range(self.context + 1, start + self.context + 1)
        )


class HuggingFaceEncoder:
    """``tokenizers`` wrapper. A position is stable if the pre-tokenizer always splits there."""

    context = 1

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json.decode())
        self._tokenizer.post_processor = None
        self._provable = supports_per_word_encoding(tokenizer_json.decode())

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def starts(self, text: str) -> list[int]:
        """Return the start offset of each token, in code points."""
        return [
            start
            for start, _ in self._tokenizer.encode(
                text, add_special_tokens=False
            ).offsets
        ]

    def is_stable(self, text: str, position: int) -> bool:
        if not self._provable or not 0 < position < len(text):
            return False
        window = np.frombuffer(text[position - 1 : position + 1].encode(), np.uint8)
        return bool(safe_cuts(window)[len(text[position - 1].encode())])


TokenEncoder = SentencePieceEncoder | HuggingFaceEncoder


def _extract_chunk_windows(
    pending: DataFrame, chunk_chars: int, left_chars: int, right_chars: int
) -> DataFrame:
    """Extract the listed ``chunks`` from each text, with extra code points of context each side."""

    def slice_windows(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            for chunk in row["chunks"]:
                origin = max(chunk * chunk_chars - left_chars, 0)
                end = (chunk + 1) * chunk_chars + right_chars
                yield row["digest"], chunk, origin, row["text"][origin:end], end >= len(
                    row["text"]
                )

    schema = "digest string, chunk long, origin long, text string, is_last boolean"
    windows = map_partition_rows(pending, slice_windows, schema, size=16)
    return windows.repartition(
        get_shuffle_partitions(pending.sparkSession), "digest", "chunk"
    )


def _count_segment_tokens(
    windows: DataFrame, get_encoder: Callable[[], TokenEncoder], chunk_chars: int
) -> DataFrame:
    """Count tokens from each chunk's first stable boundary to the first one after its end.

    ``stop`` is null if the overlap has no stable boundary. A chunk that contains no stable boundary
    produces no row, because an earlier chunk's segment covers it.
    """

    def encode_windows(rows: Iterator[dict]) -> Iterator[tuple]:
        for digest, chunk, origin, text, is_last in map(dict.values, rows):
            starts = get_encoder().starts(text)
            chunk_start = chunk * chunk_chars - origin
            start_token = (
                _find_next_stable_boundary(get_encoder(), text, starts, chunk_start)
                if chunk
                else 0
            )
            if start_token is None or (
                chunk and starts[start_token] >= chunk_start + chunk_chars
            ):
                continue
            start = origin + starts[start_token] if chunk else 0
            stop_token = _find_next_stable_boundary(
                get_encoder(), text, starts, chunk_start + chunk_chars
            )
            if stop_token is not None:
                yield digest, chunk, start, origin + starts[
                    stop_token
                ], stop_token - start_token
            elif is_last:
                yield digest, chunk, start, origin + len(text), len(
                    starts
                ) - start_token
            else:
                yield digest, chunk, start, None, None

    return map_partition_rows(
        windows,
        encode_windows,
        "digest string, chunk long, start long, stop long, n_tokens long",
    )


def _find_next_stable_boundary(
    encoder: TokenEncoder, text: str, starts: list[int], position: int
) -> int | None:
    """Return the index of the first token starting on a stable boundary from ``position`` on."""
    candidates = range(bisect_left(starts, position), len(starts))
    return next(
        (index for index in candidates if encoder.is_stable(text, starts[index])), None
    )


def _sum_segment_counts(segments: DataFrame) -> DataFrame:
    """Sum the segment token counts per text. The query fails if segments are not contiguous."""
    totals = segments.groupBy("digest").agg(
        F.sum("n_tokens").alias("total"),
        F.expr(
            "bit_xor(start ^ stop) = max(stop) AND sum(stop - start) = max(stop) AS aligned"
        ),
    )
    return totals.selectExpr(
        "digest",
        "if(aligned, total, raise_error('chunks disagree on a boundary')) AS n_tokens",
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without adding special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` and only needs to
    exist on the driver. ``chunk_chars`` and ``overlap_chars`` affect how work is distributed, never
    the counts. Null or empty text has zero tokens, rows with null or duplicate ids are counted
    normally, empty input gives empty output, and other columns are ignored. Large texts are
    deduplicated before encoding.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need a positive size")
    encoder_cls = (
        SentencePieceEncoder
        if tokenizer_file.endswith(".model")
        else HuggingFaceEncoder
    )
    tokenizer_bytes = Path(tokenizer_file).read_bytes()
    get_encoder = cache_per_worker(docs.sparkSession, encoder_cls, tokenizer_bytes)
    context_chars = encoder_cls(tokenizer_bytes).context

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_encoder().count(text) for text in texts.to_pylist()], pa.int64()
        )

    count_udf = make_text_udf(count_batch, "long")
    texts = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_large = F.col("n_bytes") > chunk_chars
    small_doc_counts = texts.filter(~is_large).select(
        "doc_id", "n_bytes", count_udf("text").alias("n_tokens")
    )
    large_docs, n_pending = materialize_counted(
        texts.filter(is_large).withColumn("digest", F.sha2("text", 256))
    )
    if not n_pending:
        return small_doc_counts

    distinct_texts = large_docs.select("digest", "text").dropDuplicates(["digest"])
    pending = distinct_texts.withColumn(
        "chunks", F.expr(f"sequence(0, (len(text) - 1) DIV {chunk_chars})")
    )
    resolved_segments = []
    while True:
        windows = _extract_chunk_windows(
            pending, chunk_chars, context_chars, overlap_chars + context_chars
        )
        segments, n_pending = materialize_counted(
            _count_segment_tokens(windows, get_encoder, chunk_chars), "stop IS NULL"
        )
        resolved_segments.append(segments.filter("stop IS NOT NULL"))
        if not n_pending:
            break
        unresolved = segments.filter("stop IS NULL").selectExpr("digest", "chunk")
        pending = distinct_texts.join(measured(unresolved), "digest").withColumn(
            "chunks", F.array("chunk")
        )
        overlap_chars *= OVERLAP_GROWTH_FACTOR
    return small_doc_counts.union(
        large_docs.join(
            _sum_segment_counts(union_by_name(resolved_segments)), "digest"
        ).select(*small_doc_counts.columns)
    )
