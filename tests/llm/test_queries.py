"""Test the queries and pipeline on full tables against Python or SQL reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import product
from pathlib import Path
from statistics import fmean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortgate.llm import queries, queries_sql
from cohortgate.workspace import materialize
from tests.llm.corpora import (
    PIECE_BPE,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_packing import get_contiguous_fills
from tests.llm.test_personal_data import REFERENCE_RULES, plain_spans
from tests.support import row_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(medium_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(medium_dir, "documents")
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_distinguish_edited_from_unrelated_texts(spark, medium_dir, texts):
    rows = sorted(queries.document_fingerprints(spark, medium_dir).collect())
    ordered_texts = [*texts.values()]
    for row, text, next_text in zip(
        rows, ordered_texts, ordered_texts[1:] + ordered_texts[:1], strict=True
    ):
        half = len(text) // 2
        assert row[1:3] == (
            len(text),
            sha256(text[: len(text) - half] + next_text[:half]),
        )
    assert fmean(row.near_edited > row.near_next for row in rows) > 0.95


def test_pii_digests_match_reference_rules(spark, medium_dir, texts):
    rows = sorted(queries.personal_data_spans(spark, medium_dir).collect())
    n_false_positives = 0
    for row, text in zip(rows, texts.values(), strict=True):
        spans = plain_spans(text)
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(span[0] for span in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in REFERENCE_RULES),
            sha256(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_false_positives += bool(row.spans) and not re.search("[0-9@]", text)
    assert n_false_positives == 0


def test_toxicity_model_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert held_out.keys() == {
        n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0
    }
    assert (
        fmean(labels[doc_id] == predicted for doc_id, predicted in held_out.items())
        > 0.93
    )

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert row_multiset(queries.toxicity_scores(spark, str(tmp_path))) == row_multiset(
        rows
    )


def test_toxicity_scores_classify_and_rank_held_out_texts(spark, medium_dir):
    # Only the largest dataset has enough held-out toxic texts to measure this.
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    clean_scores, toxic_scores = (
        [row.score for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert fmean(score >= 0.5 for score in toxic_scores) > 0.85
    assert fmean(score >= 0.5 for score in clean_scores) < 0.01
    assert (
        fmean(clean < toxic for clean, toxic in product(clean_scores, toxic_scores))
        > 0.95
    )


def test_page_texts_extracts_article_blocks(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert row_multiset(queries.page_texts(spark, medium_dir)) == row_multiset(expected)


def test_token_counts_match_sentencepiece(spark, medium_dir, texts):
    counts = map(
        len, SentencePieceProcessor(model_file=PIECE_BPE).encode([*texts.values()])
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in zip(texts, counts)
    ]
    assert row_multiset(
        queries.document_token_counts(spark, medium_dir)
    ) == row_multiset(expected)


def test_nearest_vectors_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'")
    expected = connection.sql(queries_sql.NEAREST_VECTORS_SQL).to_arrow_table()
    actual = queries.nearest_vectors(spark, medium_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected)


def test_compressed_shards_are_lossless_and_under_two_bytes_per_token(
    spark, medium_dir, texts, tmp_path
):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert row_multiset(
        queries.compressed_token_ids(spark, medium_dir, str(tmp_path))
    ) == row_multiset(expected)
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("shards/*.parquet"))
        < 1.4 * start
    )


def test_source_mixture_uses_exact_token_counts_and_temperature_sampling(
    spark, medium_dir, texts
):
    rows = queries.source_mixture(spark, medium_dir).collect()
    source_tokens = Counter()
    sampled_tokens = Counter()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(reference_token_ids(text)) + 1 for doc_id, text in texts.items()
    }
    for row in rows:
        source_tokens[row.source] += row.n_tokens
        sampled_tokens[row.source] += row.n_tokens * row.probability
    targets = np.sqrt(list(source_tokens.values()))
    shares = np.array(list(sampled_tokens.values())) / sampled_tokens.total()
    assert shares == pytest.approx(targets / targets.sum(), abs=0.01)


def test_near_duplicate_classes_match_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert dict(
        queries.near_duplicate_classes(spark, small_dir).collect()
    ) == brute_force_clusters(rows)


def test_packed_sequences_preserve_token_counts_and_are_nearly_full(
    spark, medium_dir, texts
):
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    lengths = Counter()
    for piece in pieces:
        lengths[piece.doc_id] += piece.length
    assert lengths == {
        doc_id: len(reference_token_ids(text)) + 1 for doc_id, text in texts.items()
    }
    fills = get_contiguous_fills(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(fills) <= 2048 and fmean(fills) > 2000


def test_each_pipeline_stage_takes_effect(spark, medium_dir, texts):
    docs, stage_outputs = spark.read.parquet(f"{medium_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_dir))
        assert docs.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    filtered, deduplicated, redacted, sampled = stage_outputs
    labels = read_table_rows(medium_dir, "labels")
    retention_rates = [
        fmean(row["doc_id"] in filtered for row in labels if row["toxic"] == toxic)
        for toxic in (0, 1)
    ]
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.2
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(filtered.values()))
    )
    assert redacted.keys() == deduplicated.keys() and sampled.items() < redacted.items()
    assert any(map(plain_spans, deduplicated.values())) and not any(
        map(plain_spans, redacted.values())
    )

    pieces = sorted(corpus_pipeline.run(spark, medium_dir).collect())
    ids = {}
    for piece in pieces:
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4"))
    assert ids == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in sampled.items()
    }
    fills = get_contiguous_fills(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(fills) <= 2048 and fmean(fills) > 2000


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, small_dir, rows):
    docs = documents(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, small_dir))
    assert docs.isEmpty() == (not rows)
