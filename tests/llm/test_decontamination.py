"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortgate.llm import decontamination, queries, queries_sql
from cohortgate.llm.decontamination import BenchmarkIndex
from tests.support import row_multiset, get_executed_plan, make_df

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"
QUESTION = "Which of the seven moons of Tarn is the first to rise in winter?"


def find_words(text):
    return list(re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or ""))


def normalise_words(text):
    return [word[0].encode().lower() for word in find_words(text)]


def reference_overlap(text, items, window):
    """Return the positions of the matched words and the ids of the matching benchmark items."""
    words = normalise_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, normalise_words(item)) for item_id, item in items):
        size = min(window, len(item))
        windows = [
            item[start : start + size] for start in range(len(item) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(
        str(item_id) for item_id in matched_ids if item_id is not None
    )


def reference_cleaned_text(text, hit_positions):
    words = find_words(text)
    for i in sorted(hit_positions, reverse=True):
        start = words[i - 1].end() if i - 1 in hit_positions else words[i].start()
        text = (
            text[:start]
            + ("" if i - 1 in hit_positions else "<>")
            + text[words[i].end() :]
        )
    return text


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)

    def make_text(max_words):
        words = rng.choices(
            ["a", "A", "b", "É", "é", "7", "😀"], k=rng.randint(0, max_words)
        )
        separators = rng.choices([" ", "_", ",\n", "\0"], k=len(words))
        return (
            rng.choice(["", "- "]) + "".join(map(str.__add__, words, separators))[:-1]
        )

    items = [(item_id, make_text(7) + " b b") for item_id in range(8, 14)]
    items += [(9, "É 7"), (None, "😀 😀"), (20, "?!"), (21, None), items[0]]
    docs = [(doc_id, make_text(60)) for doc_id in range(60)] + [(69, " ,. " * 9)]
    return items, [
        *docs,
        docs[0],
        (1, "b b É 7"),
        (None, "É,7"),
        (None, None),
        (70, ""),
    ]


@pytest.mark.parametrize(
    ("max_bytes", "segment_words"), [(2**26, 999), (64, 999), (2**26, 3)]
)
def test_hits_match_brute_force_for_any_broadcast_threshold_and_segment_size(
    spark, monkeypatch, corpus, max_bytes, segment_words
):
    items, docs = corpus
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment_words)
    index = BenchmarkIndex.build(
        make_df(spark, ITEMS, items), window=4, max_bytes=max_bytes
    )
    expected = [
        (doc_id, text, *reference_overlap(text, items, 4)) for doc_id, text in docs
    ]
    docs_df = make_df(spark, DOCS, docs)
    assert row_multiset(index.overlaps(docs_df).drop("spans")) == row_multiset(
        (doc_id, len(find_words(text)), len(hits), item_ids)
        for doc_id, text, hits, item_ids in expected
    )
    assert row_multiset(index.remove_spans(docs_df, "<>")) == row_multiset(
        (doc_id, reference_cleaned_text(text, hits))
        for doc_id, text, hits, _ in expected
    )
    assert row_multiset(index.drop_documents(docs_df)) == row_multiset(
        row[:2] for row in expected if not row[2]
    )


def test_scrub_removes_matches_created_by_earlier_removals(spark):
    items = [(1, "red fox"), (2, "old hen"), (3, "owl")]
    index = BenchmarkIndex.build(make_df(spark, ITEMS, items))
    rows = [
        (1, "A red old OWL hen fox ran."),
        (2, "An owl."),
        (2, "An owl."),
        (3, "A fox."),
    ]
    docs = make_df(spark, DOCS, [*rows, (None, None)]).withColumn(
        "spans", F.lit("kept")
    )
    scrubbed = index.scrub(docs, "<>")
    expected = [
        (1, "A <> ran."),
        (2, "An <>."),
        (2, "An <>."),
        (3, "A fox."),
        (None, None),
    ]
    assert row_multiset(scrubbed) == row_multiset((*row, "kept") for row in expected)
    with pytest.raises(ValueError, match="replacement with words"):
        index.scrub(docs, "[owl]")


def test_decontamination_keeps_all_documents_and_removes_all_hits(spark, small_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW benchmark AS FROM '{small_dir}/benchmark.parquet'")

    def find_contaminated_ids(docs):
        connection.register("documents", docs)
        contaminated = connection.sql(queries_sql.BENCHMARK_OVERLAPS_SQL).filter(
            "contaminated"
        )
        return {row[0] for row in contaminated.fetchall()}

    before = spark.read.parquet(f"{small_dir}/documents.parquet").toArrow()
    after = queries.decontaminated_documents(spark, small_dir).toArrow()
    changed_ids = {row[0] for row in row_multiset(after) - row_multiset(before)}
    assert sorted(after["doc_id"].to_pylist()) == sorted(before["doc_id"].to_pylist())
    assert (
        changed_ids
        and changed_ids == find_contaminated_ids(before)
        and not find_contaminated_ids(after)
    )


def test_hash_collision_is_not_a_hit(spark, monkeypatch):
    colliding_hash = F.expr("xxhash64(IF(length = 0, NULL, start < 0)) AS hash")
    monkeypatch.setattr(decontamination, "_window_hash", lambda _: colliding_hash)
    index = BenchmarkIndex.build(make_df(spark, ITEMS, [(1, "red fox")]))
    overlap = index.overlaps(
        make_df(spark, DOCS, [(1, "the red hen saw a Red Fox")])
    ).first()
    assert (overlap.n_hit, [tuple(span) for span in overlap.spans]) == (2, [(5, 7)])


def test_respects_max_share_and_preserves_extra_columns(spark):
    index = BenchmarkIndex.build(
        make_df(spark, ITEMS, [(1, QUESTION)]).withColumn("words", F.lit(1))
    )
    rows = [(1, f"Quiz: {QUESTION.upper()} Go."), (2, QUESTION + " word" * 400_000)]
    extra_columns = dict.fromkeys(
        ("spans", "doc", "hash", "text_key", "a.b"), F.lit("kept")
    )
    docs = make_df(spark, DOCS, rows).withColumns(extra_columns)
    assert [
        row.doc_id for row in index.drop_documents(docs, max_share=0.5).collect()
    ] == [2]
    cleaned = index.remove_spans(docs)
    assert cleaned.columns == docs.columns
    assert row_multiset(cleaned) == row_multiset(
        (doc_id, text, *["kept"] * 5)
        for doc_id, text in [(1, "Quiz: ? Go."), (2, "?" + " word" * 400_000)]
    )


def test_empty_tables(spark):
    docs = make_df(spark, DOCS, [(1, QUESTION)])
    items = make_df(spark, ITEMS, [(1, QUESTION)])
    assert row_multiset(
        BenchmarkIndex.build(items.limit(0)).overlaps(docs)
    ) == row_multiset([(1, 14, 0, [], [])])
    index = BenchmarkIndex.build(items)
    assert not row_multiset(index.overlaps(docs.limit(0))) and not row_multiset(
        index.remove_spans(docs.limit(0))
    )
    assert not row_multiset(index.scrub(docs.limit(0)))


def test_query_matches_sql_in_one_scan_without_python_udfs(spark, small_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = connection.sql(queries_sql.BENCHMARK_OVERLAPS_SQL).to_arrow_table()
    result = queries.benchmark_overlaps(spark, small_dir)
    assert result.columns == expected.column_names and row_multiset(
        result
    ) == row_multiset(expected)
    assert any(expected["contaminated"].to_pylist())
    plan = get_executed_plan(result)
    # One regex splits the text into segments; the other splits each segment into words.
    assert plan.count("regexp_extract_all") == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )
