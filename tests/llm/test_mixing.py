from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest

from cohortgate.llm.mixing import CorpusMixer, Mixture
from cohortgate.llm.raking import rake
from cohortgate.llm.topics import TopicModel, word_profile
from cohortgate.operators.joins import measured
from tests.llm.corpora import (
    BYTE_BPE,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    prose,
    words,
)

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {0: 0.2, 1: 0.3, 2: 0.5},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = Random(0), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 4, 2, 2])[0]
        lang = rng.choices(["en", "de"], [3 if source == "web" else 1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(3),
                rng.randint(1, 99) * (1 + (source == "books")),
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


def compute_shares(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row[weight_col] * row.n_tokens
    return {
        value: total / sum(totals.values()) for value, total in totals.items() if total
    }


@pytest.mark.parametrize("budget", [None, 5_000_000])
def test_sample_meets_all_target_shares(corpus, budget):
    rows = Mixture.fit(corpus, TARGETS, budget).draw(corpus).collect()
    for dimension, target in TARGETS.items():
        assert compute_shares(rows, dimension, "rate") == pytest.approx(
            target, abs=1e-8
        )
        assert compute_shares(rows, dimension, "n_copies") == pytest.approx(
            target, abs=0.02
        )
    if budget:
        assert sum(row.n_copies * row.n_tokens for row in rows) == pytest.approx(
            budget, rel=0.01
        )
    else:
        assert max(row.rate for row in rows) == max(row.n_copies for row in rows) == 1


def test_sampling_is_independent_of_partitioning(corpus):
    expected, actual = (
        Mixture.fit(docs, TARGETS).draw(docs)
        for docs in (corpus, corpus.repartition(5))
    )
    assert expected.exceptAll(actual).isEmpty()


def test_weights_match_per_document_reference_raking(corpus):
    rows = corpus.filter("doc_id < 600").collect()
    weights, total_tokens = [1.0] * len(rows), sum(row.n_tokens for row in rows)
    for dimension in [*TARGETS] * 60:
        marginals = Counter()
        for row, weight in zip(rows, weights):
            marginals[row[dimension]] += weight * row.n_tokens / total_tokens
        factors = {
            value: TARGETS[dimension].get(value, 0) / (marginals[value] or 1)
            for value in marginals
        }
        weights = [
            weight * factors[row[dimension]] for row, weight in zip(rows, weights)
        ]
    subset_df = corpus.filter("doc_id < 600")
    actual = sorted(
        Mixture.fit(subset_df, TARGETS)
        .draw(subset_df)
        .select("doc_id", "weight")
        .collect()
    )
    assert [row.weight for row in actual] == pytest.approx(weights, rel=1e-6)


def test_shares_use_tokenizer_counts_for_languages_without_spaces(spark):
    rng = Random(1)
    rows = [(n, prose(40, n), "web", "en") for n in range(1500)]
    rows += [
        (-n, "".join(rng.choices("山川草木花鳥", k=99)), "web", "zh")
        for n in range(1, 1500)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    token_counts = Counter()
    for row in (
        CorpusMixer.fit(docs, BYTE_BPE, {"lang": {"en": 3, "zh": 1}})
        .sample(docs)
        .collect()
    ):
        token_counts[row.lang] += len(reference_token_ids(row.text)) + 1
    assert token_counts["zh"] / token_counts.total() == pytest.approx(0.25, abs=0.03)


def test_raking_preserves_odds_ratio():
    groups = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    target_shares = np.array([0.5, 0.5])
    fitted, gap = rake(
        np.array([90.0, 10.0, 5.0, 5.0]), groups, [target_shares, target_shares]
    )
    assert fitted == pytest.approx([0.375, 0.125, 0.125, 0.375]) and gap < 1e-8


def test_warns_on_conflicting_targets(spark):
    rows = [
        (1, "web", "en", 0, 10),
        (2, "books", "de", 0, 10),
        (3, "books", "de", 0, None),
    ]
    targets = {"source": {"web": 0.9, "books": 0.1}, "lang": 0.0}
    with pytest.warns(UserWarning, match="cannot all be met"):
        assert Mixture.fit(
            spark.createDataFrame(rows, SCHEMA), targets
        ).gap == pytest.approx(0.4)


INPUT_CASES = {
    "nulls and unlisted values": (
        [
            (1, "web", "en", 0, 900),
            (2, "web", None, 0, 290),
            (3, None, "en", 0, 60),
            (4, None, None, 0, 20),
            (5, "spam", "en", 0, 70),
            (6, "books", "de", 0, None),
        ],
        {"source": TARGETS["source"], "lang": 0.5},
    ),
    "contradicting targets": (
        [(1, "web", "en", 0, 10), (2, "books", "de", 0, 10)],
        {"source": {"web": 0.9, "books": 0.1}, "lang": 0.0},
    ),
    "no tokens": ([(1, "web", "en", 0, 0)], {"source": 0.5}),
}


@pytest.mark.filterwarnings("ignore:the targets cannot all be met")
@pytest.mark.parametrize("table", INPUT_CASES)
def test_distributed_raking_matches_local_raking(spark, monkeypatch, table):
    rows, targets = INPUT_CASES[table]
    docs = spark.createDataFrame(rows, SCHEMA)
    local_mixture = Mixture.fit(docs, targets)
    monkeypatch.setattr("cohortgate.llm.raking._rake_gathered", None)
    monkeypatch.setattr(
        "cohortgate.llm.mixing.measured", partial(measured, max_bytes=0)
    )
    distributed_mixture = Mixture.fit(docs, targets, gathered_cells=0)
    expected, actual = (
        np.array(
            sorted(
                mixture.draw(docs)
                .select("doc_id", "weight", "rate", "n_copies")
                .collect()
            )
        )
        for mixture in (local_mixture, distributed_mixture)
    )
    assert actual == pytest.approx(expected, rel=1e-9)
    assert distributed_mixture.gap == pytest.approx(local_mixture.gap, abs=1e-12)


def test_tiny_source_does_not_collapse_sampling_rates(spark):
    sizes = {"web": 80_000_000, "books": 20_000_000, "stray": 5}
    docs = spark.createDataFrame(
        [(1, name, "en", 0, n) for name, n in sizes.items()], SCHEMA
    )
    rates = {
        cell.source: cell.rate
        for cell in Mixture.fit(docs, {"source": 0.5}).cells.collect()
    }
    assert rates == pytest.approx({"web": 0.25, "books": 0.5, "stray": 1.0})


def test_rejects_negative_shares(corpus):
    with pytest.raises(ValueError, match="not negative"):
        Mixture.fit(corpus, {"source": {"web": -1}})


def test_topics_cluster_by_subject_not_language(spark):
    rng = Random(0)
    rows = [
        (
            lang,
            subject,
            " ".join(
                rng.choices(words(6, lang), k=150)
                + rng.choices(words(9, subject), k=60)
            ),
        )
        for lang in ("en", "de", "fr")
        for subject in ("sport", "law")
        for _ in range(40)
    ]
    docs = spark.createDataFrame(rows, "lang string, subject string, text string")
    profiled_df = docs.withColumn("profile", word_profile()["profile"])
    topic_col = TopicModel.fit(profiled_df, n_topics=2).topic("lang", "profile")
    subject_topics = profiled_df.select("subject", topic_col).distinct().collect()
    assert len(subject_topics) == len({row[1] for row in subject_topics}) == 2


@pytest.mark.parametrize("rows", [make_edge_case_rows(), make_edge_case_rows()[:2], []])
def test_sample_matches_sampling_decisions(spark, rows):
    rows = [
        (*row, source, lang)
        for row in rows
        for source, lang in [("web", "en"), (None, None)]
    ]
    docs = documents(
        spark, rows, "doc_id long, text string, source string, lang string"
    )
    mixer = CorpusMixer.fit(
        docs, BYTE_BPE, {"source": {"web": 3, None: 1}, "topic": 1.0}
    )
    sample = mixer.sample(docs)
    expected = Counter(
        row[:2] for row in mixer.decisions().collect() for _ in range(row.n_copies)
    )
    assert mixer.decisions().count() == len(rows)
    assert Counter((row.doc_id, row.source) for row in sample.collect()) == expected
    assert sample.columns == docs.columns and sample.exceptAll(docs).isEmpty()
