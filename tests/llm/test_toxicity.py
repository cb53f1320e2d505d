from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortgate.llm.convnet import TABLE_ROWS, train, word_keys
from cohortgate.llm.toxicity import ToxicityFilter, calibrate_thresholds
from tests.llm.corpora import documents, make_edge_case_rows, prose, words

SCHEMA = "doc_id long, text string, lang string"
# Made-up words used as placeholders for real insults.
INSULTS = {"en": ["zorgwit", "Fluxhead!"], "de": ["quarzkopf", "quarzköpfe"]}


def make_labelled_corpus():
    rng, rows, labels = Random(0), [], []
    for doc_id in range(500):
        lang = rng.choice(list(INSULTS))
        tokens = words(rng.randint(10, 200), doc_id)
        for _ in range(2 * (doc_id % 6 == 0)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS[lang]))
        rows.append((doc_id, " ".join(tokens), lang))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    return rows, labels


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def fitted(spark):
    rows, labels = make_labelled_corpus()
    dirty_labels = [*labels[:400], labels[0], (0, 0), (None, 1), (401, None), (9999, 1)]
    docs = documents(spark, [*rows, rows[0]], SCHEMA)
    return ToxicityFilter.fit(
        docs, make_labels_df(spark, dirty_labels), max_examples=250, steps=150
    )


def test_classifies_unseen_documents_correctly(spark, fitted):
    rows, labels = make_labelled_corpus()
    predictions = fitted.judge(documents(spark, rows[400:], SCHEMA)).collect()
    assert (
        sorted((row.doc_id, int(row.rejected)) for row in predictions) == labels[400:]
    )


def test_score_uses_full_text_and_ignores_language(spark, fitted):
    long_text = prose(100_000, "long")
    rows = [
        (1, long_text, "en"),
        (2, f"{long_text} zorgwit", "en"),
        (3, f"{long_text} zorgwit", None),
    ]
    scores = {
        row.doc_id: row.score
        for row in fitted.judge(documents(spark, rows, SCHEMA)).collect()
    }
    assert scores[1] < 0.5 < scores[2] == scores[3]


def test_non_toxic_edge_case_rows_are_unchanged(spark, fitted):
    docs = documents(
        spark,
        [(*row, lang) for row in make_edge_case_rows() for lang in (None, "xx")],
        SCHEMA,
    )
    filtered_df = fitted.drop(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == docs.count()
    assert filtered_df.exceptAll(docs).isEmpty()


@pytest.mark.parametrize(("n_docs", "labels"), [(0, [(1, 1)]), (3, []), (3, [(1, 0)])])
def test_rejects_nothing_without_toxic_examples(spark, n_docs, labels):
    docs = documents(spark, make_labelled_corpus()[0][:n_docs], SCHEMA)
    assert (
        ToxicityFilter.fit(docs, make_labels_df(spark, labels)).drop(docs).count()
        == n_docs
    )


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("low", 0.1, 0),
        ("low", 0.305, 1),
        ("high", 0.705, 0),
        ("high", 1.0, 1),
        (None, 0.2, 1),
    ] * 20
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.05, 1)], "lang string, score double, toxic int"
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "low": 0.3,
        "high": 0.71,
        "rare": 0.5,
    }


def test_wide_conv_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        f"{prose(8, n)} {'get lost' if n % 2 else 'lost get'} {prose(8, -n)}"
        for n in range(400)
    ]
    keys, offsets = word_keys(pa.array(texts[:300]))
    net = train(np.split(keys, offsets[1:-1]), np.arange(300) % 2, steps=400)
    assert (
        (net.score(pa.array(texts[300:])) >= 0.5) == np.arange(100) % 2
    ).mean() > 0.95


def reference_score(net, text):
    keys, _ = word_keys(pa.array([text]))
    embeddings = [
        sum(
            net.table[key % TABLE_ROWS] * (net.owners[key % TABLE_ROWS] == key)
            for key in word
        )
        for word in keys
    ]
    pooled = [
        max(
            sum(
                net.filters[offset, filter_index] @ embeddings[start + offset]
                for offset in range(3)
            )
            + bias
            for start in range(len(embeddings) - 2)
        )
        for filter_index, bias in enumerate(net.filter_bias)
    ]
    return 1 / (1 + np.exp(-np.maximum(pooled, 0) @ net.output - net.output_bias[0]))


def test_scores_and_gradients_match_reference_forward_pass(fitted):
    texts = [
        row[1][:150] + " zorgwit" * n
        for n, row in enumerate(make_labelled_corpus()[0][:2])
    ]
    net = fitted.network._make(
        [fitted.network[0], *(p.astype(float) for p in fitted.network[1:])]
    )
    expected = [reference_score(net, text) for text in [*texts, ""]]
    assert net.score(pa.array([*texts, ""])) == pytest.approx(expected, abs=1e-5)

    def compute_loss():
        return -np.log(reference_score(net, texts[0])) - np.log(
            1 - reference_score(net, texts[1])
        )

    gradients = net.gradients(*word_keys(pa.array(texts)), np.array([1, 0]))
    table_gradient = np.zeros_like(net.table)
    np.add.at(
        table_gradient,
        gradients.owners,
        gradients.table * (gradients.owners > 0)[..., None],
    )
    for param, gradient in zip(net[1:], (table_gradient, *gradients[2:])):
        max_index = np.abs(gradient).argmax()
        loss_before = compute_loss()
        param.flat[max_index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-2
        )


def test_drop_evaluates_scoring_udf_once(spark):
    thresholds = spark.createDataFrame([("en", 0.5)], "lang string, threshold double")
    docs = spark.createDataFrame([("a text", "en")], "text string, lang string")
    filtered_df = ToxicityFilter(train([], np.zeros(0, np.int64), 0), thresholds).drop(
        docs
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
