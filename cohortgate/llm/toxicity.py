"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.llm.arrays import Batches, iter_text_chunks
from cohortgate.llm.convnet import ConvNet, word_keys, train
from cohortgate.llm.execution import (
    select_id_and_text,
    map_batches,
    cache_per_worker,
    make_text_udf,
)
from cohortgate.operators.joins import measured, aggregate_by_key
from cohortgate.workspace import materialize

# Per-label limits on the training sample: number of documents and total text size.
MAX_EXAMPLES = 5000
MAX_EXAMPLE_BYTES = 20 * 2**20
TRAINING_STEPS = 400

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
# Regularisation: each shift of this size from the default threshold must fix one misclassification.
_SHIFT_PER_ERROR = 0.1


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Deterministically sample untruncated labelled texts, capped per label by count and size."""
    sample_key = F.xxhash64("doc_id")
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    non_toxic, toxic = (
        matched_labels.filter(f"toxic = {n}").orderBy(sample_key).limit(max_examples)
        for n in (0, 1)
    )
    texts = select_id_and_text(docs).join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    texts = materialize(texts.withColumn("size", F.octet_length("text")))
    remaining_bytes = [max_bytes, max_bytes]
    selected_ids = []
    candidates = texts.select(sample_key, "doc_id", "toxic", "size").collect()
    for _, doc_id, label, size in sorted(candidates):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return texts.join(F.broadcast(selected_df), "doc_id", "left_semi")


def _fit_network(examples: DataFrame, steps: int) -> ConvNet:
    """Train the network in a single task, which Spark retries if the executor is lost."""

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sequences, labels = [], []
        for batch in batches:
            labels += batch["toxic"].to_pylist()
            for chunk in iter_text_chunks(batch["text"]):
                keys, offsets = word_keys(batch["text"][chunk])
                sequences += np.split(keys, offsets[1:-1])
        network = train(sequences, np.array(labels, np.int64), steps)
        yield pa.record_batch({"part": [param.tobytes() for param in network]})

    untrained = train([], np.zeros(0, np.int64), steps)
    single_partition = examples.repartition(1).sortWithinPartitions("doc_id")
    rows = map_batches(single_partition, train_partition, "part binary").collect()
    params = [
        np.frombuffer(row.part, template.dtype).reshape(template.shape)
        for row, template in zip(rows, untrained)
    ]
    return ConvNet(*params) if params else untrained


def _build_score_column(spark: SparkSession, network: ConvNet) -> Column:
    get_network = cache_per_worker(spark, ConvNet, *network)
    score = make_text_udf(lambda texts: pa.array(get_network().score(texts)), "double")(
        "text"
    )
    # Scores are never null. Mark the column non-nullable, or filtering on it would evaluate the
    # UDF a second time for the null check.
    return F.coalesce(score, F.lit(0.0))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` on ``score`` per ``lang`` that minimises errors against ``toxic``."""
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", "toxic", score_bin).count()
    error_counts = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(F.expr("sum(if((step >= cut) = (toxic = 1), 0, count)) AS n"))
    )
    cost = F.col("n") + F.abs(F.col("threshold") - DEFAULT_THRESHOLD) / _SHIFT_PER_ERROR
    return aggregate_by_key(
        error_counts,
        "lang",
        F.min(F.struct(cost, "threshold"))["threshold"].alias("threshold"),
    )


def _recentre_scores(network: ConvNet, scored: DataFrame) -> tuple[ConvNet, DataFrame]:
    """Rescale the odds so that 0.5 is the best threshold across all languages combined.

    Toxic texts are overrepresented in the training sample, so the fitted odds are too high.
    """
    global_calibration = calibrate_thresholds(
        scored.withColumn("lang", F.lit("any"))
    ).first()
    odds_factor = 1 / global_calibration.threshold - 1 if global_calibration else 1.0
    scaled_score = F.col("score") * odds_factor
    return (
        network._replace(
            output_bias=network.output_bias + np.float32(np.log(odds_factor))
        ),
        scored.withColumn("score", scaled_score / (scaled_score + 1 - F.col("score"))),
    )


@dataclass(frozen=True)
class ToxicityFilter:
    """A text-only classifier (``network``) with per-language ``thresholds``."""

    network: ConvNet
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_example_bytes: int = MAX_EXAMPLE_BYTES,
        steps: int = TRAINING_STEPS,
    ) -> ToxicityFilter:
        """Fit the filter to ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

        The network is trained on a sample capped by ``max_examples`` and ``max_example_bytes``;
        thresholds are calibrated on all labelled documents. Null labels are ignored and conflicting
        labels resolve to toxic. If either class is missing, every text gets the same score, which
        is below 0.5 when there are no toxic examples.
        """
        valid_labels = labels.filter("toxic IN (0, 1)")
        valid_labels = measured(
            aggregate_by_key(
                valid_labels, "doc_id", F.max("toxic").cast("int").alias("toxic")
            )
        )
        network = _fit_network(
            _sample_training_examples(
                docs, valid_labels, max_examples, max_example_bytes
            ),
            steps,
        )
        labelled = docs.select("doc_id", "text", "lang").join(valid_labels, "doc_id")
        scored = labelled.withColumn(
            "score", _build_score_column(docs.sparkSession, network)
        )
        network, scored = _recentre_scores(
            network, materialize(scored.select("lang", "toxic", "score"))
        )
        return cls(network, measured(calibrate_thresholds(scored)))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score``, ``threshold`` and ``rejected`` columns.

        Text is scored without truncation, and null is treated as empty. A null or unseen ``lang``
        uses the default threshold, and a score equal to the threshold is rejected. Rows are scored
        independently, so null and duplicate ids have no effect. Very long texts are processed in
        slices and need about 25 bytes of memory per word.
        """
        return (
            docs.drop("threshold")
            .withColumn("score", _build_score_column(docs.sparkSession, self.network))
            .join(self.thresholds, "lang", "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
            .withColumn("rejected", F.expr("score >= threshold"))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving all input columns unchanged."""
        wrapped = docs.select("text", "lang", F.struct("*").alias("row"))
        return self.judge(wrapped).filter("NOT rejected").select("row.*")
