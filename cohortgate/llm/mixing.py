"""Resamples a corpus to target token shares using iterative proportional fitting (raking).

Tokens are summed per cell, a combination of source, language and topic, and the cells are raked to
the targets of all dimensions at once. Each document is then sampled at its cell's rate.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import quoted
from cohortgate.llm.encoding import MAX_CHUNK_BYTES, broadcast_encoder
from cohortgate.llm.execution import make_text_udf
from cohortgate.llm.raking import MAX_COLLECTED_CELLS, TOLERANCE, Target, rake_cells
from cohortgate.llm.topics import TopicModel, profile_words
from cohortgate.operators.joins import measured
from cohortgate.workspace import materialize

# Flatten the source and language distributions while preserving the topic distribution.
DEFAULT_TARGETS: dict[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 1.0}

# The rarest cells, up to this share of the sample, may shrink it by at most MAX_SHRINK_FACTOR.
RARE_SHARE_THRESHOLD = 0.01
MAX_SHRINK_FACTOR = 2


def _max_rate_without_replacement(cells: DataFrame) -> Column:
    """Return the per-cell sampling rate that gives the largest sample without replacement.

    The highest-weight cell is exhausted first, so it limits the sample size. A single outlier
    document can create such a cell, so the rarest cells are capped at a rate of 1 when they would
    otherwise shrink the sample too much.
    """
    buckets = (
        cells.filter("weight > 0")
        .groupBy(F.ceil(F.log2("weight")))
        .agg(F.max("weight").alias("weight"), F.sum("fitted").alias("share"))
        .collect()
    )
    if not buckets:
        return F.lit(0.0)
    buckets.sort(reverse=True)
    cumulative_shares = accumulate(bucket.share for bucket in buckets)
    cutoff_weight = next(
        bucket.weight
        for bucket, share in zip(buckets, cumulative_shares)
        if share > RARE_SHARE_THRESHOLD
    )
    return F.least(
        F.col("weight") / min(buckets[0].weight, MAX_SHRINK_FACTOR * cutoff_weight),
        F.lit(1.0),
    )


@dataclass(frozen=True)
class Mixture:
    """Each cell's ``weight`` relative to the whole corpus and its document sampling ``rate``.

    ``gap`` is the largest difference between a target share and the fitted share. It exceeds
    ``TOLERANCE`` only if the targets conflict for this corpus.
    """

    dimensions: list[str]
    cells: DataFrame
    gap: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        budget: float | None = None,
        gathered_cells: int = MAX_COLLECTED_CELLS,
    ) -> Mixture:
        """Rake the ``n_tokens`` totals to the target distribution of each column in ``targets``.

        ``budget`` is the expected sample size in tokens. It defaults to the largest sample possible
        without replacement. In that case, cells far too small for their target share are included
        in full and miss it by a combined total of at most ``RARE_SHARE_THRESHOLD`` of the sample.

        Null is treated as a regular value. Values with no target share are not sampled, and the
        share of a value with no tokens is redistributed. Null token counts are treated as zero.
        """
        aliases = {name: f"dimension_{index}" for index, name in enumerate(targets)}
        token_sum = (
            F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("amount")
        )
        grouped = docs.groupBy(
            *(F.col(quoted(name)).alias(aliases[name]) for name in targets)
        )
        targets_by_alias = {aliases[name]: target for name, target in targets.items()}
        cells, gap = rake_cells(
            grouped.agg(token_sum), targets_by_alias, gathered_cells
        )
        if not gap <= TOLERANCE:
            warnings.warn(
                f"the targets cannot all be met; one is missed by {gap:.2g}",
                stacklevel=2,
            )
        total = cells.agg(F.sum("amount")).first()[0] or 1
        weight = F.try_divide(F.col("fitted") * total, "amount")
        cells = cells.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
        rate = (
            _max_rate_without_replacement(cells)
            if budget is None
            else F.col("weight") * budget / total
        )
        dimension_cols = (F.col(alias).alias(name) for name, alias in aliases.items())
        return cls(
            list(targets),
            measured(cells.select(*dimension_cols, "weight", rate.alias("rate"))),
            gap,
        )

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace the sampling columns ``weight``, ``rate`` and ``n_copies``.

        A rate of 2.3 gives two copies, and a third with probability 0.3. Sampling uses a hash of
        ``doc_id``, so it is deterministic across retries and rows with the same id (including null)
        share a random value. Rows in a cell that has no tokens or was not fitted get rate 0.
        """
        docs = docs.drop("weight", "rate", "n_copies").alias("doc")
        join_conditions = (
            F.expr(f"doc.{quoted(name)} <=> cell.{quoted(name)}")
            for name in self.dimensions
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
        )
        return (
            docs.join(self.cells.alias("cell"), reduce(and_, join_conditions), "left")
            .selectExpr(
                "doc.*", "coalesce(weight, 0) AS weight", "coalesce(rate, 0) AS rate"
            )
            .withColumn("n_copies", F.ceil(F.col("rate") - uniform_draw))
        )


@dataclass(frozen=True)
class CorpusMixer:
    """Derives token counts and topics from raw documents and fits a :class:`Mixture` to them.

    Tokens are counted as they will be packed, with one end token per document, so the shares also
    hold for languages that the tokenizer encodes inefficiently. A null or empty text counts as just
    the end token. Very long texts are processed in chunks and need about 30 bytes of memory per
    word.
    """

    topics: TopicModel
    mixture: Mixture
    described: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        targets: Mapping[str, Target] | None = None,
        budget: float | None = None,
    ) -> CorpusMixer:
        """Fit on ``doc_id``, ``text``, ``source`` and ``lang``. Empty input gives empty results."""
        encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id=0)

        def extract_features(texts: pa.Array) -> pa.Array:
            columns = [encoder().count(texts), profile_words(texts).field("profile")]
            return pa.StructArray.from_arrays(columns, ["n_tokens", "profile"])

        features = make_text_udf(
            extract_features, "n_tokens long, profile binary", MAX_CHUNK_BYTES
        )("text")
        profiled = materialize(
            docs.withColumn("found", features).select(
                "doc_id", "source", "lang", "found.*"
            )
        )
        topics = TopicModel.fit(profiled)
        with_topics = profiled.withColumn(
            "topic", topics.topic("lang", "profile")
        ).drop("profile")
        return cls(
            topics,
            Mixture.fit(with_topics, targets or DEFAULT_TARGETS, budget),
            with_topics,
        )

    def decisions(self, seed: int = 0) -> DataFrame:
        """Return each fitted document's cell, ``n_tokens``, ``weight``, ``rate``, ``n_copies``."""
        return self.mixture.draw(self.described, seed)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows, repeated once per copy, with all columns unchanged.

        The text is not shuffled unless the cell table is too large to broadcast.
        """
        topic = self.topics.topic_of_text("lang", "text").alias("topic")
        with_topics = docs.select(
            "doc_id", "source", "lang", topic, F.struct("*").alias("row")
        )
        with_copy_counts = self.mixture.draw(with_topics, seed)
        return with_copy_counts.selectExpr("inline(array_repeat(row, int(n_copies)))")
