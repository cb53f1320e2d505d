"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the input table directory, from which the first stage reads ``labels``. Handling of
nulls, duplicates and empty tables is defined by each stage's operator. All stages except the last
pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.llm.encoding import get_tokenizer_path
from cohortgate.llm.mixing import CorpusMixer
from cohortgate.llm.near_duplicates import NearDuplicateDetector
from cohortgate.llm.packing import tokenize_into_pieces, pack_pieces
from cohortgate.llm.personal_data import PiiDetector
from cohortgate.llm.personal_data_examples import build_seed_examples
from cohortgate.llm.queries import BYTE_TOKENIZER, read_table, fit_toxicity_filter
from cohortgate.workspace import discard, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return fit_toxicity_filter(spark, docs, sf_dir).drop(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return NearDuplicateDetector().drop(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by the name of its kind, and bring ``n_chars`` up to date."""
    redacted = PiiDetector.fit(build_seed_examples(spark)).redact(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic."""
    return CorpusMixer.fit(docs, get_tokenizer_path(BYTE_TOKENIZER)).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ``ids`` and its position in a training sequence."""
    return pack_pieces(tokenize_into_pieces(docs, get_tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
