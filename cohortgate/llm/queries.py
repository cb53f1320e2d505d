"""Run the corpus operators with production settings on a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.llm.decontamination import BenchmarkIndex
from cohortgate.llm.encoding import get_tokenizer_path
from cohortgate.llm.fingerprints import measure_edit_sensitivity
from cohortgate.llm.html_extraction import extract_main_text
from cohortgate.llm.mixing import CorpusMixer
from cohortgate.llm.near_duplicates import NearDuplicateDetector
from cohortgate.llm.packing import tokenize_into_pieces, pack_pieces
from cohortgate.llm.personal_data import PiiDetector
from cohortgate.llm.personal_data_examples import build_seed_examples
from cohortgate.llm.prefix_trie import PrefixTrie
from cohortgate.llm.search import PivotIndex, quantise
from cohortgate.llm.token_counts import count_tokens
from cohortgate.llm.token_shards import read_documents, write_token_shards
from cohortgate.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from cohortgate.llm.whitening import WhiteningModel, to_fixed_point
from cohortgate.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Fixed-point encoding of an embedding value of zero.
ZERO_POINT = 1_000_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has fewer partitions than there are cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_filter(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityFilter:
    """Fit a toxicity filter on the labels outside the :func:`held_out` split."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return ToxicityFilter.fit(docs, labels.filter(~held_out()))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's Order MinHash with a half-rewritten copy and the next document."""
    return measure_edit_sensitivity(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).selectExpr(
        "doc_id",
        "bigint(char_length(text)) AS n_chars",
        "sha2(edited, 256) AS edited_sha256",
        "lower(hex(fingerprint)) AS fingerprint",
        "lower(hex(edited_fingerprint)) AS edited_fingerprint",
        "near_edited",
        "near_next",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the pattern spans."""
    docs_with_spans = PiiDetector.fit(build_seed_examples(spark)).find(
        read_table(spark, data_dir, "documents")
    )
    serialize_spans_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return docs_with_spans.withColumn(
        "base", F.expr("filter(spans, s -> s.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({serialize_spans_sql.format('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql.format('spans')} AS spans",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's raked weight, sampling probability, and whether it was sampled."""
    return (
        CorpusMixer.fit(
            read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
        )
        .decisions()
        .selectExpr(
            "* EXCEPT (rate, n_copies)",
            "rate AS probability",
            "n_copies > 0 AS sampled",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those rejected by their language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_toxicity_filter(spark, docs, data_dir)
        .judge(docs)
        .select(
            "doc_id",
            held_out().alias("held_out"),
            "score",
            (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
            "threshold",
            "rejected",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector with an id divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return PivotIndex.build(vectors).top_k(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    clusters = NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id")


def compressed_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as grammar-compressed shards and read back a summary of each document."""
    output_dir = resolve_output_folder(spark, output, "token_shards")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_shards(docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER))
    return read_documents(spark, output_dir, with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(BYTE_TOKENIZER), with_ids=False)
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return nodes keyed by smallest ``conv_id`` and depth, with a digest of ids ending at each."""
    nodes_with_digests = trie.nodes.join(
        trie.ending_digests().hint("merge"), "node", "left"
    )
    empty_digest = F.sha2(F.lit(""), 256)
    return nodes_with_digests.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", empty_digest)
    ).drop("node", "parent")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens saved by sharing its subtree."""
    return describe_trie(
        PrefixTrie.build(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each embedding, with fit diagnostics."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 64, ZERO_POINT).alias("vector")
    )
    model = WhiteningModel.fit(vectors, n_components=16, padding=ZERO_POINT)
    explained_variance = F.lit(model.components.explained).cast("array<double>")
    return (
        model.transform(vectors)
        .select("vec_id", F.col("deviation").try_cast("long"), F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.components.n).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            explained_variance[F.col("pos")].alias("explained"),
            F.lit(model.identity_error()).alias("identity_error"),
        )
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    index = BenchmarkIndex.build(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return index.overlaps(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with all benchmark text removed."""
    index = BenchmarkIndex.build(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    scrubbed_docs = index.scrub(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scrubbed_docs.withColumn("n_chars", F.char_length("text").cast("long"))
