"""Tokenised corpus storage using Re-Pair compression, with random access to any token range.

The corpus is a single stream of token ids: documents in ascending ``doc_id`` order, each followed
by an end-of-document id. The stream is split into shards at document boundaries. A corpus
directory contains two Parquet tables:

``shards``
    One row per shard with the shard id, ``doc_ids``, ``doc_lengths``, and the four arrays of its
    :class:`~cohortgate.llm.grammar.Grammar` as little-endian unsigned integers. ``terminals`` and
    ``lengths`` use four bytes per element; ``rules`` and ``symbols`` use ``symbol_bytes``.
``index``
    One row per shard with its ``start`` offset in the stream and its ``n_tokens``. Written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.llm.arrays import (
    Batches,
    compute_checksums,
    lots,
    lengths_to_offsets,
    batches_to_rows,
    iter_text_chunks,
    to_binary,
)
from cohortgate.llm.encoding import MAX_CHUNK_BYTES, broadcast_encoder
from cohortgate.llm.execution import compute_id_ranges, select_id_and_text, map_batches
from cohortgate.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from cohortgate.operators.joins import measured
from cohortgate.operators.ordering import in_ranges, with_running_total
from cohortgate.sinks.resumable import ResumableRun

SHARD_TOKENS = 2**20

SHARDS_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, symbol_bytes long,"
    " terminals binary, rules binary, lengths binary, symbols binary"
)
INDEX_SCHEMA = "shard long, start long, n_tokens long"


def _serialize_shard(
    shard_id: int, doc_ids: pa.Array, doc_lengths: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [doc_lengths.sum()],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_lengths": [doc_lengths],
            "symbol_bytes": [grammar.symbols.itemsize],
            **{name: [array.tobytes()] for name, array in grammar._asdict().items()},
        }
    )


def _deserialize_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for row in batches_to_rows(batches):
        symbol_dtype = f"<u{row['symbol_bytes']}"
        grammar = Grammar(
            terminals=np.frombuffer(row["terminals"], "<u4"),
            rules=np.frombuffer(row["rules"], symbol_dtype).reshape(-1, 2),
            lengths=np.frombuffer(row["lengths"], "<u4"),
            symbols=np.frombuffer(row["symbols"], symbol_dtype),
        )
        yield row, grammar


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
    min_pair_count: int = MIN_PAIR_COUNT,
) -> None:
    """Tokenise ``doc_id``/``text`` rows into a new corpus directory, or resume a partial write.

    Null or empty text is encoded as ``end_id`` alone. A document longer than ``shard_tokens`` gets
    its own shard. Null ids sort first, rows with duplicate ids are all written, ordered by text,
    and empty input gives an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    run = ResumableRun(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def build_shards(batches: Batches) -> Batches:
        shard_index = 0
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], MAX_CHUNK_BYTES):
                ids, offsets = get_encoder().encode(batch["text"][chunk])
                for shard_slice in lots(offsets, shard_tokens):
                    tokens = ids[offsets[shard_slice.start] : offsets[shard_slice.stop]]
                    doc_ids = batch["doc_id"][chunk][shard_slice]
                    doc_lengths = np.diff(offsets)[shard_slice]
                    shard_id = batch["range"][0].as_py() << 32 | shard_index
                    yield _serialize_shard(
                        shard_id, doc_ids, doc_lengths, compress(tokens, min_pair_count)
                    )
                    shard_index += 1

    def write_shards(output_dir: str) -> None:
        texts = select_id_and_text(docs)
        id_range, n_ranges = compute_id_ranges(texts)
        (
            texts.withColumn("range", id_range["number"])
            .repartitionById(n_ranges, "range")
            .sortWithinPartitions("doc_id", "text")
            .transform(map_batches, build_shards, SHARDS_SCHEMA)
            .write.parquet(output_dir, compression="zstd")
        )

    run.produce("shards", write_shards)
    shard_sizes = (
        spark.read.schema(SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    end_offsets = with_running_total(
        in_ranges(shard_sizes, ["shard"]), [], "shard", F.col("n_tokens"), "end"
    )
    index = end_offsets.selectExpr("shard", "end - n_tokens AS start", "n_tokens")
    run.produce("index", index.write.parquet)
    run.mark_complete({"end_id": end_id})


def _read_shards_with_offsets(
    spark: SparkSession, path: str, index_filter: str = "true"
) -> DataFrame:
    index = (
        spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").filter(index_filter)
    )
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")
    min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
    return shards.filter(F.col("shard").between(min_shard, max_shard)).join(
        measured(index.drop("n_tokens")), "shard"
    )


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a corpus into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` are little-endian uint32. With ``with_ids=False`` the column is omitted, but the corpus
    is still decoded to compute the checksums.
    """

    def decode(batches: Batches) -> Batches:
        for row, grammar in _deserialize_shards(batches):
            ids = grammar.extract(0, row["n_tokens"])
            offsets = lengths_to_offsets(row["doc_lengths"])
            columns = {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": row["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": compute_checksums(ids, offsets),
            }
            yield pa.record_batch(
                columns | ({"ids": to_binary(ids, offsets)} if with_ids else {})
            )

    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids binary" * with_ids
    )
    return map_batches(_read_shards_with_offsets(spark, path), decode, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in ``[start, stop)`` as ``start`` and ``ids`` per overlapping shard.

    Only those shards are read, and only the grammar rules that overlap the range are expanded.
    """

    def decode(batches: Batches) -> Batches:
        for row, grammar in _deserialize_shards(batches):
            local_start = max(start - row["start"], 0)
            local_stop = min(stop - row["start"], row["n_tokens"])
            ids = grammar.extract(local_start, local_stop).tobytes()
            yield pa.record_batch({"start": [row["start"] + local_start], "ids": [ids]})

    overlap_filter = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    shards = _read_shards_with_offsets(spark, path, overlap_filter)
    return map_batches(shards, decode, "start long, ids binary")
