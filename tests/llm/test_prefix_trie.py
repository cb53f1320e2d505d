"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cohortgate.llm import queries
from cohortgate.llm.band_rollup import with_band_paths
from cohortgate.llm.prefix_trie import PrefixTrie
from tests.llm.tries import TURN_SCHEMA, group_turns_by_conversation, reference_trie
from tests.support import row_multiset, make_df


def described(spark, rows, **options):
    return row_multiset(
        queries.describe_trie(
            PrefixTrie.build(make_df(spark, TURN_SCHEMA, rows), **options)
        )
    )


@pytest.mark.parametrize("band_height", [2, 5, 32])
def test_deep_branching_trie_matches_reference_at_any_band_height(spark, band_height):
    rng = random.Random(band_height)
    conversations = [[]]
    for _ in range(60):
        base = rng.choice(conversations)
        prefix = base[: rng.randint(len(base) // 2, len(base))]
        conversations.append(
            prefix + rng.choices(["a", "bb", "😀é"], k=rng.randint(0, 14))
        )
    conversations.append(max(conversations, key=len) + ["end"] * 20)
    rows = [
        (70_001 * conv_index - 10**6, 3 * turn, "user", text)
        for conv_index, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    rng.shuffle(rows)
    assert described(spark, rows, band_height=band_height) == row_multiset(
        reference_trie(group_turns_by_conversation(rows))
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        *((conv_id, 0, None, None) for conv_id in (1, 2)),
        (3, None, "", ""),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        *(
            (4, turn, *message)
            for turn, message in enumerate([("", ""), ("user", "a"), ("user", "a")])
        ),
        (5, 0, "us", "er:a"),
        (6, 0, "us:er", "a"),
        *((conv_id, 0, "user", "long " * 400_000) for conv_id in (7, 8)),
        (None, 0, "user", "nobody's"),
    ]
    assert described(spark, rows) == row_multiset(
        reference_trie(group_turns_by_conversation(rows))
    )


def test_reordered_turns_produce_distinct_nodes(spark):
    rows = [(1, 0, "u", "a"), (1, 1, "u", "b"), (2, 0, "u", "b"), (2, 1, "u", "a")]
    assert len(described(spark, rows)) == 5


def test_long_and_heavily_duplicated_conversations_span_range_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (conv_id, turn, "user", "again")
        for conv_id in (0, 1)
        for turn in range(300 + conv_id)
    ]
    rows += [(40_000 * conv_id, 0, "user", "hello") for conv_id in range(2, 300)]
    assert described(spark, rows, band_height=8) == row_multiset(
        reference_trie(group_turns_by_conversation(rows))
    )


def test_handles_empty_conversations_custom_costs_and_column_name_collisions(spark):
    turns = make_df(
        spark, TURN_SCHEMA, [(1, 0, "user", "hello"), (2, 0, "user", "hello")]
    )
    turns = turns.withColumns(
        dict.fromkeys(("depth", "node", "said", "cost", "slot"), F.lit(9))
    )
    conv_ids = make_df(spark, "conv_id long", [(0,), (1,), (None,)])
    trie = PrefixTrie.build(turns, conv_ids, cost=F.col("cost"))
    assert row_multiset(
        trie.nodes.select("conv_id", "depth", "n_convs", "saved_tokens")
    ) == row_multiset([(0, 0, 3, 9), (1, 1, 2, 9)])
    terminal_depths = trie.endings.join(
        trie.nodes.select("node", "depth"), "node"
    ).drop("node")
    assert row_multiset(terminal_depths) == row_multiset([(0, 0), (1, 1), (2, 1)])


def test_empty_table_has_no_nodes(spark):
    assert not described(spark, [])


def test_path_length_is_bounded_by_band_height_plus_root(spark):
    chain = spark.range(100).selectExpr(
        "0 walk", "id depth", "id node", "id - 1 parent"
    )
    assert with_band_paths(chain, 8).agg(F.max(F.size("path"))).first()[0] == 9


def test_query_matches_reference_on_full_table(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/conversations.parquet").collect()
    assert row_multiset(
        queries.conversation_prefixes(spark, medium_dir)
    ) == row_multiset(reference_trie(group_turns_by_conversation(rows)))
