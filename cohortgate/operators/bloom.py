"""A Bloom filter of bounded size, which turns most non-members away before they are shuffled.

The filter is an ordinary table with one row per block of 512 bits. A key sets a few bits, all in
one block, so building the filter is one aggregation and probing it is one broadcast lookup, both
in generated code. A member is never turned away; a small share of the others passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortgate.functions.columns import all_not_null, as_column
from cohortgate.workspace import materialize

MAX_BYTES = 256 * 2**20
# With this many bits for each key, about one non-member in a thousand passes.
BITS_PER_KEY = 16

_WORDS, _PLACE_BITS = 8, 9
_BLOCK_BITS = 64 * _WORDS
# What a block takes in a broadcast table, with its key.
_ROW_BYTES = 8 * _WORDS + 56


def _block(keys: Sequence[Column], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_blocks))


def _bit_positions(keys: Sequence[Column], count: int) -> list[Column]:
    """The bits that a key sets within its block, all cut from one further hash."""
    digest = F.xxhash64(F.lit("places"), *keys)
    return [
        F.shiftright(digest, _PLACE_BITS * n).bitwiseAND(_BLOCK_BITS - 1)
        for n in range(count)
    ]


def _bit_mask(place: Column) -> Column:
    """The mask of a place within its word. A shift counts modulo 64."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


@dataclass(frozen=True)
class BloomShape:
    """How many blocks a filter has, and how many bits each key sets."""

    n_keys: int
    n_blocks: int
    n_places: int

    @classmethod
    def for_keys(cls, n_keys: int, max_bytes: int = MAX_BYTES) -> BloomShape:
        n_keys = max(n_keys, 1)
        n_blocks = max(
            min(n_keys * BITS_PER_KEY // _BLOCK_BITS, max_bytes // _ROW_BYTES), 1
        )
        best = round(math.log(2) * n_blocks * _BLOCK_BITS / n_keys)
        return cls(n_keys, n_blocks, min(max(best, 1), 64 // _PLACE_BITS))

    @property
    def pass_rate(self) -> float:
        """About the share of non-members that the filter lets through."""
        load = self.n_places * self.n_keys / (self.n_blocks * _BLOCK_BITS)
        return (1 - math.exp(-load)) ** self.n_places


@dataclass(frozen=True)
class BloomFilter:
    """The stored ``blocks`` of a filter over the columns in ``keys``."""

    blocks: DataFrame
    keys: StructType
    shape: BloomShape

    @classmethod
    def build(cls, members: DataFrame, shape: BloomShape) -> BloomFilter:
        """A filter over all columns of ``members``. Each task merges its bits before a shuffle."""
        keys = [as_column(name) for name in members.columns]
        bits = members.filter(all_not_null(members.columns)).select(
            _block(keys, shape.n_blocks).alias("_block"),
            F.explode(F.array(*_bit_positions(keys, shape.n_places))).alias("place"),
        )
        words = (
            F.bit_or(
                F.when(
                    F.shiftright("place", 6) == word, _bit_mask(F.col("place"))
                ).otherwise(0)
            )
            for word in range(_WORDS)
        )
        blocks = bits.groupBy("_block").agg(F.array(*words).alias("_words"))
        return cls(materialize(blocks), members.schema, shape)

    def screen(self, rows: DataFrame) -> DataFrame:
        """The rows that may be members, without a shuffle. A row with a null key is none.

        Equal keys of unlike types hash differently, so rows with other key types all pass.
        """
        own = rows.select(*map(as_column, self.keys.names)).schema
        if [field.dataType for field in own] != [field.dataType for field in self.keys]:
            return rows
        keys = [as_column(name) for name in self.keys.names]
        blocks = self.blocks.alias("_bloom")
        are_set = (
            F.get("_bloom._words", F.shiftright(place, 6).cast("int")).bitwiseAND(
                _bit_mask(place)
            )
            != 0
            for place in _bit_positions(keys, self.shape.n_places)
        )
        found = reduce(
            and_, are_set, _block(keys, self.shape.n_blocks) == F.col("_bloom._block")
        )
        return rows.filter(all_not_null(self.keys.names)).join(
            F.broadcast(blocks), found, "left_semi"
        )
