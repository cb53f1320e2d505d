"""Encode documents to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortgate.llm.arrays import (
    from_binary,
    split_texts,
    lengths_to_offsets,
    iter_text_chunks,
    to_binary,
)
from cohortgate.llm.execution import cache_per_worker

# Bytes of text to encode at a time. Larger chunks contain more duplicate words to reuse.
MAX_CHUNK_BYTES = 2**22
# Per-worker memory limit for the cache of token ids by word.
MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 128
# Words that the byte-level pre-tokenizer never splits: Latin letters after an optional space.
_SINGLE_PRETOKEN_PATTERN = r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+\z"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, whose tokens never span words.

    Its pre-tokenizer regex always splits between a visible character and whitespace, and between a
    letter and a period or comma. The regex has no lookbehind, so each side of such a split can be
    encoded independently.
    """
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding.

    Parallelism is off by default so that each task uses only its own core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where text can safely be split.

    See :func:`supports_per_word_encoding` for the rules.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    next_bytes = data[1:]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_safe[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_safe


def _build_byte_to_unicode_table() -> np.ndarray:
    """Map each byte to its byte-level BPE code point. Unprintable bytes are moved above 255."""
    codes = np.arange(256, dtype="<u4")
    unprintable = np.array(
        [not chr(code).isprintable() or code == ord(" ") for code in codes]
    )
    codes[unprintable] = 256 + np.arange(unprintable.sum())
    return codes


class DocumentEncoder:
    """Encodes texts like ``tokenizers`` does without special tokens, then appends ``end_id``.

    Most words in a corpus repeat, so if the tokenizer supports per-word encoding, only uncached
    words are passed to the library and the rest are read from a cache.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, memo_bytes: int = MAX_CACHE_BYTES
    ):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._by_word = supports_per_word_encoding(tokenizer_json)
        self._end_id = end_id
        self._memo_bytes = memo_bytes
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._dtype = np.min_scalar_type(max(len(self._token_bytes), end_id))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._has_added_words = any(token.content.isalpha() for token in added_tokens)
        self._memo = self._encode_words(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts to a ragged array of little-endian uint32 token ids."""
        if self._by_word:
            data, text_offsets = from_binary(texts, np.uint8)
            is_boundary = safe_cuts(data)
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = to_binary(data, word_offsets).dictionary_encode()
            encoded = self._recall(words.dictionary).take(words.indices)
            ids, offsets = from_binary(encoded, self._dtype)
            offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        else:
            encoded = self._encode_each(texts)
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        ids = np.insert(ids, offsets[1:], self._end_id)
        return ids.astype("<u4"), offsets + np.arange(len(offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the ids :meth:`encode` returns per text. Very long texts are counted in segments."""
        segments, text_offsets = texts, np.arange(len(texts) + 1)
        if self._by_word:
            segments, text_offsets = split_texts(texts, safe_cuts, force=False)
        counts = [
            np.diff(self.encode(segments[chunk])[1]) - 1
            for chunk in iter_text_chunks(segments, MAX_CHUNK_BYTES)
        ]
        return np.add.reduceat(np.concatenate(counts), text_offsets[:-1]) + 1

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        rows = [
            np.array(encoding.ids, self._dtype)
            for text in texts.cast(pa.string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        return pa.array(rows, pa.list_(pa.from_numpy_dtype(self._dtype)))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return a batch of each ``word`` and its token ``ids``, packed as bytes."""
        matches = pc.match_substring_regex(
            words.view(pa.string()), _SINGLE_PRETOKEN_PATTERN
        )
        is_pretoken = matches.to_numpy(zero_copy_only=False) & (
            not self._has_added_words
        )
        parts = [
            self._merge(words.filter(is_pretoken)),
            self._split_and_merge(words.filter(~is_pretoken)),
        ]
        inverse_order = np.argsort(np.argsort(~is_pretoken, kind="stable"))
        return pa.record_batch(
            {"word": words, "ids": pa.concat_arrays(parts).take(inverse_order)}
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization by calling the BPE model directly."""
        data, word_offsets = from_binary(words, np.uint8)
        byte_level_text = (
            _build_byte_to_unicode_table().take(data).tobytes().decode("utf-32-le")
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for start, stop in pairwise(word_offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:stop])]
            offsets.append(len(ids))
        return to_binary(np.array(ids, self._dtype), np.array(offsets))

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        """Encode words with the full tokenizer pipeline.

        Words that meet at a safe split point are batched into one call, and their boundaries are
        recovered from the token byte lengths.
        """
        data, word_offsets = from_binary(words, np.uint8)
        is_batch_boundary = ~safe_cuts(data)[word_offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids = self._encode_each(
            to_binary(data, word_offsets[is_batch_boundary])
        ).values.to_numpy()
        return to_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, reading and updating the LRU cache."""
        word_indices = pc.index_in(self._memo["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        recently_used = [
            self._memo.filter(word_indices.is_valid()),
            self._encode_words(words.take(misses)),
        ]
        cache = pa.concat_batches(
            [*recently_used, self._memo.filter(word_indices.is_null())]
        )
        self._memo = cache[: len(cache) * self._memo_bytes // max(cache.nbytes, 1)]
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[np.concatenate([hits, misses])] = np.arange(len(words))
        return cache["ids"].take(cache_indices)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a function that tasks call to get their worker's cached encoder.

    The file's contents are broadcast, so executors do not need access to the file.
    """
    return cache_per_worker(
        spark, DocumentEncoder, Path(tokenizer_file).read_text("utf-8"), end_id
    )
