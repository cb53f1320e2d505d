"""Vectorised building blocks for work inside a task.

A *ragged* array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Text is worked on in slices of this size, as its temporary arrays are some fifty times larger.
SLICE_BYTES = 2**19
# The 64-bit golden ratio: odd, and so invertible modulo 2**64.
GOLDEN = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(members: Iterable[np.ndarray]) -> np.ndarray:
    """One order-sensitive hash per position of some equally shaped uint64 arrays."""
    state = np.uint64(GOLDEN)
    for member in members:
        state = splitmix64(member + state)
    return state


def generate_seeds(count: int, stream: int) -> np.ndarray:
    """Odd 32-bit constants that are the same on every machine and in every numpy version."""
    drawn = hash_tuples(
        [np.full(count, stream, np.uint64), np.arange(count, dtype=np.uint64)]
    )
    return (drawn >> 32).astype(np.uint32) | 1


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, joined."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all the columns keep their value."""
    changed = np.zeros(len(columns[0]) + 1, bool)
    changed[0] = changed[-1] = True
    for column in columns:
        changed[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lots(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut ragged rows into slices of at most ``limit`` elements; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, stop)
        first = stop


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 1
) -> Iterator[slice]:
    """:func:`lots` of a text column, in which every row counts ``row_bytes`` more than its text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return lots(lengths_to_offsets(sizes + row_bytes), max_bytes)


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per row."""
    flat = np.ascontiguousarray(flat)
    bounds = pa.array(offsets * flat.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, bounds, pa.py_buffer(flat.reshape(-1).view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Binary or text values without nulls as a ragged array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def before_spaces(data: np.ndarray) -> np.ndarray:
    """For each of some UTF-8 bytes, whether it is a space or line feed, and so follows a word."""
    return (data == ord(" ")) | (data == ord("\n"))


def split_texts(
    texts: pa.Array,
    may_cut: Callable[[np.ndarray], np.ndarray] = before_spaces,
    force: bool = True,
) -> tuple[pa.Array, np.ndarray]:
    """Texts without nulls as a ragged array of pieces of at most ``SLICE_BYTES``, uncopied.

    A piece ends at the last place that ``may_cut`` allows. If there is none, it ends between any
    two characters or, unless that is ``force``d, grows until there is one.
    """
    data, bounds = from_binary(texts, np.uint8)
    cuts, n_pieces = [], np.ones(len(texts), np.int64)
    for text in np.flatnonzero(np.diff(bounds) > SLICE_BYTES):
        start = bounds[text]
        while bounds[text + 1] - start > SLICE_BYTES:
            window = data[start : start + SLICE_BYTES + 1]
            places = np.flatnonzero(may_cut(window)[1 : len(window)])
            if force and not len(places):
                places = np.flatnonzero(window[1:] & 0xC0 != 0x80)
            start += places[-1] + 1 if len(places) else SLICE_BYTES
            cuts += [start] * bool(len(places))
            n_pieces[text] += bool(len(places))
    pieces = to_binary(data, np.sort(np.append(bounds, np.array(cuts, np.int64))))
    return pieces.view(pa.string()), lengths_to_offsets(n_pieces)


def apply_to_pieces(
    texts: pa.Array, kernel: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """The ragged array that a kernel makes of each text's words, from one slice at a time."""
    pieces, of_texts = split_texts(texts)
    parts = [kernel(pieces[lot]) for lot in iter_text_chunks(pieces)] or [
        kernel(pieces)
    ]
    offsets = lengths_to_offsets(np.concatenate([np.diff(own) for _, own in parts]))
    return np.concatenate([flat for flat, _ in parts]), offsets[of_texts]


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), flat)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The CRC-32 of each row of a ragged array."""
    return np.array(
        [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64
    )


def batches_to_rows(batches: Batches) -> Iterator[dict]:
    """The rows of Arrow batches, converted a few at a time because they may be large."""
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for first in range(0, len(batch), step):
            yield from batch.slice(first, step).to_pylist()


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 4096
) -> Batches:
    rows = iter(rows)
    while lot := list(islice(rows, size)):
        yield pa.record_batch(list(zip(*lot)), schema=schema)


class CodePointArray:
    """The code points of some texts as one ragged array. Each text is followed by a line feed."""

    def __init__(self, texts: pa.Array):
        strings = [f"{text or ''}\n" for text in texts.to_pylist()]
        self.codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets([len(text) for text in strings])

    def classify(self, rule: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply a rule over single characters, such as ``np.char.isalpha``, to every position."""
        alphabet = np.arange(self.codes.max(initial=0) + 1, dtype="<u4").view("<U1")
        return rule(alphabet).take(self.codes)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The starts and ends of the runs of marked characters, and their offsets by text."""
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return starts, ends, np.searchsorted(starts, self.offsets)

    def span_hasher(
        self,
    ) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
        """A function of starts and ends that gives each span's 64-bit hash in constant time."""
        size = len(self.codes)
        terms = np.cumprod(np.broadcast_to(np.uint64(GOLDEN), size))
        terms *= self.codes + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        undo = np.cumprod(
            np.broadcast_to(np.uint64(pow(GOLDEN, -1, 2**64)), size), out=terms
        )
        return lambda starts, ends: splitmix64(
            (sums[ends] - sums[starts]) * undo[starts]
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    characters = CodePointArray(pc.utf8_lower(texts))
    starts, ends, offsets = characters.runs(~characters.classify(np.char.isspace))
    return characters.span_hasher()(starts, ends), offsets


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words, lower-cased and split at white space, as a ragged array.

    More than ``SLICE_BYTES`` without a space or line feed count as several words.
    """
    return apply_to_pieces(texts, _hash_words)
