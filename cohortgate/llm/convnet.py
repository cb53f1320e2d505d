"""A convolutional text classifier based on Kim (2014), with training and inference in NumPy.

A word's embedding is a sum of rows from a hashed embedding table: one for the word and one for each
of its stems, which generalise to unseen word forms. Filters of several widths are convolved over
the words, and their max-pooled activations feed a logistic output.

With max pooling, a single hash collision could misclassify a long text. Each row therefore stores
the full hash it was trained on, and a lookup with any other hash returns zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortgate.llm.arrays import (
    CodePointArray,
    apply_to_pieces,
    lots,
    lengths_to_offsets,
)

TABLE_ROWS = 2**18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_CHARS = (5, 7)
# Minimum document frequency for an embedding row. Rarer words would only memorise training texts.
MIN_TEXTS = 3
STRETCH_WORDS = 2**17

_SPAN = max(WIDTHS)
_BATCH_TEXTS = 32
_DENSE_RATE = 0.15
_TABLE_RATE = 0.005
_WORD_DROPOUT = 0.1
# Prior odds that a word is a cue for the positive class, and the share of a cue's uses that
# indicate that class.
_CUE_ODDS, _CUE_PURITY = 1e-3, 0.95
_LEAST_CREDIT = 0.3
# Words with a document frequency below this get a reduced embedding learning rate.
_WELL_ATTESTED = 100


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = CodePointArray(pc.utf8_lower(texts))
    starts, ends, offsets = code_points.runs(code_points.classify(np.char.isalnum))
    hash_spans = code_points.span_hasher()
    stems = [
        hash_spans(starts, np.minimum(ends, starts + size)) + size
        for size in STEM_CHARS
    ]
    return np.stack([hash_spans(starts, ends), *stems], 1).astype(np.uint32), offsets


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of each word and its stems as a ragged array, zero-padded per text."""
    keys, offsets = apply_to_pieces(texts, _hash_words)
    padded = np.insert(keys, offsets[1:].repeat(_SPAN), 0, axis=0)
    return padded, offsets + _SPAN * np.arange(len(offsets))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x.astype(np.float64) / 2)


def _build_filter_mask() -> np.ndarray:
    """Return a mask of the window positions each filter covers, broadcastable to the filters."""
    return (np.arange(_SPAN)[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH))[
        :, :, None
    ]


class ConvNet(NamedTuple):
    """Model parameters.

    ``owners`` holds the hash of each embedding row. ``filters`` is indexed by window position, then
    by filter.
    """

    owners: np.ndarray
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it.

        Long texts are convolved in overlapping segments, which gives the same pooled maxima.
        """
        keys, offsets = word_keys(texts)
        pooled = np.zeros((len(texts), len(self.output)), np.float32)
        for chunk in lots(offsets, STRETCH_WORDS):
            chunk_keys = keys[offsets[chunk.start] : offsets[chunk.stop]]
            chunk_offsets = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
            for start in range(0, len(chunk_keys) - _SPAN + 1, STRETCH_WORDS):
                segment = chunk_keys[start : start + STRETCH_WORDS + _SPAN - 1]
                _, activations = self._convolve(self._rows(segment), chunk_offsets)
                segment_max = np.maximum.reduceat(
                    activations, chunk_offsets[:-1], axis=1
                ).T
                pooled[chunk] = np.maximum(pooled[chunk], segment_max)
        return _sigmoid(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        rows = keys % TABLE_ROWS
        return rows * (self.owners.take(rows) == keys)

    def _convolve(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings and each filter's activation for the window at each word."""
        embeddings = sum(self.table.take(indices, axis=0) for indices in rows.T)
        n_windows = len(embeddings) - _SPAN + 1
        windows = np.hstack([embeddings[pos : pos + n_windows] for pos in range(_SPAN)])
        activations = np.hstack(self.filters) @ windows.T
        cross_text_windows = offsets[1:-1, None] - np.arange(1, _SPAN)
        activations[:, cross_text_windows.ravel()] = 0
        return embeddings, activations

    def gradients(
        self, keys: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> ConvNet:
        """Compute the log-loss gradients. ``table`` is sparse, with row indices in ``owners``."""
        rows = self._rows(keys)
        embeddings, activations = self._convolve(rows, offsets)
        max_positions = np.stack(
            [
                a + activations[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        pooled = np.maximum(
            activations[np.arange(len(activations)), max_positions] + self.filter_bias,
            0,
        )
        errors = _sigmoid(pooled @ self.output + self.output_bias) - labels
        pooled_grad = errors[:, None] * self.output * (pooled > 0)
        word_indices = max_positions + np.arange(_SPAN)[:, None, None]
        return ConvNet(
            owners=rows[word_indices],
            table=(pooled_grad[:, :, None] * self.filters[:, None])[..., None, :],
            filters=np.einsum("tf,ptfd->pfd", pooled_grad, embeddings[word_indices])
            * _build_filter_mask(),
            filter_bias=pooled_grad.sum(axis=0),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def _find_frequent_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys seen at least ``MIN_TEXTS`` times, with counts. Sorts ``keys`` in place."""
    keys.sort()
    shifted = keys[MIN_TEXTS - 1 :]
    frequent_keys, n_matches = np.unique(
        shifted[shifted == keys[: len(shifted)]], return_counts=True
    )
    return frequent_keys, n_matches + MIN_TEXTS - 1


def _score_features(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent hashes, their document frequencies and positive cue scores in [0, 1]."""
    keys, doc_freq = _find_frequent_keys(
        np.concatenate([np.unique(text_keys) for text_keys in texts])
    )
    positive_features = []
    for features in (
        np.unique(text_keys) for text_keys, label in zip(texts, labels) if label
    ):
        indices = np.searchsorted(keys[:-1], features).astype(np.int32)
        positive_features.append(indices[keys[indices] == features])
    n_positive = np.bincount(np.concatenate(positive_features), minlength=len(keys))
    positive_llr = np.log(
        1 - _CUE_PURITY + _CUE_PURITY * doc_freq.sum() / n_positive.sum()
    )
    negative_llr = (doc_freq - n_positive) * np.log(1 - _CUE_PURITY)
    strength = np.maximum(n_positive * positive_llr + negative_llr, 1e-9)
    credit = np.zeros(len(keys))
    # Down-weight a text's other words when a much stronger cue already explains its label.
    for features in positive_features:
        credit[features] += np.maximum(
            strength[features] / strength[features].max(), _LEAST_CREDIT
        )
    cue_prob = _sigmoid(np.log(_CUE_ODDS) + credit * positive_llr + negative_llr)
    return keys, doc_freq, cue_prob * (n_positive / (doc_freq + 1)) ** 2


def _init_embedding_table(
    net: ConvNet, texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Initialise the embedding table in place and return per-row learning rate scales.

    Each row is assigned to the hash with the highest cue score, with ties broken by frequency.
    """
    keys, doc_freq, cue_scores = _score_features(texts, labels)
    ranked = np.lexsort((-doc_freq, -cue_scores.round(2)))
    ranked = ranked[keys[ranked] % TABLE_ROWS > 0]
    rows, first_indices = np.unique(keys[ranked] % TABLE_ROWS, return_index=True)
    selected = ranked[first_indices]
    lr_scale = np.zeros((TABLE_ROWS, 1), np.float32)
    net.owners[rows], net.table[rows, 0] = keys[selected], cue_scores[selected]
    lr_scale[rows, 0] = np.minimum(doc_freq[selected] / _WELL_ATTESTED, 1) ** 2
    return lr_scale


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> ConvNet:
    """Train on texts encoded with :func:`word_keys`, using class-balanced sampling.

    Max pooling passes gradients only to the words with the highest activation, which after random
    initialisation are rarely the few informative ones. One embedding dimension is therefore
    initialised with count-based cue scores. If either class has no examples, the model predicts the
    smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    n_filters = len(WIDTHS) * FILTERS_PER_WIDTH
    class_counts = np.bincount(labels, minlength=2)
    filters = rng.normal(0, 0.3, (_SPAN, n_filters, DIMENSIONS)) * _build_filter_mask()
    net = ConvNet(
        owners=np.zeros(TABLE_ROWS, np.uint32),
        table=np.zeros((TABLE_ROWS, DIMENSIONS), np.float32),
        filters=filters.astype(np.float32),
        filter_bias=np.zeros(n_filters, np.float32),
        output=np.zeros(n_filters, np.float32),
        output_bias=np.log(
            [(class_counts[1] + 0.5) / (class_counts[0] + 1)], dtype=np.float32
        ),
    )
    if not class_counts.all() or len(texts) < MIN_TEXTS:
        return net
    lr_scale = _init_embedding_table(net, texts, labels)
    net.table[:, 1:] = lr_scale * rng.normal(0, 0.02, (TABLE_ROWS, DIMENSIONS - 1))
    net.filters[0, :, 0] += 1
    net.output[:], net.output_bias[:] = 0.1, -2
    grad_sq_sums = [np.full_like(param, 1e-4) for param in net[2:]]
    sample_probs = 0.5 / class_counts[labels]
    for batch in rng.choice(len(texts), (steps, _BATCH_TEXTS), p=sample_probs):
        keys = np.concatenate([texts[i] for i in batch])
        keys[rng.random(len(keys)) < _WORD_DROPOUT] = 0
        offsets = lengths_to_offsets([len(texts[i]) for i in batch])
        grads = net.gradients(keys, offsets, labels[batch])
        table_update = _TABLE_RATE * lr_scale[grads.owners] * grads.table
        np.subtract.at(net.table, grads.owners, table_update.astype(np.float32))
        for param, grad, grad_sq_sum in zip(net[2:], grads[2:], grad_sq_sums):
            grad_sq_sum += grad**2
            param -= _DENSE_RATE * grad / np.sqrt(grad_sq_sum)
    net.output_bias[:] += np.log(class_counts[1] / class_counts[0])
    return net
