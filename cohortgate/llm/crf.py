"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are ragged arrays of tokens, and each token has one feature index per template. All
sequences in a batch are processed in lockstep, so each timestep is one vectorised operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortgate.llm.arrays import lengths_to_offsets, concat_ranges

SEGMENT_TOKENS = 64

_SEQUENCES_PER_BATCH = 64
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 0.002
_FORBIDDEN_TRANSITION_SCORE = -50.0
# Trained weights are quantised to multiples of this so that float32 sums have no rounding error.
_QUANTIZATION_STEP = 2.0**-10


def _group_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, ordered by descending sequence length."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + timestep for timestep, count in enumerate(active_counts)]


def _split_segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start, its stop and whether it continues the previous segment."""
    counts = -(-np.diff(offsets) // SEGMENT_TOKENS)
    indices = concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + SEGMENT_TOKENS * indices
    return (
        starts,
        np.minimum(starts + SEGMENT_TOKENS, np.repeat(offsets[1:], counts)),
        indices > 0,
    )


class LinearChainCRF(NamedTuple):
    """CRF parameters.

    ``weights`` is indexed by (feature, tag) and ``transitions`` by (tag, next tag). Every sequence
    starts with a transition from tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute (token, tag) emission scores from features indexed by (template, token)."""
        scores = np.zeros((features.shape[1], len(self.transitions)), np.float32)
        for start in range(0, len(scores), 4096):
            for template in features[:, start : start + 4096]:
                scores[start : start + 4096] += self.weights.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence, using the Viterbi algorithm."""
        return self.backtrack(self.trellis(features, offsets), offsets)

    def trellis(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the best-path score for each token and tag, relative to the best path to tag 0.

        Long sequences are split into segments, which are first scored as independent sequences.
        Each subsequent segment is then recomputed from the actual end state of the previous one.
        Best paths converge quickly regardless of the initial state, so recomputation stops as soon
        as the scores are unchanged (Maleki et al., 2014).
        """
        emissions, (starts, stops, is_continuation) = self.emissions(
            features
        ), _split_segments(offsets)
        scores = np.full_like(emissions, np.nan)
        tokens = starts
        ends = stops
        incoming = self.transitions[0][:, None]
        while len(tokens):
            dirty_boundaries = []
            while len(tokens):
                new_scores = np.add(
                    incoming - incoming[0], emissions.take(tokens, axis=0).T, order="C"
                )
                changed = (new_scores != scores.take(tokens, axis=0).T).any(axis=0)
                scores[tokens] = new_scores.T
                active = changed & (tokens + 1 < ends)
                dirty_boundaries.append(ends[changed & ~active])
                tokens, ends = tokens[active] + 1, ends[active]
                incoming = self._step(new_scores.compress(active, axis=1))
            to_recompute = is_continuation & np.isin(
                starts, np.concatenate(dirty_boundaries)
            )
            tokens = starts[to_recompute]
            ends = stops[to_recompute]
            incoming = self._step(scores[tokens - 1].T.copy())
        return scores

    def _step(self, scores: np.ndarray) -> np.ndarray:
        return (scores[:, None] + self.transitions[:, :, None]).max(axis=0)

    def backtrack(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Recover the best-path tags from a :meth:`trellis`, using the same segmentation."""
        starts, stops, is_continuation = _split_segments(offsets)
        tags = np.full(len(scores), -1)
        transitions_to = self.transitions.T.copy()
        tokens = stops - 1
        first_tokens = starts
        outgoing = np.float32(0)
        while len(tokens):
            dirty_boundaries = []
            while len(tokens):
                best_tags = (scores.take(tokens, axis=0) + outgoing).argmax(axis=1)
                changed = best_tags != tags[tokens]
                tags[tokens] = best_tags
                active = changed & (tokens > first_tokens)
                dirty_boundaries.append(first_tokens[changed & ~active])
                tokens = tokens[active] - 1
                first_tokens = first_tokens[active]
                outgoing = transitions_to[best_tags[active]]
            to_recompute = (
                np.flatnonzero(
                    is_continuation & np.isin(starts, np.concatenate(dirty_boundaries))
                )
                - 1
            )
            tokens = stops[to_recompute] - 1
            first_tokens = starts[to_recompute]
            outgoing = transitions_to[tags[stops[to_recompute]]]
        return tags

    def last_certain(self, scores: np.ndarray) -> int:
        """Return the index of the last token that decodes to tag 0 for every continuation, or -1.

        ``scores`` is the trellis of a single sequence.
        """
        tags = np.arange(len(self.transitions))
        for token in reversed(range(len(scores))):
            tags = np.unique(
                (scores[token, :, None] + self.transitions[:, tags]).argmax(axis=0)
            )
            if not tags.any():
                return token
        return -1

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with forward-backward."""
        emissions = self.emissions(features).astype(np.float64)
        timesteps = _group_by_timestep(offsets)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        prev_alpha = np.zeros_like(exp_emissions)
        alpha = np.zeros_like(exp_emissions)
        beta = np.ones_like(exp_emissions)
        prev_alpha[timesteps[0], 0] = 1
        for timestep, tokens in enumerate(timesteps):
            if timestep:
                prev_alpha[tokens] = alpha[tokens - 1]
            raw_alpha = prev_alpha[tokens] @ exp_transitions * exp_emissions[tokens]
            alpha[tokens] = raw_alpha / raw_alpha.sum(axis=1, keepdims=True)
        for tokens in reversed(timesteps[1:]):
            raw_beta = (beta[tokens] * exp_emissions[tokens]) @ exp_transitions.T
            beta[tokens - 1] = raw_beta / raw_beta.sum(axis=1, keepdims=True)
        weighted_beta = exp_emissions * beta
        weighted_beta /= (prev_alpha @ exp_transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        return (
            prev_alpha @ exp_transitions * weighted_beta,
            prev_alpha.T @ weighted_beta * exp_transitions,
        )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    allowed: np.ndarray,
    epochs: int,
) -> LinearChainCRF:
    """Maximise the likelihood of ``tags`` with AdaGrad, using only the ``allowed`` transitions."""
    model = LinearChainCRF(
        np.zeros((n_features, len(allowed)), np.float32),
        np.where(allowed, 0, _FORBIDDEN_TRANSITION_SCORE).astype(np.float32),
    )
    grad_sq_sums = LinearChainCRF(*(np.full_like(param, 1.0) for param in model))
    rng = np.random.default_rng(0)
    non_empty = np.flatnonzero(np.diff(offsets))
    n_batches = -(-len(non_empty) // _SEQUENCES_PER_BATCH)
    for _ in range(epochs if n_batches else 0):
        for batch in np.array_split(rng.permutation(non_empty), n_batches):
            lengths = np.diff(offsets)[batch]
            tokens = concat_ranges(offsets[batch], lengths)
            batch_offsets = lengths_to_offsets(lengths)
            emission_grad, transition_grad = model.expectations(
                features[:, tokens], batch_offsets
            )
            prev_tags = np.roll(tags[tokens], 1)
            prev_tags[batch_offsets[:-1]] = 0
            emission_grad[np.arange(len(tokens)), tags[tokens]] -= 1
            np.subtract.at(transition_grad, (prev_tags, tags[tokens]), 1)
            feature_ids, inverse = np.unique(
                features[:, tokens].ravel(), return_inverse=True
            )
            weight_grad = np.stack(
                [
                    np.bincount(inverse, np.tile(tag_grad, len(features)))
                    for tag_grad in emission_grad.T
                ],
                axis=1,
            )
            weight_grad += _WEIGHT_DECAY * model.weights[feature_ids]
            grad_sq_sums.weights[feature_ids] += weight_grad**2
            model.weights[feature_ids] -= (
                _LEARNING_RATE
                * weight_grad
                / np.sqrt(grad_sq_sums.weights[feature_ids])
            )
            grad_sq_sums.transitions[:] += transition_grad**2
            model.transitions[:] -= (
                _LEARNING_RATE
                * allowed
                * transition_grad
                / np.sqrt(grad_sq_sums.transitions)
            )
    return LinearChainCRF(
        *(np.rint(param / _QUANTIZATION_STEP) * _QUANTIZATION_STEP for param in model)
    )
