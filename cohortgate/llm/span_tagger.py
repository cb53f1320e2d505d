"""Span tagging with a conditional random field (CRF) over word shape features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortgate.llm.arrays import CodePointArray, lots, lengths_to_offsets, run_offsets
from cohortgate.llm.crf import LinearChainCRF, fit_crf

Span = tuple[str, int, int]

# Minimum number of occurrences in the labelled texts for a word to get its own feature.
MIN_WORD_COUNT = 5
EPOCHS = 8
# Texts longer than this are decoded in windows of this size.
WINDOW_CHARS = 2**20

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SIGN = 8
_SIGNS = ".,:;-/()[]@+='\"_"
# Shape IDs encode a word by the classes of its first and remaining characters, a number by its
# length, and a symbol by its position in _SIGNS.
_NUMBER_SHAPES = 24
_SIGN_SHAPES = 45
_NO_TOKEN = 62
_N_SHAPES = 2 * (_NO_TOKEN + 1)
_SHAPE_PLACES = (-2, 0, 2)
_PAIR_PLACES = (-2, -1, 0, 1)
_WORD_PLACES = (-3, -2, -1, 0, 1, 2)
_MARGIN = 3


def _classify_characters(alphabet: np.ndarray) -> np.ndarray:
    predicates = [np.char.isspace, np.char.isdigit, np.char.isupper, np.char.isalpha]
    char_classes = np.select(
        [predicate(alphabet) for predicate in predicates],
        [_SPACE, _DIGIT, _UPPER, _LOWER],
        _SIGN,
    )
    return char_classes.astype(np.uint8)


class TokenizedTexts:
    """Texts tokenized into alphanumeric runs and single symbols, with one sequence per line."""

    def __init__(self, texts: pa.Array):
        characters = CodePointArray(texts)
        codes = characters.codes
        char_classes = characters.classify(_classify_characters)
        in_word = (char_classes != _SPACE) & (char_classes != _SIGN)
        continues_word = np.append(False, in_word[1:] & in_word[:-1])
        self.starts = np.flatnonzero((char_classes != _SPACE) & ~continues_word)
        self.ends = (
            np.flatnonzero((char_classes[:-1] != _SPACE) & ~continues_word[1:]) + 1
        )
        self.text_offsets = characters.offsets
        line_ends = np.searchsorted(self.starts, np.flatnonzero(codes == ord("\n")))
        self.lines = np.unique(np.append(0, line_ends))

        lengths = self.ends - self.starts
        first_class = char_classes[self.starts]
        rest_classes = np.bitwise_or.reduceat(
            char_classes * continues_word, self.starts
        )
        shapes = (first_class >> 1) * 8 + rest_classes.astype(np.int32)
        numbers = np.flatnonzero(first_class | rest_classes == _DIGIT)
        symbols = np.flatnonzero(first_class == _SIGN)
        shapes[numbers] = np.minimum(
            _NUMBER_SHAPES + lengths[numbers], _SIGN_SHAPES - 1
        )
        symbol_chars = codes[self.starts[symbols]].view("<U1")
        shapes[symbols] = _SIGN_SHAPES + 1 + np.char.find(_SIGNS, symbol_chars)
        self.shapes = 2 * shapes + (char_classes[self.starts - 1] != _SPACE)
        characters.codes = np.where(
            char_classes == _DIGIT,
            ord("0"),
            codes | (char_classes == _UPPER) * np.uint32(0x20),
        )
        self.words = characters.span_hasher()(self.starts, self.ends)

    def features(self, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each token's feature IDs and the size of the feature space.

        Features are the shapes, shape bigrams and vocabulary words in the token's context window.
        """
        lengths = np.diff(self.lines)
        positions = np.arange(len(self.starts)) + _MARGIN * np.repeat(
            np.arange(len(lengths)), lengths
        )

        def get_context(values: np.ndarray, pad_value: int) -> dict[int, np.ndarray]:
            padded = np.full(
                len(values) + _MARGIN * (len(lengths) + 1), pad_value, np.int32
            )
            padded[positions + _MARGIN] = values
            return {
                offset: padded[_MARGIN + offset :][positions]
                for offset in range(-_MARGIN, _MARGIN)
            }

        word_ids = pc.index_in(self.words, pa.array(vocabulary)).fill_null(
            len(vocabulary)
        )
        shapes = get_context(self.shapes, _N_SHAPES - 1)
        words = get_context(word_ids.to_numpy(), len(vocabulary))
        templates = [(shapes[offset], _N_SHAPES) for offset in _SHAPE_PLACES]
        templates += [
            (shapes[offset] * _N_SHAPES + shapes[offset + 1], _N_SHAPES**2)
            for offset in _PAIR_PLACES
        ]
        templates += [(words[offset], len(vocabulary) + 1) for offset in _WORD_PLACES]
        values, sizes = zip(*templates)
        return np.stack(values) + lengths_to_offsets(sizes)[:-1, None], sum(sizes)


class SpanTagger(NamedTuple):
    """CRF span tagger using BIO encoding.

    Tag 0 is outside any span. Tags ``2 i + 1`` and ``2 i + 2`` begin and continue a span labelled
    ``kinds[i]``.
    """

    kinds: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls, texts: pa.Array, spans: Sequence[Sequence[Span]], epochs: int = EPOCHS
    ) -> SpanTagger:
        """Train on texts and their ``(label, start, end)`` spans, with offsets in code points."""
        tokens = TokenizedTexts(texts)
        labels = sorted({label for text_spans in spans for label, _, _ in text_spans})
        tags = np.zeros(len(tokens.starts), np.int64)
        for text_offset, text_spans in zip(tokens.text_offsets, spans):
            for label, start, end in text_spans:
                first, stop = np.searchsorted(
                    tokens.starts, [text_offset + start, text_offset + end]
                )
                tags[first:stop] = (
                    2 * labels.index(label) + 1 + (np.arange(stop - first) > 0)
                )
        words, counts = np.unique(tokens.words, return_counts=True)
        vocabulary = words[counts >= MIN_WORD_COUNT]
        tag_ids = np.arange(2 * len(labels) + 1)
        transition_mask = (
            (tag_ids % 2 == 1)
            | (tag_ids == 0)
            | ((tag_ids[:, None] + 1) // 2 == tag_ids // 2)
        )
        features, n_features = tokens.features(vocabulary)
        return cls(
            labels,
            vocabulary,
            *fit_crf(features, tags, tokens.lines, n_features, transition_mask, epochs),
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, in order."""
        spans = []
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        for chunk in lots(lengths_to_offsets(lengths), WINDOW_CHARS):
            if lengths[chunk.start] > WINDOW_CHARS:
                spans.append(list(self._find_in_windows(texts[chunk.start].as_py())))
            else:
                tokens = TokenizedTexts(texts[chunk])
                tags = self._model.decode(
                    tokens.features(self.vocabulary)[0], tokens.lines
                )
                spans += self._spans(tokens, tags)
        return spans

    @property
    def _model(self) -> LinearChainCRF:
        return LinearChainCRF(self.weights, self.transitions)

    def _spans(self, tokens: TokenizedTexts, tags: np.ndarray) -> list[list[Span]]:
        tagged = np.flatnonzero(tags)
        runs = run_offsets(np.cumsum(tags[tagged] % 2), tagged - np.arange(len(tagged)))
        spans: list[list[Span]] = [[] for _ in tokens.text_offsets[1:]]
        for first, last in zip(tagged[runs[:-1]], tagged[runs[1:] - 1]):
            text_index = (
                np.searchsorted(tokens.text_offsets, tokens.starts[first], "right") - 1
            )
            text_offset = tokens.text_offsets[text_index]
            label = self.kinds[(tags[first] - 1) // 2]
            spans[text_index].append(
                (
                    label,
                    int(tokens.starts[first] - text_offset),
                    int(tokens.ends[last] - text_offset),
                )
            )
        return spans

    def _find_in_windows(self, text: str) -> Iterator[Span]:
        """Decode a long text window by window, yielding the same spans as decoding it whole.

        A window's tags are final up to a token that is outside any span regardless of what follows.
        The CRF starts in that same state, so the next window resumes there, overlapping by a few
        tokens for feature context. A hard split occurs only if a window has no such token, for
        example within one very long word.
        """
        start = n_overlap = 0
        while start < len(text):
            tokens = TokenizedTexts(pa.array([text[start : start + WINDOW_CHARS]]))
            lines = np.union1d(tokens.lines, n_overlap)
            scores = self._model.trellis(tokens.features(self.vocabulary)[0], lines)
            tags = self._model.backtrack(scores, lines)
            tags[:n_overlap], n_final = 0, 0
            # Features of the last tokens depend on text beyond the end of the window.
            n_stable = len(tags) - _MARGIN
            if start + WINDOW_CHARS < len(text) and n_stable > n_overlap:
                line_start = lines[np.searchsorted(lines, n_stable) - 1]
                n_final = (
                    line_start
                    + self._model.last_certain(scores[line_start : n_stable - 1])
                    + 1
                )
            can_resume = n_final > _MARGIN
            [spans] = self._spans(tokens, tags[:n_final] if can_resume else tags)
            yield from (
                (label, start + span_start, start + span_end)
                for label, span_start, span_end in spans
            )
            start += (
                int(tokens.starts[n_final - _MARGIN]) if can_resume else WINDOW_CHARS
            )
            n_overlap = _MARGIN * can_resume
