"""Executor-side record boundary detection: run the quote state machine over each split's lines.

This module imports nothing from its package so that it can be pickled by value for executors. It
operates on each line's state transition, never on the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Parser states at a line break: outside or inside a quoted value.
OUTSIDE, INSIDE = STATES = 0, 1
# Sentinel line offset for a record that began before the current split.
BEGAN_EARLIER = -1

READINGS = ("n", "back_0", "open_0", "begun_0", "back_1", "open_1", "begun_1")


def apply_state_transitions(transitions: np.ndarray, entry_state: int) -> np.ndarray:
    """Return the state after each line. Bit ``s`` of a transition is the next state from ``s``.

    A transition preserves the state, flips it, or resets it to a constant. Each state is therefore
    the value of the last reset, XORed with the parity of the flips since then.
    """
    from_outside = transitions & 1
    from_inside = transitions >> 1
    flip_parity = np.cumsum(from_outside > from_inside) & 1
    reset_indices = np.where(
        from_outside == from_inside, np.arange(len(transitions)), -1
    )
    last_reset = np.maximum.accumulate(reset_indices)
    return (
        np.where(
            last_reset < 0,
            entry_state,
            from_outside[last_reset] ^ flip_parity[last_reset],
        )
        ^ flip_parity
    )


class SplitReader:
    """Track one split's parse state for both possible entry states, one batch at a time."""

    def __init__(self, split: int | None):
        self.split = split
        self.n_lines = 0
        self.state = list(STATES)
        self.n_records = [0 for _ in STATES]
        self.record_start = [BEGAN_EARLIER for _ in STATES]

    def advance(self, transitions: np.ndarray, is_blank: np.ndarray) -> pa.StructArray:
        """Return each line's index ``n`` in the split and its record position per entry state.

        ``back`` is the number of lines since its record began, ``open`` is whether the record
        continues on the next line, and ``begun`` is the running count of records in the split.
        """
        line_indices = self.n_lines + np.arange(len(transitions))
        self.n_lines += len(transitions)
        columns = [line_indices]
        for entry_state in STATES:
            states = apply_state_transitions(transitions, self.state[entry_state])
            is_start = np.append(self.state[entry_state], states[:-1]) == OUTSIDE
            starts = np.maximum.accumulate(
                np.where(is_start, line_indices, self.record_start[entry_state])
            )
            record_counts = self.n_records[entry_state] + np.cumsum(
                is_start & ~is_blank
            )
            self.state[entry_state], self.record_start[entry_state] = (
                states[-1],
                starts[-1],
            )
            self.n_records[entry_state] = record_counts[-1]
            offsets = np.where(starts < 0, BEGAN_EARLIER, line_indices - starts)
            columns += [offsets, states == INSIDE, record_counts]
        return pa.StructArray.from_arrays(columns, READINGS)


def follow_quotes(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Apply :meth:`SplitReader.advance` to a task's batches of (split, transition, blank flag)."""
    reader = SplitReader(None)
    for batch in batches:
        splits, transitions, is_blank = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        bounds = [0, *np.flatnonzero(splits[1:] != splits[:-1]) + 1, len(splits)]
        parse_states = []
        for start, stop in pairwise(bounds):
            if splits[start] != reader.split:
                reader = SplitReader(splits[start])
            parse_states.append(
                reader.advance(transitions[start:stop], is_blank[start:stop])
            )
        yield pa.concat_arrays(parse_states)
