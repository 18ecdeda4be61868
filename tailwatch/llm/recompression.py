"""Parse word sequences by recompression, so identical passages share their interior symbols.

Each round replaces runs of the same symbol, then adjacent "left"/"right" pairs, with new symbols
(Jeż, "Recompression: a simple and powerful technique for word equations", 2016). A symbol's ID
(`name`) is a hash of its components, and its side is derived from a hash of that ID, so all tasks
in the cluster assign the same IDs without a shared dictionary.

Near its boundaries, the parse of a passage depends on the surrounding text. Each symbol therefore
tracks its context: the range of words that determines it. The same context always produces the
same symbol.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tailwatch.llm.arrays import combine_hashes, find_runs

_SHRINK_FACTOR_PER_ROUND = 4 / 3
_WINDOWS_PER_PARSE = 20_000


class Symbols(NamedTuple):
    """Symbols in text order, each with a word span [start, end) and a context [low, high)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def neighbours_context(self) -> tuple[np.ndarray, np.ndarray]:
        """Return `low` of each symbol's predecessor and `high` of its successor."""
        return np.append(np.int32(-1), self.low[:-1]), np.append(
            self.high[1:], self.end[-1] + 1
        )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse each maximal run into one symbol. Return all symbols and the new ones' indices."""
    ids, start, end, low, high = symbols
    prev_low, next_high = symbols.neighbours_context()
    # One word of context is usually enough to show that the adjacent symbol is different.
    differs_before = words[start - 1] != words[end - 1]
    differs_after = words.take(end, mode="clip") != words[start]
    low = np.where(differs_before, np.minimum(low, start - 1), prev_low)
    high = np.where(differs_after, np.maximum(high, end + 1), next_high)

    first, run_lengths = find_runs(ids)
    last = first + run_lengths - 1
    new_indices = np.flatnonzero(run_lengths > 1)
    ids = ids[first]
    ids[new_indices] = combine_hashes(ids[new_indices], run_lengths[new_indices])
    return Symbols(ids, start[first], end[last], low[first], high[last]), new_indices


def _compress_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left/right symbol pairs. Return all symbols and the new ones' indices."""
    ids, start, end, low, high = symbols
    prev_low, next_high = symbols.neighbours_context()
    is_left = combine_hashes(~ids, step).view(np.int64) < 0
    low = np.where(is_left, low, prev_low)
    high = np.where(is_left, next_high, high)

    starts_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(starts_pair, 1))
    last = first + starts_pair[first]
    new_indices = np.flatnonzero(starts_pair[first])
    merged_ids = ids[first]
    merged_ids[new_indices] = combine_hashes(
        merged_ids[new_indices], ids[last[new_indices]]
    )
    return (
        Symbols(merged_ids, start[first], end[last], low[first], high[last]),
        new_indices,
    )


def iter_symbol_levels(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the word symbols, then each step's new symbols whose context fits in `width` words."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for step in range(2 * math.ceil(math.log(width / 2, _SHRINK_FACTOR_PER_ROUND))):
        symbols, new_indices = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, words)
        )
        new_indices = new_indices[
            symbols.high[new_indices] - symbols.low[new_indices] <= width
        ]
        yield Symbols(*(column[new_indices] for column in symbols))


def compute_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID and start position of the anchor for each window of `width` words.

    The anchor is the longest symbol whose context lies within the window. It depends only on the
    window's words, so identical windows have the same anchor at the same offset. Adjacent windows
    usually share an anchor. The input must contain at least one full window.

    This also allows long texts to be parsed in overlapping chunks, which bounds memory usage.
    """
    offsets = range(0, len(words) - width + 1, _WINDOWS_PER_PARSE)
    chunks = (
        words[offset : offset + _WINDOWS_PER_PARSE + width - 1] for offset in offsets
    )
    ids, starts = zip(*(_choose_anchors(chunk, width) for chunk in chunks))
    return np.concatenate(ids), np.concatenate(
        [s + offset for s, offset in zip(starts, offsets)]
    )


def _choose_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, start, end, low, high = map(
        np.concatenate, zip(*iter_symbol_levels(words, width))
    )
    n_windows = len(words) - width + 1
    first = (high - width).clip(min=0)
    last = low.clip(max=n_windows - 1)
    # Rank by symbol length, then ID, then creation order. The low 32 bits hold the symbol index.
    priority = (end - start).clip(max=255).astype(np.uint64) << np.uint64(56)
    priority |= (ids >> np.uint64(40) << np.uint64(32)) | np.arange(
        len(ids), dtype=np.uint64
    )

    # Range-max update: cover each symbol's windows [first, last] with two power-of-two intervals.
    range_lengths = last - first + 1
    max_priority = np.zeros(n_windows, np.uint64)
    for power in reversed(range(width.bit_length())):
        interval = 1 << power
        candidates = np.flatnonzero(range_lengths >> power == 1)
        max_priority[interval:] = np.maximum(
            max_priority[interval:], max_priority[:-interval]
        )
        np.maximum.at(max_priority, first[candidates], priority[candidates])
        np.maximum.at(
            max_priority, last[candidates] - interval + 1, priority[candidates]
        )
    anchor_indices = max_priority.astype(np.uint32)
    return ids[anchor_indices], start[anchor_indices]
