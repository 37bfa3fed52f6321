"""Recompression (Jeż, 2015) of word sequences, used to select an anchor for each window.

Each level first replaces every run of equal symbols with a new symbol, then partitions the symbols
into left and right sets and replaces every left-right pair. A symbol's name is a hash of its
content, and one bit of that hash determines its side. All tasks therefore assign the same names
without sharing a dictionary, and identical passages get identical symbols except near their ends.

Every symbol records its context: the span of words that determined its creation. Any text
containing those words has the same symbol at the same relative position. A window's anchor is the
longest symbol whose context is inside the window. It depends only on the window's words, so
identical windows always have the same anchor, and adjacent windows usually do.
"""

from typing import NamedTuple

import numpy as np

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LENGTH_BITS = 5


class Symbols(NamedTuple):
    """A symbol sequence as parallel arrays of hashes, lengths in words and half-open context spans."""

    name: np.ndarray
    length: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    value = left * np.uint64(_GOLDEN_GAMMA) + np.asarray(right, np.uint64)
    for multiplier in _MULTIPLIERS:
        value = (value ^ (value >> 31)) * np.uint64(multiplier)
    return value ^ (value >> 31)


def _merge_symbols(
    symbols: Symbols,
    is_group_start: np.ndarray,
    looks_back: np.ndarray,
    looks_on: np.ndarray,
) -> tuple[Symbols, Symbols]:
    """Merge each group into one symbol and return the merged sequence and the new symbols.

    A group's context includes the adjacent symbol's context if its first symbol needed a lookbehind
    (``looks_back``) or its last symbol needed a lookahead (``looks_on``).
    """
    first = np.flatnonzero(is_group_start)
    last = np.append(first[1:], len(is_group_start)) - 1
    # Pad with sentinels so that a context extending past either end never fits in a window.
    context_starts = np.insert(symbols.context_start, 0, -1)
    context_ends = np.append(symbols.context_end, np.int32(np.iinfo(np.int32).max))
    merged = Symbols(
        symbols.name[first],
        np.add.reduceat(symbols.length, first),
        context_starts[first + 1 - looks_back[first]],
        context_ends[last + looks_on[last]],
    )
    new_idx = np.flatnonzero(last > first)
    group_sizes = last[new_idx] - first[new_idx] + 1
    merged.name[new_idx] = _combine_hashes(
        _combine_hashes(merged.name[new_idx], group_sizes), symbols.name[last[new_idx]]
    )
    return merged, Symbols(*(field[new_idx] for field in merged))


def _compress_runs(symbols: Symbols) -> tuple[Symbols, Symbols]:
    is_group_start = np.append(True, symbols.name[1:] != symbols.name[:-1])
    all_true = np.ones_like(is_group_start)
    return _merge_symbols(
        symbols, is_group_start, looks_back=all_true, looks_on=all_true
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, Symbols]:
    is_right = (symbols.name >> level & 1).astype(bool)
    is_group_start = np.append(True, is_right[:-1] | ~is_right[1:])
    return _merge_symbols(
        symbols, is_group_start, looks_back=is_right, looks_on=~is_right
    )


def levels_for_window(window_size: int) -> int:
    """Return the number of levels that gives contexts of about half a window.

    Each level increases the symbol length by about a third.
    """
    return max(1, int(np.log(1 + window_size / 20) / np.log(4 / 3)))


def recompress(word_hashes: np.ndarray, n_levels: int) -> Symbols:
    """Return all symbols built from a non-empty sequence of word hashes, including the words."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    all_symbols = [symbols]
    for level in range(n_levels):
        symbols, runs = _compress_runs(symbols)
        symbols, pairs = _compress_pairs(symbols, level)
        all_symbols += [runs, pairs]
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def _rank_symbols(symbols: Symbols, word_hashes: np.ndarray) -> np.ndarray:
    """Rank longer symbols higher, breaking ties by a hash of the name and the context words.

    Including the context makes a symbol of a few common words as rare as a full sentence.
    """
    prefix_sums = np.insert(np.cumsum(word_hashes), 0, 0)
    tiebreaker = _combine_hashes(
        symbols.name,
        prefix_sums[symbols.context_end] - prefix_sums[symbols.context_start],
    )
    length = np.minimum(symbols.length, 2**_LENGTH_BITS - 1).astype(np.uint64)
    return length << (64 - _LENGTH_BITS) | tiebreaker >> _LENGTH_BITS


def _max_over_covering_ranges(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each index below ``size``, the maximum value whose inclusive range covers it.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block propagates its value to its two halves.
    """
    levels = np.frexp(last - first + 1)[1] - 1
    max_values = np.zeros(size, np.uint64)
    for level in range(levels.max(), -1, -1):
        width = 1 << level
        max_values[width:] = np.maximum(max_values[width:], max_values[:-width])
        range_idx = np.flatnonzero(levels == level)
        np.maximum.at(max_values, first[range_idx], values[range_idx])
        np.maximum.at(max_values, last[range_idx] - width + 1, values[range_idx])
    return max_values


def find_window_anchors(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of each sliding window. Requires at least ``window_size`` word hashes."""
    symbols = recompress(word_hashes, levels_for_window(window_size))
    n_windows = len(word_hashes) - window_size + 1
    first_window = np.maximum(symbols.context_end - window_size, 0)
    last_window = np.minimum(symbols.context_start, n_windows - 1)
    candidates = np.flatnonzero(first_window <= last_window)
    ranks = _rank_symbols(
        Symbols(*(field[candidates] for field in symbols)), word_hashes
    )
    return _max_over_covering_ranges(
        ranks, first_window[candidates], last_window[candidates], n_windows
    ).view(np.int64)
