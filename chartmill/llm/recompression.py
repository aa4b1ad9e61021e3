"""Recompression: parse word sequences so that identical passages map to identical symbols.

Each round first replaces every run of a repeated symbol with a new symbol. It then pseudo-randomly
labels each symbol as left or right and replaces every adjacent left-right pair with a new symbol
(Jeż, "Recompression: a simple and powerful technique for word equations", 2016). Symbol names and
labels are derived from content hashes, so all tasks agree on them without sharing a dictionary.

Whether a symbol forms at a position depends on a few surrounding words, its *context*. A symbol
whose context lies inside a passage is *interior* to it and appears in every copy of that passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chartmill.llm.arrays import counts_to_offsets, pair_hashes, run_start_mask

_RUN_SEED, _PAIR_SEED = 1, 2
# Sentinel bound for a context that extends past either end of the sequence.
_OUT_OF_BOUNDS = 2**29


class Symbols(NamedTuple):
    """Symbol hashes (`names`) with their word ranges (`starts:ends`) and contexts (`lows:highs`)."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def find_anchors(
    words: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the largest interior symbol of the `width`-word window starting at each word.

    Also returns the symbol hashes, indexed by id. `words` holds word hashes and `sizes` holds word
    lengths in bytes. Identical windows get an anchor with the same hash at the same offset,
    regardless of the surrounding text.
    """
    byte_offsets = counts_to_offsets(sizes)
    # Sparse table: best[k, i] packs the size and id of the best symbol shared by the 2**k windows
    # from i. Indices are offset by `width` to allow for windows that start before the first word.
    best = np.zeros((width.bit_length(), len(words) + width), dtype=np.int64)
    symbol_hashes, n_symbols = [], 0
    # Contexts grow by 50% or more per round, so symbols from later rounds rarely fit in a window.
    for symbols in generate_symbols(words, n_rounds=round(np.log(width) / np.log(1.8))):
        interior = symbols.take(np.flatnonzero(symbols.highs - symbols.lows <= width))
        symbol_ids = n_symbols + np.arange(len(interior.names))
        scores = (
            byte_offsets[interior.ends] - byte_offsets[interior.starts]
        ) << 32 | symbol_ids
        first_window = interior.highs
        last_window = interior.lows + width
        level = np.frexp(last_window - first_window + 1)[1].astype(np.int64) - 1
        for start in (first_window, last_window + 1 - (1 << level)):
            np.maximum.at(best.ravel(), level * best.shape[1] + start, scores)
        symbol_hashes.append(interior.names)
        n_symbols += len(symbol_ids)
    for level in range(len(best) - 1, 0, -1):
        half = 1 << (level - 1)
        parent_row = best[level]
        child_row = best[level - 1]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return best[0, width:] & (2**32 - 1), np.concatenate(symbol_hashes)


def generate_symbols(words: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the single-word symbols, then the run and pair symbols created in each round."""
    starts = np.arange(len(words), dtype=np.int32)
    sequence = Symbols(words, starts, starts + 1, starts, starts + 1)
    yield sequence
    for round_number in range(n_rounds if len(words) else 0):
        sequence, runs = _compress_runs(sequence, words)
        yield runs
        sequence, pairs = _compress_pairs(sequence, round_number)
        yield pairs


def _compress_runs(sequence: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each run of two or more equal symbols; return the new sequence and the new symbols."""
    hashes, starts, ends, lows, highs = sequence
    # A run ends where the neighbouring symbol differs. The neighbour's nearest word is usually
    # enough to show that; otherwise the context has to include the neighbour's entire context.
    first_words = words[starts]
    last_words = words[ends - 1]
    same_end_as_previous = np.append(True, last_words[1:] == last_words[:-1])
    same_start_as_next = np.append(first_words[1:] == first_words[:-1], True)
    lows, highs = _extend_contexts(
        lows, highs, same_end_as_previous, same_start_as_next
    )
    np.minimum(lows, starts - 1, out=lows)
    np.maximum(highs, ends + 1, out=highs)

    run_starts = np.flatnonzero(run_start_mask(hashes))
    lengths = np.diff(run_starts, append=len(hashes))
    merged = Symbols(hashes, starts, ends, lows, highs).take(run_starts)
    runs = np.flatnonzero(lengths > 1)
    last_indices = run_starts[runs] + lengths[runs] - 1
    merged.names[runs] = pair_hashes(
        merged.names[runs], lengths[runs].astype(np.uint64), _RUN_SEED
    )
    merged.ends[runs] = ends[last_indices]
    bounds = np.column_stack([run_starts[runs], last_indices + 1]).ravel()
    merged.lows[runs] = np.minimum.reduceat(np.append(lows, 0), bounds)[::2]
    merged.highs[runs] = np.maximum.reduceat(np.append(highs, 0), bounds)[::2]
    return merged, merged.take(runs)


def _compress_pairs(sequence: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right pair; return the new sequence and the new symbols."""
    hashes, starts, ends, lows, highs = sequence
    is_right = (hashes & np.uint64(1 << round_number)) > 0
    # Merged or not, a left symbol depends on the next symbol and a right one on the previous.
    lows, highs = _extend_contexts(lows, highs, is_right, ~is_right)
    is_pair_start = ~is_right[:-1] & is_right[1:]
    group_starts = np.flatnonzero(np.append(True, ~is_pair_start))
    merged = Symbols(hashes, starts, ends, lows, highs).take(group_starts)
    right_indices = np.flatnonzero(is_pair_start) + 1
    pairs = right_indices - 1 - np.arange(len(right_indices))
    merged.names[pairs] = pair_hashes(
        merged.names[pairs], hashes[right_indices], _PAIR_SEED
    )
    merged.ends[pairs] = ends[right_indices]
    return merged, merged.take(pairs)


def _extend_contexts(
    lows: np.ndarray, highs: np.ndarray, use_previous: np.ndarray, use_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each context to cover the previous or next symbol's context where the mask is set."""

    def extend_bounds(
        bounds: np.ndarray, extremum: np.ufunc, pad_value: int
    ) -> np.ndarray:
        padded = np.pad(bounds, 1, constant_values=pad_value)
        # Multiply instead of branching: the masks are random, so branches would be mispredicted.
        before = (padded[:-2] - bounds) * use_previous
        after = (padded[2:] - bounds) * use_next
        return bounds + extremum(extremum(before, after), 0)

    return extend_bounds(lows, np.minimum, -_OUT_OF_BOUNDS), extend_bounds(
        highs, np.maximum, _OUT_OF_BOUNDS
    )
