"""Compile test items into suffix automata on the executors and match texts against them."""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.arrays import (
    Texts,
    Words,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from chartmill.llm.suffix_automaton import WindowAutomaton
from chartmill.llm.workers import prepare_workers
from chartmill.scratch import materialize

HITS_TYPE = (
    "struct<firsts:array<int>,ends:array<int>,item_ids:array<string>,longest:int>"
)

# After lowercasing, words consist of digits, a-z and any non-ASCII bytes.
_WORD_BYTE_MASK = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Number of leading words in a window's prefix. Shorter windows use all their words.
_PREFIX_WORDS = 5
_SLOTS_PER_PREFIX = 8
# Size of one index entry: a hash, an automaton index and the prefilter slots.
_BYTES_PER_PREFIX = 4 + 4 + _SLOTS_PER_PREFIX


def normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts into words, lowercasing A-Z and ignoring ASCII punctuation."""
    return Words.of(Texts.of(pc.ascii_lower(texts)), _WORD_BYTE_MASK)


@dataclass(frozen=True)
class Matcher:
    """Broadcast automata, with a prefix index (`directory`) of the candidates for each text span.

    An automaton only scans spans that may start one of its windows, so the cost per text barely
    grows with the number of automata. The index is only a prefilter; the automata verify every hit.
    """

    parts: list[Broadcast]
    directory: Broadcast
    width: int
    is_last: bool

    def hits_in(self, words: Words) -> dict[int, dict]:
        """Return a `HITS_TYPE` value for each text with hits, keyed by text index."""
        hits_by_text = defaultdict(
            lambda: {"firsts": [], "ends": [], "item_ids": set(), "longest": 0}
        )
        for part_idx, candidate_starts in self.directory.value.openings_in(words):
            part = self.parts[part_idx].value
            for text_idx, end, size, match_length, item_ids in part.windows_from(
                words, candidate_starts, self.width
            ):
                hits = hits_by_text[text_idx]
                hits["firsts"].append(end - size)
                hits["ends"].append(end)
                hits["item_ids"] |= item_ids
                hits["longest"] = max(
                    hits["longest"], match_length if size == self.width else size
                )
        for hits in hits_by_text.values():
            hits["item_ids"] = sorted(hits["item_ids"] - {None})
        return dict(hits_by_text)

    def release(self) -> None:
        """Destroy the broadcasts. Call only after all dependent results are materialized."""
        for broadcast in (*self.parts, self.directory):
            broadcast.destroy()


def compile_matchers(
    items_df: DataFrame, width: int, part_bytes: int, matcher_bytes: int
) -> Iterator[Matcher]:
    """Yield one or more matchers that together cover all items, given as `id` and `text` columns.

    Each task builds an automaton from about `part_bytes` of text. The automata are then broadcast
    one at a time, and each matcher holds as many as fit in `matcher_bytes` by measured size.
    """
    prepare_workers(items_df.sparkSession)
    sc = items_df.sparkSession.sparkContext
    n_parts = (
        1 + (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    )

    def compile_part(part_items: pa.Table) -> pa.Table:
        words = normalized_words(part_items["text"])
        pickled_part = pickle.dumps(
            _Part.of(part_items["id"].to_pylist(), words, width)
        )
        return pa.table(
            {
                "part": [pickled_part],
                "openings": [pickle.dumps(_item_prefix_hashes(words, width))],
            }
        )

    compiled_df = materialize(
        items_df.distinct()
        .withColumn("number", F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)))
        .repartition(n_parts, "number")
        .groupBy("number")
        .applyInArrow(compile_part, "part binary, openings binary")
    )
    parts, prefix_hashes, used_bytes = [], [], 0
    for row in compiled_df.toLocalIterator():
        hashes_by_size = pickle.loads(row.openings)
        n_bytes = len(row.part) + _BYTES_PER_PREFIX * sum(
            map(len, hashes_by_size.values())
        )
        if parts and used_bytes + n_bytes > matcher_bytes:
            yield Matcher(
                parts, sc.broadcast(_PrefixIndex(prefix_hashes)), width, is_last=False
            )
            parts, prefix_hashes, used_bytes = [], [], 0
        parts.append(sc.broadcast(pickle.loads(row.part)))
        prefix_hashes.append(hashes_by_size)
        used_bytes += n_bytes
    yield Matcher(parts, sc.broadcast(_PrefixIndex(prefix_hashes)), width, is_last=True)


@dataclass(frozen=True)
class _Part:
    """The automaton for one partition of items. A word's token ID is its index in `vocabulary`."""

    automaton: WindowAutomaton
    vocabulary: pa.Array

    @classmethod
    def of(cls, item_ids: list[str | None], words: Words, width: int) -> "_Part":
        encoded = words.spellings(np.arange(len(words.starts))).dictionary_encode()
        sequences = np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        items = zip(item_ids, (token_ids.tolist() for token_ids in sequences))
        return cls(WindowAutomaton(items, width), encoded.dictionary)

    def windows_from(
        self, words: Words, openings: np.ndarray, width: int
    ) -> Iterator[tuple]:
        """Scan `width` words from each start position in `openings`, merging overlapping spans.

        Yields the tuples from `WindowAutomaton.windows_in` with the text index prepended.
        """
        text_indices = words.text_numbers(openings)
        window_ends = np.minimum(openings + width, words.offsets[text_indices + 1])
        is_span_start = np.append(True, openings[1:] >= window_ends[:-1])
        span_starts = openings[is_span_start]
        span_text_indices = text_indices[is_span_start]
        span_lengths = window_ends[np.append(is_span_start[1:], True)] - span_starts
        token_ids = pc.index_in(
            words.spellings(concat_ranges(span_starts, span_lengths)),
            value_set=self.vocabulary,
        )
        spans = np.split(
            token_ids.fill_null(-1).to_numpy(), counts_to_offsets(span_lengths)[1:-1]
        )
        span_offsets = span_starts - words.offsets[span_text_indices]
        for text_idx, offset, span in zip(
            span_text_indices.tolist(), span_offsets.tolist(), spans
        ):
            for end, *window in self.automaton.windows_in(span.tolist()):
                yield text_idx, offset + end, *window


class _PrefixIndex:
    """An inverted index from window prefix hashes to the automata that contain them."""

    def __init__(self, openings: list[dict[int, np.ndarray]]):
        self._sizes = sorted(
            {size for hashes_by_size in openings for size in hashes_by_size}
        )
        hash_arrays = [
            hashes for hashes_by_size in openings for hashes in hashes_by_size.values()
        ]
        hashes = np.concatenate([np.empty(0, np.uint32), *hash_arrays])
        counts = [sum(map(len, hashes_by_size.values())) for hashes_by_size in openings]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._parts = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
        # A single lookup in this prefilter avoids the binary search for most words.
        self._is_taken = np.zeros(1 + _SLOTS_PER_PREFIX * len(hashes), dtype=bool)
        self._is_taken[hashes % len(self._is_taken)] = True

    def openings_in(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Return pairs of an automaton index and the sorted positions where its windows may start."""
        word_hashes = words.hashes()
        candidates = [np.empty((2, 0), dtype=np.int64)]
        for size in self._sizes:
            hashes = _hash_prefixes(word_hashes, size)
            positions = np.flatnonzero(self._is_taken[hashes % len(self._is_taken)])
            lower_bounds = np.searchsorted(self._hashes, hashes[positions], "left")
            counts = (
                np.searchsorted(self._hashes, hashes[positions], "right") - lower_bounds
            )
            candidates.append(
                np.stack(
                    [
                        np.repeat(positions, counts),
                        self._parts[concat_ranges(lower_bounds, counts)],
                    ]
                )
            )
        pairs = np.concatenate(candidates, axis=1)
        positions, part_indices = pairs[:, np.lexsort(pairs)]
        run_starts = np.flatnonzero(run_start_mask(part_indices))
        return zip(
            part_indices[run_starts].tolist(), np.split(positions, run_starts[1:])
        )


def _item_prefix_hashes(words: Words, width: int) -> dict[int, np.ndarray]:
    """Return the distinct prefix hashes of the items' windows, keyed by prefix length in words."""
    word_hashes, hashes_by_size = words.hashes(), {}
    prefix_sizes = np.minimum(words.counts, min(width, _PREFIX_WORDS))
    for size in np.unique(prefix_sizes[prefix_sizes > 0]).tolist():
        item_indices = np.flatnonzero(prefix_sizes == size)
        starts = concat_ranges(
            words.offsets[item_indices],
            np.maximum(words.counts[item_indices] - width + 1, 1),
        )
        hashes_by_size[size] = np.unique(_hash_prefixes(word_hashes, size)[starts])
    return hashes_by_size


def _hash_prefixes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    return window_hashes(word_hashes, size).astype(np.uint32)
