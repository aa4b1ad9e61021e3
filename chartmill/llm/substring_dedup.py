"""Substring deduplication: remove long repeated passages from a corpus using recompression."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm import recompression
from chartmill.llm.arrays import Texts, Words, list_array, run_start_mask, window_hashes
from chartmill.llm.columns import (
    DOCUMENT_KEY_TYPE,
    SPANS_TYPE,
    document_key,
    sanitize_text,
    unique_column_name,
)
from chartmill.llm.exchange import FieldArrays, unpack
from chartmill.llm.shards import SHARD_BYTES, Shards, bucket_of, get_log_frequencies
from chartmill.llm.workers import materialize_and_clean_shuffles, with_computed

WINDOW_WORDS = 20

_KEY_FIELDS = ("unnumbered", "id", "variant")
# A window's fingerprint, its document key and the index of its first word within the shard.
_WINDOWS_LAYOUT = {
    "name": np.uint64,
    "check": np.uint32,
    "unnumbered": np.bool_,
    "id": np.int64,
    "variant": np.int64,
    "word": np.uint32,
}
_REPEATS_LAYOUT = {"word": np.uint32}


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Deduplicate passages, adding `n_words`, `n_removed`, `removed_spans` and `kept_text`.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is in a window of `window_words` words that also occurs earlier in the input: in a document with
    a smaller integer id, or earlier in the same document. The first copy of every passage is kept.

    A null text has no words and an empty `kept_text`. Ties and null ids are ordered as in
    `document_key`: rows with the same id and text count as one document and get the same result.

    1. Anchor each window at its largest interior symbol (see `recompression`), which all its copies
       share. Adjacent windows usually have the same anchor, so few anchors need to be counted.
    2. A window whose anchor occurs once is unique. Verify the rest by hashing their 64-bit word
       hashes pairwise, level by level, into a fingerprint and finding its first occurrence.
       Two different words collide with a probability of one in 2**64.
    3. Join the later occurrences back to the documents and remove them.

    Texts are never truncated, and an empty input returns no rows. Existing columns are preserved
    unless they share a name with an output column, in which case they are replaced.
    """
    shards = Shards(documents, id_column, text_column, shard_bytes)
    repeated_ranges = materialize_and_clean_shuffles(
        _find_repeated_ranges(shards, window_words)
    )

    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> tuple:
        words = Words.of(Texts.of(texts))
        n_ranges = pc.list_value_length(ranges).fill_null(0).to_numpy()
        offsets = np.repeat(words.offsets[:-1], n_ranges)
        starts, ends = (
            bounds.to_numpy() + offsets for bounds in ranges.flatten().flatten()
        )
        return words.counts, *words.without(words.covered(starts, ends))

    key_column = unique_column_name(documents, "document")
    ranges_column = unique_column_name(documents, "repeats")
    keyed_documents = documents.withColumn(
        key_column, document_key(id_column, text_column)
    )
    return with_computed(
        keyed_documents.join(
            repeated_ranges.toDF(key_column, ranges_column), key_column, "left"
        ),
        sanitize_text(text_column),
        remove_ranges,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
        F.col(ranges_column),
    ).drop(key_column, ranges_column)


def _find_repeated_ranges(shards: Shards, width: int) -> DataFrame:
    """Return the key and the word ranges to remove for each document with repeated passages."""
    n_buckets = shards.count

    def get_anchor_hashes(shard: pa.Table) -> np.ndarray:
        _, words = _get_keys_and_words(shard)
        anchor_ids, symbol_hashes = _find_window_anchors(words, words.hashes(), width)
        return symbol_hashes[np.unique(anchor_ids[run_start_mask(anchor_ids)])]

    def find_candidates(
        shard: pa.Table, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, FieldArrays]:
        keys, words = _get_keys_and_words(shard)
        word_hashes = words.hashes()
        anchor_ids, symbol_hashes = _find_window_anchors(words, word_hashes, width)
        is_run_start = run_start_mask(anchor_ids)
        is_repeated = (
            get_log_frequencies(
                symbol_hashes[anchor_ids[is_run_start]], anchor_counts, n_buckets
            )
            > 0
        )
        windows = words.window_starts(width)[is_repeated[np.cumsum(is_run_start) - 1]]
        hashes, checksums = _fingerprint_windows(word_hashes, windows, width)
        # Send only the first occurrence of a window in each shard, however frequent the window is.
        distinct = np.sort(_first_occurrence_indices(hashes, checksums))
        text_indices = words.text_numbers(windows[distinct])
        key_fields = {
            name: keys.field(name).to_numpy(False)[text_indices] for name in _KEY_FIELDS
        }
        fields = {
            "name": hashes[distinct],
            "check": checksums[distinct],
            **key_fields,
            "word": windows[distinct],
        }
        return bucket_of(checksums[distinct], n_buckets), fields

    def find_duplicates(windows: FieldArrays) -> tuple[np.ndarray, FieldArrays]:
        order = np.lexsort([windows[name] for name in reversed(_KEY_FIELDS)])
        first_indices = _first_occurrence_indices(
            windows["name"][order], windows["check"][order]
        )
        duplicate_indices = np.sort(np.delete(order, first_indices))
        return duplicate_indices, {"word": windows["word"][duplicate_indices]}

    def build_ranges(shard: pa.Table, cross_shard_repeats: pa.Table) -> tuple:
        keys, words = _get_keys_and_words(shard)
        windows = words.window_starts(width)
        local_repeats = np.delete(
            windows,
            _first_occurrence_indices(
                *_fingerprint_windows(words.hashes(), windows, width)
            ),
        )
        repeats = np.concatenate(
            [local_repeats, unpack(cross_shard_repeats, _REPEATS_LAYOUT)["word"]]
        )
        starts, ends = words.runs(words.covered(repeats, repeats + width))
        text_indices = words.text_numbers(starts)
        offsets = words.offsets[text_indices]
        group_starts = np.flatnonzero(run_start_mask(text_indices))
        spans = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets], ["start", "end"]
        )
        return keys.take(text_indices[group_starts]), list_array(
            spans, np.append(group_starts, len(starts))
        )

    anchor_counts = shards.count_hashes(get_anchor_hashes)
    cross_shard_repeats = shards.ask(
        find_candidates,
        _WINDOWS_LAYOUT,
        find_duplicates,
        _REPEATS_LAYOUT,
        anchor_counts,
    )
    return shards.apply(
        build_ranges,
        f"document {DOCUMENT_KEY_TYPE}, ranges {SPANS_TYPE}",
        cross_shard_repeats,
    )


def _get_keys_and_words(shard: pa.Table) -> tuple[pa.StructArray, Words]:
    return shard["document"].combine_chunks(), Words.of(Texts.of(shard["text"]))


def _find_window_anchors(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    anchor_ids, symbol_hashes = recompression.find_anchors(
        hashes, words.ends - words.starts, width
    )
    return anchor_ids[words.window_starts(width)], symbol_hashes


def _fingerprint_windows(
    hashes: np.ndarray, windows: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return two independent 64-bit hashes for each window."""
    return [window_hashes(hashes, width, seed)[windows] for seed in (3, 4)]


def _first_occurrence_indices(hashes: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct (hash, checksum) pair."""
    codes = pd.factorize(hashes)[0]
    # Codes are assigned in order of appearance, so each first occurrence raises the running maximum.
    first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
    collisions = np.flatnonzero(checksums != checksums[first_indices][codes])
    if not len(collisions):
        return first_indices
    return np.concatenate(
        [
            first_indices,
            collisions[
                _first_occurrence_indices(hashes[collisions], checksums[collisions])
            ],
        ]
    )
