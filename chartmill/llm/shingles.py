"""Compute sets of hashed word shingles."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chartmill.llm.arrays import Texts, Words, pair_hashes, concat_ranges, window_hashes


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their text indices, ordered by text index.

    ASCII letters are lowercased. A text with fewer than `width` words gets a single shingle of all
    its words, or none if it has no words.
    """
    words = Words.of(Texts.of(pc.ascii_lower(texts)))
    # Zero-pad after each text so that a short text still fills one shingle.
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded_hashes = np.zeros(
        len(words.starts) + len(texts) * (width - 1), dtype=np.uint64
    )
    padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded_hashes, width)[concat_ranges(text_starts, counts)]
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_first = ~pd.Index(
        pair_hashes(shingles, text_indices.view(np.uint64))
    ).duplicated()
    return shingles[is_first], text_indices[is_first]
