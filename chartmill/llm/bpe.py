"""Byte-level BPE encoding and decoding using a ranks file.

Each piece (pre-token) starts as one token per byte. The adjacent pair whose concatenation has the
lowest rank is merged, leftmost first on ties, until no pair has a rank. A segment tree over byte
positions stores `rank << 32 | position` for the pair starting at each position, so the root is
the next merge. A merge updates three leaves: those of the pair's left and right tokens and that
of the preceding token. Encoding a piece of n bytes therefore takes O(n log n) at any length.
"""

import base64
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm import pretokens
from chartmill.llm.arrays import Texts, list_array, counts_to_offsets, concat_ranges
from chartmill.llm.columns import column, columns_except, sanitize_text
from chartmill.llm.workers import prepare_workers, with_computed

NO_RANK = 2**31 - 1
NO_PAIR = NO_RANK << 32
POSITION_MASK = 2**32 - 1
# Pieces up to this size are merged in vectorized batches; longer ones are too rare to benefit.
MAX_BATCHED_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary built from a ranks file. A token's rank is also its id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank mapping, which must cover all 256 bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.large_binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), NO_RANK]),
        )

    @classmethod
    def read(cls, ranks_file: str) -> "Vocabulary":
        """Load a driver-local ranks file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
        )
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each token pair's merge rank, or `NO_RANK` if it has none or an id is negative."""
        return self.pair_ranks[self.pairs.get_indexer(left << 32 | right)]

    def rank_of(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair; the scalar version of `ranks_of`."""
        key = left << 32 | right
        return (
            int(self.pair_ranks[self.pairs.get_loc(key)])
            if key in self.pairs
            else NO_RANK
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, the BPE encoding of the full text, matching the output of `tiktoken`.

    Each match of `pretokens.PRETOKEN_PATTERN` is encoded independently, with no special tokens.
    Null or empty text yields an empty array. Duplicate rows are preserved. No shuffle is required.

    Text is never truncated, and empty input produces an empty result. Other columns are preserved,
    but an existing `token_ids` column is replaced.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, _get_character_classes())
    )

    def encode_batch(texts: pa.Array) -> tuple:
        return (_encode_texts(texts, *broadcast.value),)

    return with_computed(
        documents, sanitize_text(text_column), encode_batch, "token_ids array<int>"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the concatenated token bytes. A fully encoded text decodes to its UTF-8 bytes.

    The result is null if the array is null or contains a null or out-of-vocabulary id. Arrays are
    never truncated, duplicate rows are preserved, and empty input produces an empty result.
    Other columns are preserved, but an existing `decoded` column is replaced.
    """
    prepare_workers(df.sparkSession)
    broadcast = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_to_bytes(id_lists, broadcast.value)

    decoded = decode_batch(column(ids_column))
    return df.select(*columns_except(df, ["decoded"]), decoded.alias("decoded"))


def encode_and_verify(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` as `encode` does, plus a `decodes_exactly` round-trip check.

    Both steps run in one Python worker; chaining `encode` and `decode` would need two per core.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, _get_character_classes())
    )

    def round_trip(texts: pa.Array) -> tuple:
        vocabulary, char_classes = broadcast.value
        ids = _encode_texts(texts, vocabulary, char_classes)
        return ids, pc.equal(
            _decode_to_bytes(ids, vocabulary.tokens), texts.cast(pa.binary())
        )

    schema = "token_ids array<int>, decodes_exactly boolean"
    return with_computed(documents, sanitize_text(text_column), round_trip, schema)


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, char_classes: np.ndarray
) -> pa.ListArray:
    pieces, text_offsets = pretokens.split(texts, char_classes)
    encoded = encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    return list_array(encoded.values, encoded.offsets.to_numpy()[text_offsets])


def _decode_to_bytes(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    tokens = tokens.cast(pa.binary())
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    token_lists = list_array(tokens.take(pc.if_else(in_range, ids, None)), offsets)
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece into token ids. Pieces must be non-empty byte strings."""
    sizes = pc.binary_length(pieces).to_numpy()
    # A piece found in the vocabulary maps directly to that token, even if merges cannot produce it.
    direct_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    widths = np.where(direct_ids < 0, 2 ** np.ceil(np.log2(sizes)).astype(np.int64), 0)
    order = np.argsort(widths, kind="stable")
    results = [
        list_array(
            direct_ids[direct_ids >= 0],
            np.arange(np.count_nonzero(direct_ids >= 0) + 1),
        )
    ]
    for width in np.unique(widths[widths > 0]).tolist():
        bucket = pieces.filter(widths == width)
        if width <= MAX_BATCHED_BYTES:
            results.append(_merge_batch(Texts.of(bucket), width, vocabulary))
        else:
            merged = [_merge_single(piece, vocabulary) for piece in bucket.to_pylist()]
            results.append(pa.array(merged, pa.list_(pa.int32())))
    return pa.concat_arrays(results).take(np.argsort(order))


def _merge_batch(pieces: Texts, width: int, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply one BPE merge per piece per step, using a `width`-leaf segment tree for each piece."""
    sizes = np.diff(pieces.offsets)
    n_pieces, stride = len(sizes), width + 1
    # Piece i starts at slot i * stride + 1. Deleted and padding slots hold -1 and never pair.
    piece_starts = np.arange(n_pieces) * stride + 1
    slots = concat_ranges(piece_starts, sizes)
    ids = np.full(n_pieces * stride + 1, -1)
    ids[slots] = vocabulary.byte_ids[pieces.data]
    prev_slot = np.arange(len(ids)) - 1
    next_slot = np.arange(len(ids)) + 1

    ranks = np.full(len(ids), NO_RANK)
    ranks[slots] = vocabulary.ranks_of(ids[slots], ids[slots + 1])
    trees = np.full((n_pieces, 2 * width), NO_PAIR)
    trees[:, width:] = ranks[1:].reshape(n_pieces, stride)[:, :width] << 32 | np.arange(
        width
    )
    level = width
    while level := level // 2:
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    nodes = trees.ravel()

    def update_leaves(
        piece_indices: np.ndarray, slots: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        base = piece_indices * (2 * width)
        positions = slots - piece_starts[piece_indices]
        node = positions + width
        min_key = ranks << 32 | positions
        nodes[base + node] = min_key
        for _ in range(width.bit_length() - 1):
            min_key = np.minimum(min_key, nodes[base + (node ^ 1)])
            node >>= 1
            nodes[base + node] = min_key

    active = np.arange(n_pieces)
    while len(active := active[trees[active, 1] < NO_PAIR]):
        roots = trees[active, 1]
        left = piece_starts[active] + (roots & POSITION_MASK)
        right, previous = next_slot[left], prev_slot[left]
        following = next_slot[right]
        ids[left], ids[right] = roots >> 32, -1
        next_slot[left], prev_slot[following] = following, left
        update_leaves(active, right, NO_RANK)
        update_leaves(active, left, vocabulary.ranks_of(ids[left], ids[following]))
        with_previous = np.flatnonzero(ids[previous] >= 0)
        previous = previous[with_previous]
        left = left[with_previous]
        update_leaves(
            active[with_previous],
            previous,
            vocabulary.ranks_of(ids[previous], ids[left]),
        )

    live_slots = np.flatnonzero(ids >= 0)
    offsets = np.searchsorted(live_slots, np.arange(n_pieces + 1) * stride)
    return list_array(ids[live_slots].astype(np.int32), offsets)


def _merge_single(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a single long piece; the scalar version of `_merge_batch`."""
    size = len(piece)
    rank_of = lru_cache(maxsize=None)(vocabulary.rank_of)
    ids = [*vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
    prev_slot = list(range(-1, size))
    next_slot = list(range(1, size + 2))
    tree = [NO_PAIR] * size + [
        rank_of(ids[i], ids[i + 1]) << 32 | i for i in range(size)
    ]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_leaf(position: int, rank: int) -> None:
        node = position + size
        min_key = rank << 32 | position
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    while tree[1] < NO_PAIR:
        left = tree[1] & POSITION_MASK
        right, previous = next_slot[left], prev_slot[left]
        following = next_slot[right]
        ids[left], ids[right] = tree[1] >> 32, -1
        next_slot[left], prev_slot[following] = following, left
        update_leaf(right, NO_RANK)
        update_leaf(left, rank_of(ids[left], ids[following]))
        if previous >= 0:
            update_leaf(previous, rank_of(ids[previous], ids[left]))
    return [token for token in ids if token >= 0]


@lru_cache(maxsize=1)
def _get_character_classes() -> np.ndarray:
    def extract_matches(char_class: str, text: str) -> str:
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        encoding = tiktoken.Encoding(
            "probe",
            pat_str=f"{char_class}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        return bytes(encoding.encode_ordinary(text)).decode()

    return pretokens.character_classes(extract_matches)
