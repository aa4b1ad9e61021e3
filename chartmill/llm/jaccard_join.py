"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements a grouped prefix join (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012):

1. Count shingles across the corpus and sort each set by ascending frequency. Two sets can reach the
   threshold only if their *prefixes* overlap.
2. A shingle that occurs once cannot match, so it is kept only as a placeholder. Most documents have
   only placeholders in their prefix and are pruned here. The rest form *groups* with the same size
   and prefix, and identical sets within a group are deduplicated into *members*.
3. Groups that share prefix shingles are assigned to blocks, and pairs of blocks with overlapping
   prefixes become tiles. Within a tile, group pairs go through prefix, size and positional filters.
   The remaining candidates are expanded to their members and verified by set intersection.

Counting all links takes one comparison per link, which is quadratic in the size of a component of
distinct near-duplicates. When only the components are needed, a first pass over a few tiles finds
the large ones, and pairs within them are skipped. This gives the same components at a cost linear
in the size of each large one.

Shingles are compared by 64-bit hashes. A collision could change one intersection size by one, and
only if it occurred between the two documents of a candidate pair.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.arrays import list_array, counts_to_offsets, concat_ranges
from chartmill.llm.columns import (
    DOCUMENT_KEY_TYPE,
    column,
    document_key,
    get_document_id,
    columns_except,
    unique_column_name,
)
from chartmill.llm.prefix_blocks import BLOCK_SHINGLES, PrefixBlocks
from chartmill.llm.shards import SHARD_BYTES, Shards, get_log_frequencies
from chartmill.llm.shingles import shingle_sets
from chartmill.llm.tiles import assign_components, tile_links
from chartmill.llm.workers import materialize_and_clean_shuffles
from chartmill.operators.graph import connected_components
from chartmill.operators.joining import KeyBloomFilter, salted_join

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
_COLUMNS_PER_BATCH = 4096

_SHINGLE_SETS_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, copies long, size long, prefix_group binary, item string,"
    "n_probed int, n_indexed int, shared array<long>"
)


def find_near_duplicates(
    documents_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and, if `count_links` is true, `n_links`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of `shingle_words` words; a shorter text forms a single shingle. Two rows are linked if
    100 * intersection >= `min_percent` * union. `component_id` is the smallest integer ID in the
    row's connected component, including its own, and `n_links` counts the other rows linked directly.

    A null or blank text has an empty set and no links. Duplicate rows link to each other. Rows with
    a null ID are linked as usual; `component_id` is null only if no row in the component has an ID.

    Texts are never truncated, and an empty input returns no rows. Other columns are preserved, but
    an existing column with the same name as an output column is overwritten.
    """
    shards = Shards(documents_df, id_column, text_column, shard_bytes)
    join_key = unique_column_name(documents_df, "document")
    components_df = _find_components(
        shards, shingle_words, min_percent, block_shingles, count_links
    ).select(
        F.col("document").alias(join_key),
        F.col("size").alias("n_shingles"),
        get_document_id(F.col("leader")).alias("component_id"),
        *(["n_links"] if count_links else []),
    )
    passthrough_columns = columns_except(documents_df, components_df.columns)
    keyed_df = documents_df.select(
        *passthrough_columns, document_key(id_column, text_column).alias(join_key)
    )
    return keyed_df.join(components_df, join_key).drop(join_key)


def drop_near_duplicates(
    documents_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`.

    The first row in `document_key` order is kept, and rows with the same ID and text are deduplicated.
    The final join is limited to rows being dropped and exact duplicates. Texts are never truncated,
    an empty input returns no rows, and no column is added or overwritten, regardless of its name.
    """
    shards = Shards(documents_df, id_column, text_column)
    components_df = _find_components(
        shards, shingle_words, min_percent, BLOCK_SHINGLES, count_links=False
    )
    join_key = unique_column_name(documents_df, "document")
    row_number_column = unique_column_name(documents_df, "copy_number")
    drop_keys_df = (
        components_df.where(F.col("document") != F.col("leader"))
        .select("document")
        .toDF(join_key)
    )
    drop_keys_df = materialize_and_clean_shuffles(drop_keys_df)
    keyed_df = documents_df.withColumn(join_key, document_key(id_column, text_column))
    duplicate_keys_df = (
        keyed_df.groupBy(join_key).count().where(F.col("count") > 1).select(join_key)
    )
    candidate_keys_df = materialize_and_clean_shuffles(
        drop_keys_df.union(duplicate_keys_df)
    )
    bloom_filter = KeyBloomFilter(candidate_keys_df, candidate_keys_df.count())

    tiebreak_columns = [
        column(name) for name in documents_df.columns if name != text_column
    ]
    dedup_window = Window.partitionBy(join_key).orderBy(
        F.to_json(F.struct(*tiebreak_columns))
    )
    deduplicated_df = (
        bloom_filter.likely(keyed_df)
        .withColumn(row_number_column, F.row_number().over(dedup_window))
        .where(F.col(row_number_column) == 1)
        .join(drop_keys_df, join_key, "left_anti")
    )
    return deduplicated_df.drop(join_key, row_number_column).union(
        bloom_filter.others(keyed_df).drop(join_key)
    )


def _find_components(
    shards: Shards,
    shingle_words: int,
    min_percent: int,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each distinct `document` with its set `size`, component `leader` and observed `n_links`."""
    if not 0 < min_percent <= 100:
        raise ValueError("The similarity threshold must be from 1 to 100 percent.")
    sets_df = materialize_and_clean_shuffles(
        _build_ordered_sets(shards, shingle_words, min_percent)
    )
    set_columns = ["size", "prefix_group", "n_probed", "n_indexed", "shared"]
    members = materialize_and_clean_shuffles(
        sets_df.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("document").alias("first"),
            *[F.first(name).alias(name) for name in set_columns],
        )
    )
    components_df = materialize_and_clean_shuffles(
        assign_components(
            members, _find_links(members, min_percent, block_shingles, count_links)
        )
    )
    documents_df = sets_df.select("document", "size", "item")
    return (
        salted_join(
            documents_df.where(F.col("item").isNotNull()),
            components_df,
            "item",
            "document",
            "left",
        )
        .unionByName(
            documents_df.where(F.col("item").isNull()), allowMissingColumns=True
        )
        .select(
            "document",
            "size",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("leader", "document").alias("leader"),
        )
    )


def _find_links(
    members: DataFrame, min_percent: int, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return the members' `tile_links`: all if `count_links`, else enough to connect each component."""

    def compare_blocks(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        return _find_similar_members(_Block(left), _Block(right), min_percent)

    def find_tile_links(assignments_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
        return tile_links(
            members.join(assignments_df.select("item", "block"), "item"),
            tiles_df,
            compare_blocks,
        )

    blocks = PrefixBlocks(members, min_percent, block_shingles)
    if count_links or blocks.crowded.isEmpty():
        return find_tile_links(blocks.placed, blocks.all_tiles())
    initial_links_df = find_tile_links(blocks.crowded, blocks.scouting_tiles())
    components_df = materialize_and_clean_shuffles(
        connected_components(initial_links_df.select("node", "other").distinct())
    )
    return find_tile_links(*blocks.around_classes(components_df)).union(
        components_df.withColumn("n_links", F.lit(0))
    )


def _build_ordered_sets(
    shards: Shards, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each document's set size and, for match candidates, its `shared` shingles, rarest first.

    The first `n_probed` of these are in the probing prefix, which must overlap a smaller set's prefix.
    The first `n_indexed` are in the shorter indexing prefix, which must overlap a larger set's prefix.
    """
    n_buckets = shards.count

    def sort_sets(shard: pa.Table, shingle_counts: pa.Table) -> tuple:
        shingles, doc_indices = shingle_sets(shard["text"], shingle_words)
        log_frequencies = get_log_frequencies(shingles, shingle_counts, n_buckets)
        set_sizes = np.bincount(doc_indices, minlength=len(shard))
        n_shared = np.bincount(doc_indices[log_frequencies > 0], minlength=len(shard))
        n_probed = n_shared - _ceil_div(set_sizes * min_percent, 100) + 1
        n_indexed = (
            n_shared - _ceil_div(set_sizes * 2 * min_percent, 100 + min_percent) + 1
        )
        is_candidate = (n_probed > 0) & (set_sizes > 0)

        selected = np.flatnonzero(is_candidate[doc_indices] & (log_frequencies > 0))
        selected = selected[np.argsort(shingles[selected])]
        selected = selected[
            np.argsort(
                doc_indices[selected] << 8 | log_frequencies[selected], kind="stable"
            )
        ]
        shared_shingles = shingles[selected].view(np.int64)
        offsets = counts_to_offsets(n_shared * is_candidate)
        prefix_hashes = [None] * len(shard)
        set_hashes = [None] * len(shard)
        for row in np.flatnonzero(is_candidate):
            row_shingles = shared_shingles[offsets[row] : offsets[row + 1]]
            prefix_hashes[row] = xxhash.xxh3_128_digest(
                row_shingles[: n_probed[row]], int(set_sizes[row])
            )
            set_hashes[row] = xxhash.xxh3_128_hexdigest(
                row_shingles, int(set_sizes[row])
            )
        sets = list_array(shared_shingles, offsets)
        return (
            shard["document"],
            shard["copies"],
            set_sizes,
            prefix_hashes,
            set_hashes,
            n_probed,
            n_indexed,
            sets,
        )

    shingle_counts = shards.count_hashes(
        lambda shard: shingle_sets(shard["text"], shingle_words)[0]
    )
    return shards.apply(sort_sets, _SHINGLE_SETS_SCHEMA, shingle_counts)


class _Block:
    """A block's members as NumPy arrays, with one representative per prefix group (`delegates`)."""

    def __init__(self, members: pa.StructArray):
        shared_shingles = members.field("shared")
        offsets = shared_shingles.offsets.to_numpy()
        self.shingles = shared_shingles.values.to_numpy()
        self.starts = offsets[:-1]
        self.n_shared = np.diff(offsets)
        self.size = members.field("size").to_numpy()
        self.n_probed = members.field("n_probed").to_numpy()
        self.group = (
            members.field("prefix_group").dictionary_encode().indices.to_numpy()
        )
        _, self.delegates = np.unique(self.group, return_index=True)

    def leading(
        self, members: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated leading shingles of the given members and the count per member."""
        return (
            self.shingles[concat_ranges(self.starts[members], counts[members])],
            counts[members],
        )


def _find_similar_members(left: _Block, right: _Block, min_percent: int) -> np.ndarray:
    """Filter group pairs, then expand the candidates to member pairs and verify their similarity."""

    def meets_threshold(
        overlap: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        size_sums = left.size[left_idx, None] + right.size[right_idx]
        return 100 * overlap >= min_percent * (size_sums - overlap)

    left_idx, right_idx = left.delegates, right.delegates
    # Placeholders sort first, so the shingles after them bound the overlap. This subsumes the size filter.
    max_overlap = np.minimum(
        left.n_shared[left_idx, None], right.n_shared[right_idx]
    ).astype(np.int64)
    is_candidate = meets_threshold(max_overlap, left_idx, right_idx)
    if is_candidate.any():
        prefixes = left.leading(left_idx, left.n_probed), right.leading(
            right_idx, right.n_probed
        )
        is_candidate &= _intersection_sizes(*prefixes) > 0

    is_linked = is_candidate[left.group][:, right.group]
    left_idx, right_idx = np.flatnonzero(is_linked.any(axis=1)), np.flatnonzero(
        is_linked.any(axis=0)
    )
    if len(left_idx):
        sets = left.leading(left_idx, left.n_shared), right.leading(
            right_idx, right.n_shared
        )
        is_linked[np.ix_(left_idx, right_idx)] &= meets_threshold(
            _intersection_sizes(*sets), left_idx, right_idx
        )
    return is_linked


def _intersection_sizes(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets of two sides using a matrix product."""
    codes, uniques = pd.factorize(np.concatenate([values for values, _ in sides]))
    codes_by_side = np.split(codes, [len(sides[0][0])])
    overlap = np.zeros([len(counts) for _, counts in sides], dtype=np.int64)
    for start in range(0, len(uniques), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(uniques) - start)
        indicators = []
        for (_, counts), side_codes in zip(sides, codes_by_side):
            in_batch = (side_codes >= start) & (side_codes < start + width)
            indicators.append(np.zeros((len(counts), width), dtype=np.float32))
            indicators[-1][
                np.repeat(np.arange(len(counts)), counts)[in_batch],
                side_codes[in_batch] - start,
            ] = 1
        overlap += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlap


def _ceil_div(numerator: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerator // denominator)
