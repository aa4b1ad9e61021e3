"""Compare blocks of items pairwise and group linked items into connected components.

A *tile* is a pair of blocks, or a block paired with itself. Its links exist only as an adjacency
matrix inside a task, which emits one row per linked item: its link count and one reachable item.
The output for a near-duplicate cluster therefore scales with its items and tiles, not its pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.workers import prepare_workers, materialize_and_clean_shuffles
from chartmill.operators.graph import connected_components
from chartmill.operators.joining import salted_join

# Takes the items of two blocks and returns a boolean matrix of the linked (left, right) pairs.
CompareFn = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def tile_links(items: DataFrame, tiles: DataFrame, compare: CompareFn) -> DataFrame:
    """Return a row per tile and linked item (`node`) with its `n_links` and a reachable `other`.

    `items` has a unique string `item`, a `block`, `copies` (the number of rows the item
    represents), `first` (the minimum key of those rows) and any columns that `compare` needs.
    `tiles` lists each pair of blocks once, as `left` and `right`. An item links to itself if its
    copies link to each other; `n_links` is the number of rows linked to any one of its rows.
    """
    prepare_workers(items.sparkSession)
    item_struct = F.struct(
        *[name for name in items.columns if name not in ("block", "first")]
    )
    blocks = materialize_and_clean_shuffles(
        items.groupBy("block").agg(F.collect_list(item_struct))
    )

    def compare_tiles(batches):
        for batch in batches:
            if results := [
                rows
                for tile in zip(*batch.columns)
                if (rows := _compute_tile_links(*tile, compare))
            ]:
                yield pa.concat_batches(results)

    # Diagonal tiles compare a block with itself, so they skip the join for the right block.
    other_block = F.when(F.col("left") != F.col("right"), F.col("right"))
    off_diagonal = tiles.where(other_block.isNotNull()).join(
        blocks.toDF("right", "others"), "right"
    )
    diagonal = tiles.where(other_block.isNull())
    return materialize_and_clean_shuffles(
        off_diagonal.unionByName(diagonal, allowMissingColumns=True)
        .join(blocks.toDF("left", "items").hint("merge"), "left")
        .select("items", "others")
        .mapInArrow(compare_tiles, "node string, other string, n_links long")
    )


def assign_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate the output of `tile_links` into `n_links` and a `leader` for each linked `item`.

    The leader is the minimum `first` in the item's connected component.
    """
    components = connected_components(links.select("node", "other").distinct())
    linked_items = materialize_and_clean_shuffles(
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
        .join(items.select(F.col("item").alias("node"), "first"), "node")
    )
    leaders = linked_items.groupBy("component").agg(F.min("first").alias("leader"))
    with_leaders = salted_join(linked_items, leaders, "component", spread_by="node")
    return with_leaders.selectExpr("node AS item", "n_links", "leader")


def _compute_tile_links(
    left_block: pa.ListScalar, right_block: pa.ListScalar, compare: CompareFn
) -> pa.RecordBatch | None:
    """Return one tile's link rows, if any. `right_block` is null for a self-comparison."""
    left = left_block.values
    right = right_block.values if right_block.is_valid else left
    adjacency = compare(left, right)
    item_ids = left.field("item")
    copies = left.field("copies").to_numpy()
    if right_block.is_valid:
        cross_links = adjacency
        adjacency = np.zeros((len(left) + len(right),) * 2, dtype=bool)
        adjacency[: len(left), len(left) :] = cross_links
        item_ids = pa.concat_arrays([item_ids, right.field("item")])
        copies = np.concatenate([copies, right.field("copies").to_numpy()])
    adjacency = adjacency | adjacency.T
    n_links = np.einsum("ij,j->i", adjacency, copies) - adjacency.diagonal()
    if not len(linked := np.flatnonzero(n_links)):
        return None

    # Search breadth-first from the smallest id, so overlapping tiles tend to pick the same root.
    roots = np.full(len(item_ids), -1)
    for root in linked[pc.sort_indices(item_ids.take(linked)).to_numpy()]:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    columns = [item_ids.take(linked), item_ids.take(roots[linked]), n_links[linked]]
    return pa.record_batch(columns, names=["node", "other", "n_links"])
