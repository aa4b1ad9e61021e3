"""Exact top-k Jaccard similarity between sets represented as (set, item) rows."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.numbers import sum_or_zero
from chartmill.operators.joining import salted_join
from chartmill.operators.ranking import top_k_per_group
from chartmill.scratch import materialize, materialize_with_metrics

SETS_PER_TILE = 1000
ROWS_PER_TILE = 1_000_000
_PATTERNS_PER_PRODUCT = 2048


def nearest_sets(
    members: DataFrame,
    set_column: str,
    item_column: str,
    k: int,
    sets_per_tile: int = SETS_PER_TILE,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each set's k nearest neighbours and their similarity, among the sets it overlaps.

    A self-join on item would emit every pair of sets once per common item, which is too expensive
    for items that appear in nearly all sets. Instead, sets are hash-partitioned into tiles of
    bounded size, and each pair of tiles forms a block. A task computes a block's intersection sizes
    by matrix multiplication. These are complete within the block, so it emits only each set's top k.

    Sets of equal size that differ only in items unique to them are *equivalent*: equally similar
    to each other and to any other set. Ties are broken by name, so only the first k of them can be
    another set's neighbours. Only the first k + 1 are compared, and the rest reuse the neighbours
    of the last of these. The cost is quadratic in the number of sets compared.
    """
    members = members.select(
        F.col(set_column).alias("name"), F.col(item_column).alias("item")
    )
    members = materialize(members.distinct())
    sets, totals = materialize_with_metrics(
        _fingerprint_sets(members), n_sets=F.count("*")
    )
    candidates, counts = materialize_with_metrics(
        top_k_per_group(sets, k + 1, ["name"], by=["profile"]),
        n_sets=F.count("*"),
        n_rows=sum_or_zero("size"),
    )
    required_tiles = ceil(
        max(counts["n_sets"] / sets_per_tile, counts["n_rows"] / rows_per_tile)
    )
    n_tiles = max(min(required_tiles, counts["n_sets"]), 1)
    if has_pruned_sets := counts["n_sets"] < totals["n_sets"]:
        members = salted_join(
            members, candidates.select("name"), "name", "item", "left_semi"
        )
    nearest = _nearest_by_blocks(candidates.select("name", "size"), members, k, n_tiles)
    if has_pruned_sets:
        nearest = materialize(nearest)
        representatives = candidates.where(F.col("position") == k + 1).select(
            "name", "profile"
        )
        pruned = sets.join(candidates, "name", "left_anti").select("name", "profile")
        neighbours = representatives.join(nearest, "name").drop("name")
        nearest = nearest.unionByName(
            salted_join(pruned, neighbours, "profile", "name").drop("profile")
        )
    return nearest.select(
        F.col("name").alias(set_column), "position", "neighbour", "similarity"
    )


def _fingerprint_sets(members: DataFrame) -> DataFrame:
    """Return each set's `size` and `profile`, a fingerprint shared by equivalent sets: the size
    plus two independent sums of 64-bit hashes of the items that also appear in another set.
    """
    item_counts = members.groupBy("item").agg(
        F.count("*").alias("n"), F.min("name").alias("name")
    )
    exclusive_items = item_counts.where("n = 1").select(
        "name", "item", F.lit(-1).alias("sign")
    )
    signed = members.withColumn("sign", F.lit(1)).unionByName(exclusive_items)
    size = F.count_if(F.col("sign") > 0).alias("size")
    hashes = [F.xxhash64(F.lit(seed), "item").cast("decimal(20)") for seed in (1, 2)]
    hash_sums = F.array(
        *[F.sum(item_hash * F.col("sign")) for item_hash in hashes]
    ).alias("sums")
    return signed.groupBy("name").agg(size, F.struct(size, hash_sums).alias("profile"))


def _nearest_by_blocks(
    set_sizes: DataFrame, members: DataFrame, k: int, n_tiles: int
) -> DataFrame:
    tile = F.pmod(F.hash("name"), F.lit(n_tiles)).alias("tile")

    def compute_block_top_k(
        block_key: tuple, sets: pd.DataFrame, patterns: pd.DataFrame
    ) -> pd.DataFrame:
        sets = sets.sort_values("name")
        names = pd.Index(sets["name"])
        sizes = sets["size"].to_numpy()
        tiles = sets["tile"].to_numpy()
        intersections = np.zeros((len(sets), len(sets)))
        for start in range(0, len(patterns), _PATTERNS_PER_PRODUCT):
            batch = patterns.iloc[start : start + _PATTERNS_PER_PRODUCT].reset_index()
            pattern_sets = batch["holders"].explode()
            membership = np.zeros((len(batch), len(sets)))
            membership[pattern_sets.index, names.get_indexer(pattern_sets)] = 1
            intersections += (membership.T * batch["n_items"].to_numpy()) @ membership

        # Compare sets from the same tile only in that tile's diagonal block, to avoid duplicates.
        np.fill_diagonal(intersections, 0)
        if block_key[0] != block_key[1]:
            intersections[tiles[:, None] == tiles] = 0
        similarity = intersections / (sizes[:, None] + sizes - intersections)
        np.put_along_axis(
            similarity, np.argsort(-similarity, kind="stable")[:, k:], 0, axis=1
        )
        rows, cols = np.nonzero(similarity)
        return pd.DataFrame(
            {
                "name": names[rows],
                "neighbour": names[cols],
                "similarity": similarity[rows, cols],
            }
        )

    paired_tile = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("facing")
    sets_by_block = set_sizes.select("*", tile, paired_tile).withColumns(
        {"low": F.least("tile", "facing"), "high": F.greatest("tile", "facing")}
    )
    scored_pairs = (
        sets_by_block.groupBy("low", "high")
        .cogroup(_count_membership_patterns(members, tile).groupBy("low", "high"))
        .applyInPandas(
            compute_block_top_k, "name string, neighbour string, similarity double"
        )
    )
    return top_k_per_group(
        scored_pairs, k, [F.desc("similarity"), "neighbour"], by=["name"]
    )


def _count_membership_patterns(members: DataFrame, tile: Column) -> DataFrame:
    """Count items per block (`low`, `high`) and combination of sets containing them (`holders`).

    An item is sent only to blocks where at least two sets contain it, which drops most items. Items
    with the same pattern are aggregated before the shuffle, so even two huge sets yield few rows.
    """
    item_sets = members.groupBy("item", tile).agg(
        F.sort_array(F.collect_list("name")).alias("names")
    )
    is_diagonal = F.col("low") == F.col("high")
    pattern = F.when(is_diagonal, F.col("below")).otherwise(F.concat("below", "above"))
    return (
        item_sets.groupBy("item")
        .agg(F.collect_list(F.struct("tile", "names")).alias("tiles"))
        .select("tiles", F.inline("tiles").alias("low", "below"))
        .select("low", "below", F.inline("tiles").alias("high", "above"))
        .where((F.col("low") <= F.col("high")) & (F.size(pattern) > 1))
        .groupBy("low", "high", pattern.alias("holders"))
        .agg(F.count("*").alias("n_items"))
    )
