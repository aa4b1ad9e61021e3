"""Partition the groups of a prefix join into blocks and select the block pairs (tiles) to compare.

Each group is assigned to a bucket (the `home` column) keyed by its most frequent prefix shingle.
This co-locates near-duplicates, so their many shared shingles generate a few candidate tiles rather
than all pairs. Oversized buckets are split into blocks by hashing their members.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.workers import materialize_and_clean_shuffles
from chartmill.operators.joining import salted_join

# Target number of shingles per block. Each member counts as at least `_MIN_WEIGHT` shingles.
BLOCK_SHINGLES = 2**17
_MIN_WEIGHT = 256


class PrefixBlocks:
    """Block assignments for the members of a prefix join.

    `placed` maps each `item` to its `block`. `crowded` is the subset in multi-block buckets.
    """

    def __init__(
        self, members: DataFrame, min_percent: int, block_shingles: int = BLOCK_SHINGLES
    ):
        self._percent = min_percent
        self._block_shingles = block_shingles
        weighted_members = members.withColumn(
            "weight", F.greatest(F.size("shared"), F.lit(_MIN_WEIGHT))
        )
        self._groups = _assign_group_buckets(weighted_members)
        self.placed = self._dealt(
            self._groups.select("prefix_group", "home")
            .join(self._crowds(self._groups, "home"), "home", "left")
            .join(
                weighted_members.select("prefix_group", "item", "weight"),
                "prefix_group",
            )
        )
        self.crowded = self.placed.where(F.isnotnull("n_blocks"))

    def all_tiles(self) -> DataFrame:
        """Return every block pair (`left`, `right`) that may contain a match."""
        return self._meetings(self.placed)

    def scouting_tiles(self) -> DataFrame:
        """Return a small set of tiles likely to connect the near-duplicates in oversized buckets.

        A bucket's blocks are compared along a binary tree, and its root with the other roots.
        """
        block_index = F.col("part")
        tree_edges = self.crowded.where(block_index > 0).select(
            "block", _block_id(F.shiftright(block_index, 1))
        )
        return materialize_and_clean_shuffles(
            self._meetings(self.crowded.where(block_index == 0)).union(
                tree_edges.distinct()
            )
        )

    def around_classes(
        self, known_components: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return new block assignments and tiles that only miss matches within a known component.

        `known_components` maps some items (`node`) to a `component`. A component that needs several
        blocks gets its own bucket and is treated as a single block during candidate generation, so
        its blocks are never paired with each other.
        """
        labels = known_components.select(
            F.col("node").alias("item"), F.xxhash64("component").alias("class")
        )
        labelled = materialize_and_clean_shuffles(
            self.placed.select("item", "weight").join(labels, "item")
        )
        large_component_items = salted_join(
            labelled, self._crowds(labelled, "class"), "class", "item"
        )
        rebucketed = materialize_and_clean_shuffles(
            self.placed.select("prefix_group", "item", "weight", "home")
            .join(large_component_items.select("item", "class"), "item", "left")
            .withColumn("home", F.coalesce("class", "home"))
        )
        oversized_buckets = self._crowds(rebucketed, "home")
        assignments = self._dealt(
            salted_join(rebucketed, oversized_buckets, "home", "item", "left")
        )

        component_blocks = assignments.select("class", "block").dropna().distinct()
        left, right = (F.coalesce(f"{side}_block", side) for side in ("left", "right"))
        # Tiles are partitioned by their left block, so put the large component on the left.
        block_pair = F.when(F.isnull("right_block"), F.array(left, right)).otherwise(
            F.array(right, left)
        )
        tiles = (
            self._meetings(
                assignments.withColumn("block", F.coalesce("class", "block"))
            )
            .join(component_blocks.toDF("left", "left_block"), "left", "left")
            .where(F.isnull("left_block") | (F.col("left") != F.col("right")))
            .join(component_blocks.toDF("right", "right_block"), "right", "left")
            .select(block_pair[0].alias("left"), block_pair[1].alias("right"))
        )
        return assignments, materialize_and_clean_shuffles(tiles)

    def _crowds(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return the keys whose total weight exceeds one block, with the `n_blocks` each needs."""
        n_blocks = F.ceil(F.sum("weight") / self._block_shingles).alias("n_blocks")
        return df.groupBy(key_column).agg(n_blocks).where(F.col("n_blocks") > 1)

    @staticmethod
    def _dealt(members: DataFrame) -> DataFrame:
        block_index = F.pmod(F.xxhash64("item"), F.coalesce("n_blocks", F.lit(1)))
        return materialize_and_clean_shuffles(
            members.withColumns({"part": block_index, "block": _block_id(block_index)})
        )

    def _meetings(self, assignments: DataFrame) -> DataFrame:
        """Pair each block with itself and with every block that passes the prefix and size filters.

        An isolated group can only match within itself, so it is not indexed if it is in one block.
        Otherwise, indexing its first shingle is enough to pair all of its blocks.
        """
        is_multi_block = F.count("block").over(Window.partitionBy("prefix_group")) > 1
        group_blocks = (
            assignments.select("prefix_group", "block")
            .distinct()
            .withColumn("spread", is_multi_block)
        )
        prefix = F.when(F.col("isolated"), F.slice("prefix", 1, 1)).otherwise(
            F.col("prefix")
        )
        inverted_index = materialize_and_clean_shuffles(
            self._groups.join(group_blocks, "prefix_group")
            .where(~F.col("isolated") | F.col("spread"))
            .select(
                "block",
                "size",
                "n_indexed",
                F.posexplode(prefix).alias("place", "shingle"),
            )
            .groupBy("shingle", "block")
            .agg(
                F.min("size").alias("least"),
                F.max("size").alias("most"),
                F.bool_or(F.col("place") < F.col("n_indexed")).alias("indexed"),
            )
        )
        small = inverted_index.where("indexed").alias("small")
        large = inverted_index.alias("large")
        block_pair = (F.col("small.block"), F.col("large.block"))
        cross_block_tiles = (
            small.join(large, "shingle")
            .where(block_pair[0] != block_pair[1])
            .where(F.col("small.least") <= F.col("large.most"))
            .where(F.col("small.most") * 100 >= F.col("large.least") * self._percent)
            .select(
                F.least(*block_pair).alias("left"),
                F.greatest(*block_pair).alias("right"),
            )
        )
        return materialize_and_clean_shuffles(
            cross_block_tiles.union(assignments.select("block", "block")).distinct()
        )


def _assign_group_buckets(members: DataFrame) -> DataFrame:
    """Compute each group's `prefix`, `weight` and bucket (`home`).

    A group is `isolated` if its prefix shares no shingle with any other group's prefix.
    """
    prefix = F.slice("shared", 1, F.col("n_probed")).alias("prefix")
    weight = F.sum("weight").alias("weight")
    groups = materialize_and_clean_shuffles(
        members.groupBy("prefix_group", "size", "n_indexed", prefix).agg(weight)
    )
    postings = groups.select("prefix_group", F.explode("prefix").alias("shingle"))
    shared_shingles = materialize_and_clean_shuffles(
        postings.groupBy("shingle").count().where(F.col("count") > 1)
    )
    # Pack the count and the shingle's low 32 bits into one key to rank by frequency and break ties.
    frequency_key = F.shiftleft(F.least("count", F.lit(2**30)), 32) + F.pmod(
        "shingle", F.lit(2**32)
    )
    postings_by_group = postings.join(shared_shingles, "shingle").groupBy(
        "prefix_group"
    )
    return materialize_and_clean_shuffles(
        groups.join(
            postings_by_group.agg(F.max_by("shingle", frequency_key).alias("home")),
            "prefix_group",
            "left",
        )
        .withColumn("isolated", F.col("home").isNull())
        .withColumn("home", F.coalesce("home", F.xxhash64("prefix_group")))
    )


def _block_id(block_index: Column) -> Column:
    return F.xxhash64("home", block_index)
