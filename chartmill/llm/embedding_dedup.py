"""Find near-duplicate embeddings with an exact cosine similarity search that prunes most pairs early.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates
most of it in the leading dimensions. The remainder of a partial dot product is at most the product of
the two suffix norms, so a pair is pruned once its upper bound falls below the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.arrays import list_array
from chartmill.llm.columns import column
from chartmill.llm.cosine_tiles import UnionFind, find_similar_pairs, l2_normalize
from chartmill.llm.tiles import assign_components
from chartmill.llm.workers import prepare_workers, materialize_and_clean_shuffles
from chartmill.operators.joining import join_by_frequency, salted_join

MIN_COSINE = 0.93
# A block holds about this many vectors of up to 64 dimensions (26 MB), or fewer at higher dimensions.
BLOCK_VECTORS, _BLOCK_DIMENSIONS = 50_000, 64
_FAMILY_OVERHEAD_BYTES = 64


def find_embedding_duplicates(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return one row per input row, with only `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows are linked if they have the same label and vector dimension, and their double-precision
    cosine similarity is at least `min_cosine`. If `label_column` is None, all rows are compared.
    `n_links` is the number of other rows directly linked to the row, `component_id` is the smallest
    integer id in its connected component, and `kept` is true if that id is the row's own.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows link to each other and get the same result. A row with a
    null id is linked as usual, but is kept only if every id in its component is null.

    Identical vectors are deduplicated first. Each label's vectors are then hash-partitioned into
    blocks of about `block_vectors`. A task receives a *tile* (one block or a pair of blocks) and
    processes it as thousands of cache-sized sub-tiles. Each vector is therefore shuffled once per
    block of its label, and a large label can be spread over any number of tasks. A tile emits only a
    link count and one component representative per vector, never the pairs themselves.

    Empty input returns no rows, and other columns are ignored regardless of name.
    """
    prepare_workers(embeddings.sparkSession)
    vector = column(vector_column)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    label = column(label_column) if label_column else F.lit(0)
    is_valid = label.isNotNull() & _is_finite_nonzero(vector)
    blocking_key = F.to_json(
        F.struct(label.alias("label"), F.size(vector).alias("length"))
    )
    digests = [F.hex(F.xxhash64(F.lit(seed), blocking_key, vector)) for seed in (1, 2)]
    rows = embeddings.select(
        column(id_column).cast("long").alias("vec_id"),
        F.when(is_valid, F.concat_ws("-", *digests)).alias("item"),
        blocking_key.alias("family"),
        vector.alias("vector"),
    )
    rows = materialize_and_clean_shuffles(rows)
    valid_rows = rows.where(F.col("item").isNotNull())
    items = materialize_and_clean_shuffles(
        valid_rows.groupBy("item").agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
            *[F.first(name).alias(name) for name in ("family", "vector")],
        )
    )
    axes = embeddings.sparkSession.sparkContext.broadcast(
        fit_principal_axes(items.select("vector"))
    )

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, axes.value, min_cosine)

    tiles = _replicate_to_tiles(items, block_vectors).groupBy("family", "low", "high")
    links = materialize_and_clean_shuffles(
        tiles.applyInArrow(compute_links, "node string, other string, n_links long")
    )
    components = materialize_and_clean_shuffles(assign_components(items, links))
    component_id = F.coalesce("leader", "vec_id")
    return (
        salted_join(
            valid_rows.select("vec_id", "item"), components, "item", "vec_id", "left"
        )
        .unionByName(
            rows.where(F.col("item").isNull()).select("vec_id"),
            allowMissingColumns=True,
        )
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def fit_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized `vector` values as columns, largest eigenvalue first.

    The axes are fitted on all vectors of the most common dimension. Vectors of other dimensions are
    compared without rotation.
    """
    n_dims = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    if n_dims is None:
        return np.eye(1)

    def compute_second_moments(batches):
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = l2_normalize(_to_scaled_matrix(batch["vector"]))
            total += unit_vectors.T @ unit_vectors
        sums = list_array(total.ravel(), np.arange(n_dims + 1) * n_dims)
        yield pa.record_batch([np.arange(n_dims), sums], names=["row", "sums"])

    entries = (
        vectors.where(F.size("vector") == n_dims)
        .mapInArrow(compute_second_moments, "row long, sums array<double>")
        .select("row", F.posexplode("sums").alias("place", "value"))
        .groupBy("row", "place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments = np.zeros((n_dims, n_dims))
    moments[entries["row"].to_numpy(), entries["place"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return np.linalg.eigh(moments)[1][:, ::-1].copy()


def _replicate_to_tiles(items: DataFrame, block_vectors: int) -> DataFrame:
    """Assign each item a `block` and replicate it to every (`low`, `high`) tile that includes it."""
    weight = F.greatest(F.size("vector") / _BLOCK_DIMENSIONS, F.lit(1))
    block_counts = items.groupBy("family").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum(weight) / block_vectors).alias("n_blocks"),
    )
    row_bytes = F.octet_length("family") + _FAMILY_OVERHEAD_BYTES
    with_block_counts = join_by_frequency(
        items, block_counts.where("n_blocks > 1"), "family", row_bytes
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    replicated = with_block_counts.select(
        "family",
        "item",
        "copies",
        "vector",
        F.pmod(F.xxhash64("item"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("facing"),
    )
    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    return replicated.withColumns(tile_keys).drop("facing")


def _compute_tile_links(
    tile: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.Table:
    """Return each linked `node` with its `n_links` and smallest connected item (`other`) in the tile."""
    tile = tile.sort_by("item")
    copies = tile["copies"].to_numpy()
    low = tile["low"][0]
    high = tile["high"][0]
    is_left = None if low == high else tile["block"].to_numpy() == low.as_py()
    # Links between exact duplicates are counted only in their block's diagonal tile.
    n_links = (copies - 1) * (low == high and min_cosine <= 1)
    union_find = UnionFind(len(tile))
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    for left, right in find_similar_pairs(vectors, is_left, axes, min_cosine):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.unite(left, right)
    linked_indices = np.flatnonzero(n_links)
    item_ids = tile["item"]
    columns = [
        item_ids.take(linked_indices),
        item_ids.take(union_find.least(linked_indices)),
        n_links[linked_indices],
    ]
    return pa.table(columns, names=["node", "other", "n_links"])


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squaring cannot overflow."""
    values = (
        vectors.flatten().to_numpy().astype(float, copy=False).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
