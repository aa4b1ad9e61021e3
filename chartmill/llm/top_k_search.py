"""Exact top-k maximum inner product search."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.block_max import BLOCK_SIZE, NO_THRESHOLD, BlockMaxIndex
from chartmill.llm.columns import column
from chartmill.llm.workers import (
    prepare_workers,
    release_arrow_memory,
    materialize_and_clean_shuffles,
)
from chartmill.operators.combining import create_empty_df
from chartmill.operators.ranking import top_k_per_group
from chartmill.scratch import materialize_with_metrics

SCALE = 1024
MAX_SIDE_BYTES = 48 * 2**20

_WEIGHT_BYTES, _CANDIDATE_BYTES = 8, 24
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score long"
_THRESHOLD_COLUMNS = ("floor_score", "floor_id")


class _VectorSet(NamedTuple):
    """Query or corpus vectors, with their row count and maximum dimension."""

    rows: DataFrame
    n_rows: int
    width: int


def top_k_by_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = SCALE,
    exclude_own_id: bool = True,
    side_bytes: int = MAX_SIDE_BYTES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to `k` top-scoring corpus rows per query, as query_id, rank, vec_id and score.

    Each component x is quantized to floor(`scale` * x), and the score is the integer inner product.
    Ties go to the smaller integer id. If `exclude_own_id`, rows with the query's id are skipped.

    A row is dropped if its id or vector is null, or if a component is null, not finite or too large
    for 64 bits. Scores that overflow 64 bits are clamped. Vectors may have any length: shorter ones
    are zero-padded, so an empty vector scores 0. Duplicate corpus rows are separate candidates,
    identical queries are deduplicated, and different queries with the same id share one ranking.
    Empty input returns no rows, and other columns are ignored regardless of their names.

    The corpus is hash-partitioned into shards and the queries into batches of at most `side_bytes`
    each, with no skew from duplicate vectors or ids. Each task searches one shard's `BlockMaxIndex`
    for one batch and emits at most `k` rows per query. Nothing is broadcast.

    Multiple batches rotate over the shards in rounds, with each shard paired with one batch per
    round. This keeps shuffle disk usage proportional to the input, and a failure recomputes at most
    one round. Each round uses a query's current k-th result as a threshold to prune blocks and emit
    fewer rows.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one result.")
    spark = corpus.sparkSession
    prepare_workers(spark)
    query_set = _materialize_vectors(
        _quantize_vectors(queries, id_column, vector_column, scale).distinct()
    )
    corpus_set = _materialize_vectors(
        _quantize_vectors(corpus, id_column, vector_column, scale)
    )
    n_dims = max(query_set.width, corpus_set.width, 1)
    row_bytes = (n_dims + 1) * _WEIGHT_BYTES
    n_batches = 1 + query_set.n_rows * (row_bytes + k * _CANDIDATE_BYTES) // side_bytes
    n_shards = 1 + corpus_set.n_rows * row_bytes // side_bytes
    n_rounds = min(n_batches, n_shards)
    n_shards = max(
        n_shards, spark.sparkContext.defaultParallelism * n_rounds // n_batches
    )

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        release_arrow_memory()
        query_ids = batch["id"].to_numpy()
        query_indices = vec_ids = scores = np.zeros(0, np.int64)
        if len(batch) and len(shard):
            index = BlockMaxIndex(
                shard["id"].to_numpy(), _to_matrix(shard["weights"], n_dims), block_size
            )
            excluded_ids = query_ids if exclude_own_id else None
            thresholds = np.column_stack(
                [batch[name].to_numpy() for name in _THRESHOLD_COLUMNS]
            )
            weights = _to_matrix(batch["weights"], n_dims)
            query_indices, vec_ids, scores = index.search(
                weights, k, excluded_ids, thresholds
            )
        return pa.table(
            {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
        )

    def group_by_tile(df: DataFrame):
        # A tile (batch-shard pair) is compute-heavy for its size, so Spark must not coalesce them.
        n_tiles = n_batches * n_shards // n_rounds
        return df.repartition(n_tiles, "batch", "shard").groupBy("batch", "shard")

    def run_round(round_index: int, previous_top_k: DataFrame) -> DataFrame:
        batches = _with_score_thresholds(query_set.rows, previous_top_k, k).withColumn(
            "batch", _hash_bucket(n_batches)
        )
        batches = batches.withColumn(
            "shard",
            _explode_ring_buckets(F.col("batch") + round_index, n_shards, n_rounds),
        )
        shards = corpus_set.rows.withColumn("shard", _hash_bucket(n_shards))
        shards = shards.withColumn(
            "batch",
            _explode_ring_buckets(F.col("shard") - round_index, n_batches, n_rounds),
        )
        matches = (
            group_by_tile(batches)
            .cogroup(group_by_tile(shards))
            .applyInArrow(search_shard, _CANDIDATE_SCHEMA)
        )
        candidates = matches.unionByName(previous_top_k.drop("position"))
        return top_k_per_group(
            candidates, k, [F.desc("score"), "vec_id"], by=["query_id"]
        )

    ranked = run_round(0, create_empty_df(spark, f"{_CANDIDATE_SCHEMA}, position int"))
    for round_index in range(1, n_rounds):
        ranked = run_round(round_index, materialize_and_clean_shuffles(ranked))
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Drop invalid rows and return the `id` and quantized integer `weights` of the rest."""
    scaled = F.transform(column(vector_column), lambda x: x.cast("double") * scale)
    return (
        df.select(column(id_column).cast("long").alias("id"), scaled.alias("scaled"))
        .where(F.isnotnull("id") & F.forall("scaled", lambda x: F.abs(x) < 2.0**63))
        .select("id", F.transform("scaled", lambda x: F.floor(x)).alias("weights"))
    )


def _materialize_vectors(df: DataFrame) -> _VectorSet:
    """Materialize the vectors and downcast weights to the narrowest type that fits. Each row gets
    a `serial` id, which is persisted so that partitioning is deterministic across task retries.
    """
    materialized, metrics = materialize_with_metrics(
        df.withColumn("serial", F.monotonically_increasing_id()),
        n=F.count("*"),
        width=F.max(F.size("weights")),
        largest=F.max(F.greatest(F.array_max("weights"), -F.array_min("weights"))),
    )
    n_bits = (metrics["largest"] or 0).bit_length()
    weight_type = next(name for name, bits in _INTEGER_BITS.items() if n_bits < bits)
    downcast = materialized.withColumn(
        "weights", F.col("weights").cast(f"array<{weight_type}>")
    )
    return _VectorSet(downcast, metrics["n"], metrics["width"] or 0)


def _with_score_thresholds(queries: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Add the score and id of each query's current k-th result as `_THRESHOLD_COLUMNS`."""
    kth_results = ranked.where(F.col("position") == k).select(
        "query_id", "score", "vec_id"
    )
    thresholds = {
        name: F.coalesce(name, F.lit(default))
        for name, default in zip(_THRESHOLD_COLUMNS, NO_THRESHOLD)
    }
    return queries.join(
        kth_results.toDF("id", *_THRESHOLD_COLUMNS), "id", "left"
    ).withColumns(thresholds)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("serial"), F.lit(n_buckets)).cast("int")


def _explode_ring_buckets(offset: Column, n_buckets: int, n_rounds: int) -> Column:
    """Explode to one row per bucket below `n_buckets` congruent to `offset` modulo `n_rounds`."""
    return F.explode(
        F.sequence(
            F.pmod(offset, F.lit(n_rounds)), F.lit(n_buckets - 1), F.lit(n_rounds)
        )
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
