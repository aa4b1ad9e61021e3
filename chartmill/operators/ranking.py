"""Ranking, deduplication and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from chartmill.scratch import materialize

SortOrder = Sequence[Column | str]

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)


def with_row_number(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add `position`, the 1-based row number in each group. Intended for small groups, such as one chart."""
    return rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_k_per_group(
    rows: DataFrame, k: int, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top k rows of each group, with `position`. Each task shuffles only its local top k."""
    if not by:
        return with_row_number(rows.orderBy(*order).limit(k), by, order)
    return with_row_number(rows, by, order).where(F.col("position") <= k)


def keep_first(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group. Hot keys are deduplicated map-side, before the shuffle."""
    return top_k_per_group(rows, 1, order, by).drop("position")


def keep_last(rows: DataFrame, by: Sequence[str], sequence_col: str) -> DataFrame:
    """Return each group's row with the highest `sequence_col`, which must be unique within a group.

    Fixed-width columns allow a hash aggregate, which avoids sorting on both sides of the shuffle.
    """
    value_schema = rows.drop(*by, sequence_col).schema
    if not all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_schema
    ):
        return keep_first(rows, by, [F.desc(sequence_col)])
    latest = [F.max_by(name, sequence_col).alias(name) for name in value_schema.names]
    return (
        rows.groupBy(*by)
        .agg(F.max(sequence_col).alias(sequence_col), *latest)
        .select(rows.columns)
    )


def with_running_total(
    rows: DataFrame,
    by: Sequence[str],
    bucket_col: str,
    order: SortOrder,
    weight: Column,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `weight`, without moving a whole group to one task.

    `bucket_col` splits each group into contiguous ranges of `order`. Each bucket is summed separately
    and then offset by the total of the preceding buckets. `by` and `bucket_col` must not contain nulls.
    """
    offset_window = Window.partitionBy(*by).orderBy(bucket_col)
    offsets = (
        rows.groupBy(*by, bucket_col)
        .agg(F.sum(weight).alias("_size"))
        .select(
            *by,
            bucket_col,
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset")
        )
    )
    window = (
        Window.partitionBy(*by, bucket_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(offsets, [*by, bucket_col])
        .withColumn("running_total", F.col("_offset") + F.sum(weight).over(window))
        .drop("_offset")
    )


def with_distributed_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, position_type: str = "int"
) -> DataFrame:
    """Add `position` like `with_row_number`, for groups that may be too large for one task.

    Rows are range-partitioned evenly and numbered within each partition. The range boundaries are
    non-deterministic, so the partitions are materialized before computing the offsets that make
    each group's row numbers consecutive.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_part": F.spark_partition_id(), "_count": F.monotonically_increasing_id()}
        )
    )
    cumulative_size = F.sum("_size").over(Window.partitionBy(*by).orderBy("_part"))
    offsets = (
        partitioned.groupBy(*by, "_part")
        .agg(F.count("*").alias("_size"), F.max("_count").alias("_last"))
        .select(*by, "_part", (cumulative_size - F.col("_last")).alias("_shift"))
    )
    position = (F.col("_count") + F.col("_shift")).cast(position_type).alias("position")
    return partitioned.join(offsets, [*by, "_part"]).select(*rows.columns, position)
