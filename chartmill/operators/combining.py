"""Helpers for combining DataFrames: unions, single-row summaries and size-checked broadcasts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill.model import ALL

BROADCAST_LIMIT_BYTES = 64 * 2**20


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, prepending a `label` column that identifies each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row summaries into one row. Columns from an empty summary are null."""
    unioned = union_tables(summaries)
    return unioned.agg(*[F.max(column).alias(column) for column in unioned.columns])


def aggregate_each(
    rows: DataFrame, label: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per entry in `aggregates` in a single pass, even if the input is empty."""
    result_structs = [
        F.struct(
            F.lit(name).alias(label),
            *[expr.alias(alias) for alias, expr in exprs.items()],
        )
        for name, exprs in aggregates.items()
    ]
    return rows.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )


def create_label_rows(
    spark: SparkSession, label: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name. Union these into an aggregation's input to report empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(label)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from one or more rows of numbers and strings, without a Python worker."""
    fields = StructType.fromDDL(schema)
    structs = [
        F.struct(
            *[
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, fields)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_counts_df(
    spark: SparkSession, counts: Mapping[str, int | None]
) -> DataFrame:
    """Create a single-row DataFrame with one long column per count."""
    schema = ", ".join(f"{name} long" for name in counts)
    return create_literal_df(spark, [list(counts.values())], schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that requires no Spark tasks to evaluate."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def with_subtotals(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row with ALL for every combination of dimensions, for a cube aggregation."""
    for column in dimensions:
        levels = F.when(F.col(column) == ALL, F.array(column)).otherwise(
            F.array(column, F.lit(ALL))
        )
        rows = rows.withColumn(column, F.explode(levels))
    return rows


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether the measured size is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within the limit. Larger inputs use a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(size_bytes) else rows
