"""Compute row-level deltas and update aggregate counts incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.combining import union_tables

# Net change in a row's occurrence count: positive for inserts, negative for deletes.
SIGN_COLUMN = "_sign"


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark every row as an insert, representing the delta from an empty table."""
    return df.withColumn(SIGN_COLUMN, F.lit(1))


def compute_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose occurrence count changed, with the net change in `SIGN_COLUMN`."""
    signed_rows = before.withColumn(SIGN_COLUMN, F.lit(-1)).unionByName(
        as_inserts(after)
    )
    return (
        signed_rows.groupBy(before.columns)
        .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        .where(F.col(SIGN_COLUMN) != 0)
    )


def sum_counts(group_keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Sum count tables by `group_keys`, treating every other column as a count."""
    columns = count_dfs[0].columns
    sum_exprs = [F.sum(name).alias(name) for name in columns if name not in group_keys]
    return union_tables(count_dfs).groupBy(*group_keys).agg(*sum_exprs).select(columns)


def update_counts(
    group_keys: Sequence[str], totals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update `totals` for a changed subset of rows by subtracting `before` and adding `after`."""
    return sum_counts(group_keys, totals, _negate_counts(group_keys, before), after)


def diff_counts(
    group_keys: Sequence[str], before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return `after` minus `before` for the groups whose counts differ."""
    counts = F.array(*after.drop(*group_keys).columns)
    return sum_counts(group_keys, after, _negate_counts(group_keys, before)).where(
        F.exists(counts, lambda n: n != 0)
    )


def _negate_counts(group_keys: Sequence[str], df: DataFrame) -> DataFrame:
    return df.withColumns({c: -F.col(c) for c in df.columns if c not in group_keys})
