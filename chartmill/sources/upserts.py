"""Upsert rows into a stored table, rewriting only the affected parts.

In a keyed layout, a part is one hash bucket of one partition. The bucket count grows with the
table, so the cost of updating a row stays roughly constant.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.deltas import SIGN_COLUMN, compute_delta
from chartmill.operators.joining import HashFilter
from chartmill.scratch import materialize_with_metrics
from chartmill.sources.layouts import Layout
from chartmill.sources.store import Draft

CombineFn = Callable[[DataFrame], DataFrame]

# Rebucket a table once its target bucket count reaches this multiple of its current count.
_REBUCKET_GROWTH_FACTOR = 2


class Rewritten(NamedTuple):
    """The parts rewritten by an upsert and all the rows they now contain."""

    parts: list[str]
    rows: DataFrame


def merge_rows(
    existing_df: DataFrame,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    combine: CombineFn,
) -> DataFrame:
    """Merge updates into the existing rows, applying `combine` only to keys in the updates.
    If there are few updates, unaffected rows pass through without a shuffle."""
    keys_df = updates_df.select(*key_columns)
    affected_df = existing_df.join(keys_df, list(key_columns), "left_semi")
    unaffected_df = existing_df.join(keys_df, list(key_columns), "left_anti")
    return combine(affected_df.unionByName(updates_df)).unionByName(unaffected_df)


def upsert(
    txn: Draft,
    name: str,
    rows: DataFrame,
    key_columns: Sequence[str],
    layout: Layout,
    combine: CombineFn,
) -> Rewritten:
    """Upsert rows into a table, creating it with `layout` if it does not exist.

    `key_columns` must determine a row's part. `combine` reduces rows to one per key, keeping the
    same columns. It is applied to the new rows and again to their union with the existing rows,
    so its result must not depend on that grouping. A hash filter on the new keys lets unaffected
    rows pass through without a shuffle.
    """
    if name not in txn:
        txn.replace(name, combine(rows), layout.sized_for(txn.spark, rows.count()))
    else:
        part = txn.layout(name).part()
        updates_df, metrics = materialize_with_metrics(
            combine(rows), parts=F.collect_set(part), n_rows=F.count("*")
        )
        existing_df = txn.rows_in(name, metrics["parts"])
        key_filter = HashFilter.of_keys(updates_df, key_columns, metrics["n_rows"])
        merged_df = merge_rows(
            key_filter.likely(existing_df), updates_df, key_columns, combine
        )
        written_df = txn.replace_parts(
            name, merged_df, metrics["parts"], staying=key_filter.others(existing_df)
        )
        if not rebucket_if_needed(txn, name):
            return Rewritten(metrics["parts"], written_df)
    return Rewritten(txn.parts(name), txn[name])


def replace_rows(
    txn: Draft,
    name: str,
    old_df: DataFrame,
    new_df: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Replace the stored rows `old_df` with `new_df` and return the delta (see `compute_delta`).

    Rows present in both cancel out, so only parts with changed rows are rewritten. A row may move
    to a different part.
    """
    part = txn.layout(name).part()
    delta_df, metrics = materialize_with_metrics(
        compute_delta(old_df, new_df), parts=F.collect_set(part), n_keys=F.count("*")
    )
    if metrics["parts"]:
        inserts_df = delta_df.where(F.col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)
        replace_by_key(txn, name, delta_df.select(*key_columns), inserts_df, **metrics)
    return delta_df


def replace_by_key(
    txn: Draft,
    name: str,
    keys_df: DataFrame,
    rows: DataFrame,
    parts: Sequence[str],
    n_keys: int,
) -> None:
    """Delete the stored rows matching `keys_df` and insert `rows`. Both must fall within `parts`.

    Other rows in those parts are copied without a shuffle, regardless of the number of keys.
    """
    existing_df = txn.rows_in(name, parts)
    key_filter = HashFilter.of_keys(keys_df, keys_df.columns, n_keys)
    false_positives_df = key_filter.likely(existing_df).join(
        keys_df, keys_df.columns, "left_anti"
    )
    txn.replace_parts(
        name,
        rows.unionByName(false_positives_df),
        parts,
        staying=key_filter.others(existing_df),
    )
    rebucket_if_needed(txn, name)


def rebucket_if_needed(txn: Draft, name: str) -> bool:
    """Rewrite a table with more buckets if needed, and return whether it was rewritten.

    This happens when the table doubles in size, so the amortized cost is about one write per row.
    """
    layout = txn.layout(name)
    target_layout = layout.sized_for(txn.spark, txn.row_count(name))
    if (
        needs_rebucket := target_layout.n_buckets
        >= _REBUCKET_GROWTH_FACTOR * layout.n_buckets
    ):
        txn.replace(name, txn[name], target_layout)
    return needs_rebucket
