"""Audit jobs for inputs and warehouses. Each publishes a report and the rows it flags."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.files import exists
from chartmill.model import MEASURES
from chartmill.operators import chart_audit, star_audit, star_diff
from chartmill.operators.catalogue import (
    DROP_REASONS,
    dropped_records,
    with_standard_genre,
)
from chartmill.operators.cleaning import clean_rows
from chartmill.operators.combining import create_counts_df, create_literal_df
from chartmill.plans.warehouse import STAR_TABLES, Warehouse
from chartmill.scratch import materialize_with_metrics
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import StoreSnapshot, Store

_RECONCILIATION_SCHEMA = """
    table_name string, n_added long, n_removed long, n_changed long, n_unchanged long
"""


def audit_daily_charts(feed: DataFrame, report_store: Store) -> StoreSnapshot:
    """Overwrite `chart_audit` and `charts_to_request`, its subset of missing or invalid charts."""
    audit = chart_audit.audit_charts(clean_rows(feed, MEASURES))
    with report_store.publish() as draft:
        charts = draft.replace("chart_audit", audit)
        draft.replace(
            "charts_to_request", charts.where(F.col("status") != chart_audit.COMPLETE)
        )
    return draft


def audit_catalogue(inputs: Inputs, report_store: Store) -> StoreSnapshot:
    """Reconcile the tag catalogue's record counts, overwriting any previous report.

    `dropped_records` holds records that supply no track's genre, and `malformed_records` holds CSV
    records that do not match the header. In `catalogue_counts`, `n_read` is the sum of `n_kept`,
    `n_malformed` and the counts per drop reason. Non-null ids, genres and tags are also counted.
    """
    not_null_flags = {
        f"n_{name}": F.isnotnull(name) for name in ("track_id", "genre", "tags")
    }
    classified = with_standard_genre(inputs.catalogue, inputs.genre_rules).withColumns(
        not_null_flags
    )
    records, metrics = materialize_with_metrics(
        classified.selectExpr(
            "row_seq", "track_id", "artist", "standard_genre AS genre", *not_null_flags
        ),
        n_rows=F.count("*"),
        **{name: F.count_if(name) for name in not_null_flags},
    )
    reason_metrics = {
        f"n_{reason}": F.count_if(F.col("reason") == reason) for reason in DROP_REASONS
    }
    with report_store.publish() as draft:
        draft.watch("dropped_records", reason_metrics)
        dropped = dropped_records(records)
        malformed = inputs.malformed_records("tag_catalogue")
        draft.replace_all({"dropped_records": dropped, "malformed_records": malformed})
        n_rows = metrics.pop("n_rows")
        n_malformed = draft.row_count("malformed_records")
        counts = {
            "n_read": n_rows + n_malformed,
            "n_kept": n_rows - draft.row_count("dropped_records"),
            **{
                name: draft.observed["dropped_records"][name] for name in reason_metrics
            },
            "n_malformed": n_malformed,
            **metrics,
        }
        draft.replace("catalogue_counts", create_counts_df(inputs.spark, counts))
    return draft


def audit_warehouse(
    star: Mapping[str, DataFrame], report_store: Store
) -> StoreSnapshot:
    """Overwrite `offending_rows` and `warehouse_audit`, which counts them per table and rule."""
    _require_no_warehouse(report_store)
    with report_store.publish() as draft:
        violations = draft.replace("offending_rows", star_audit.offending_rows(star))
        draft.replace("warehouse_audit", star_audit.summarize_audit(star, violations))
    return draft


def reconcile_warehouses(
    before: Warehouse, after: Warehouse, report_store: Store
) -> StoreSnapshot:
    """Overwrite `differences` (added, removed and changed rows) and `reconciliation`.

    `reconciliation` counts those rows and the unchanged ones per star table. Rows are matched on
    natural keys, so two builds of the same data are equal regardless of their surrogate keys.
    """
    _require_no_warehouse(report_store)
    table = F.col("table_name")
    outcome = F.col("outcome")
    change_metrics = {
        f"{name}_{kind}": F.count_if((table == name) & (outcome == kind))
        for name in STAR_TABLES
        for kind in star_diff.CHANGE_TYPES
    }

    def build_summary_row(name: str) -> tuple:
        observed = draft.observed["differences"]
        n_added, n_removed, n_changed = (
            observed[f"{name}_{kind}"] for kind in star_diff.CHANGE_TYPES
        )
        return (
            name,
            n_added,
            n_removed,
            n_changed,
            after.row_count(name) - n_added - n_changed,
        )

    with report_store.publish() as draft:
        draft.watch("differences", change_metrics)
        draft.replace(
            "differences", star_diff.diff_star_schemas(before.tables, after.tables)
        )
        counts = list(map(build_summary_row, STAR_TABLES))
        draft.replace(
            "reconciliation",
            create_literal_df(report_store.spark, counts, _RECONCILIATION_SCHEMA),
        )
    return draft


def _require_no_warehouse(store: Store) -> None:
    """Raise if the report store contains a warehouse, since audits must never modify one."""
    if "fact_chart" in store.current() or exists(
        store.spark, f"{store.root}/fact_chart"
    ):
        raise ValueError(
            f"{store.root} holds a warehouse; keep the audit in a store of its own"
        )
