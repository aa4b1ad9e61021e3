"""Incremental updates that apply one batch of feed rows to each streaming table.

Every update produces the same final table regardless of batch boundaries and arrival order.
`clean_entries` and `weekly_points` apply corrections. The others count any row with a valid rank as
a chart appearance of the track, and later rows never retract it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.overlap import count_overlap
from chartmill.functions.dates import day_bit, month_key, week_start
from chartmill.functions.measures import chart_points
from chartmill.functions.numbers import rounded_percent
from chartmill.model import GLOBAL_MARKET, GRAIN, MEASURES, TRACK_MARKET_KEY
from chartmill.operators.cleaning import (
    filter_complete_rows,
    is_chart_entry,
    out_of_range,
)
from chartmill.operators.deltas import sum_counts, diff_counts
from chartmill.operators.joining import KeySet
from chartmill.scratch import materialize, materialize_with_metrics
from chartmill.sources.layouts import Layout
from chartmill.sources.store import Draft
from chartmill.sources.upserts import Rewritten, replace_rows, upsert

_TRACK_LAYOUT = Layout("month", key="track_id")
_MARKET_LAYOUT = Layout("month", key="market")


def clean_entries(draft: Draft, batch: DataFrame) -> Rewritten:
    """Upsert `clean_entries`: the latest row per track, market and day, with its version count.

    Rows are partitioned by the month in which their week starts, so a partition holds whole weeks.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return df.groupBy(*GRAIN, "month").agg(
            *[
                F.max_by(column, "row_seq").alias(column)
                for column in ("row_seq", *MEASURES)
            ],
            F.sum("n_versions").alias("n_versions"),
        )

    updates = filter_complete_rows(batch).withColumns(
        {"n_versions": F.lit(1), "month": month_key(week_start("snapshot_date"))}
    )
    return upsert(
        draft, "clean_entries", updates, GRAIN, _TRACK_LAYOUT, get_latest_records
    )


def weekly_points(draft: Draft, batch: DataFrame) -> None:
    """Update `weekly_points` per market and track. A correction retracts the superseded points."""

    def aggregate_points(entries: DataFrame) -> DataFrame:
        week = week_start("snapshot_date").alias("week_start")
        return (
            entries.where(is_chart_entry())
            .groupBy("market", week, "track_id", "month")
            .agg(
                F.sum(chart_points()).alias("points"),
                F.count("*").cast("int").alias("days_on_chart"),
                F.min("daily_rank").alias("best_rank"),
            )
        )

    # Both tables share a layout, so each points partition derives from the matching entries one.
    partitions, rewritten = clean_entries(draft, batch)
    layout = draft.layout("clean_entries")
    if (
        "weekly_points" in draft
        and draft.layout("weekly_points").n_buckets == layout.n_buckets
    ):
        draft.replace_parts("weekly_points", aggregate_points(rewritten), partitions)
    else:
        draft.replace("weekly_points", aggregate_points(draft["clean_entries"]), layout)


def daily_overlap(draft: Draft, batch: DataFrame) -> None:
    """Update `daily_overlap` between each market's chart and the same day's global chart.

    Either chart may arrive first. Tracks contribute to a day's counts independently, so only the
    batch's tracks and days are counted, before and after applying the batch. The delta is then
    added to the stored counts.
    """
    day_key = ["snapshot_date", "month"]
    is_global = F.col("market") == GLOBAL_MARKET
    chart_key = ["market", *day_key]

    def compute_counts(df: DataFrame) -> DataFrame:
        return count_overlap(df.where(~is_global), df.where(is_global), day_key).drop(
            "overlap_pct"
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        pct = rounded_percent("shared_tracks", "total_tracks")
        return sum_counts(chart_key, counts.drop("overlap_pct")).withColumn(
            "overlap_pct", pct
        )

    incoming = _select_ranked_entries(batch).drop("daily_rank")
    if "sightings" not in draft:
        _, rows = upsert(
            draft, "sightings", incoming, GRAIN, _TRACK_LAYOUT, lambda df: df.distinct()
        )
        delta = materialize(compute_counts(rows))
    else:
        partition = draft.layout("sightings").part()
        incoming, metrics = materialize_with_metrics(
            incoming.distinct(), parts=F.collect_set(partition)
        )
        stored = draft.rows_in("sightings", metrics["parts"])
        existing = materialize(
            stored.join(incoming, ["track_id", "snapshot_date"], "left_semi")
        )
        new_rows = incoming.join(existing, list(GRAIN), "left_anti")
        upsert(
            draft, "sightings", new_rows, GRAIN, _TRACK_LAYOUT, lambda df: df.distinct()
        )
        delta = diff_counts(
            chart_key,
            compute_counts(existing),
            compute_counts(existing.unionByName(incoming)),
        )
    upsert(draft, "daily_overlap", delta, chart_key, _MARKET_LAYOUT, merge_counts)


def track_reach(draft: Draft, batch: DataFrame) -> None:
    """Update `track_reach`: each track's market count, chart days, peak rank and debuts.

    It is aggregated from `track_months`, which stores a month's chart days in a market as a
    bitmask, so duplicate rows have no effect. Tracks are partitioned by the month in which they
    last charted, so a batch does not rewrite months whose tracks have all left the charts.
    """
    key = [*TRACK_MARKET_KEY, "month"]
    min_max_aggs = [
        F.min("peak_rank").alias("peak_rank"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(F.bit_or("days").alias("days"), *min_max_aggs)

    def aggregate_by_track(track_months: DataFrame) -> DataFrame:
        global_date = F.when(F.col("market") == GLOBAL_MARKET, F.col("first_date"))
        return (
            track_months.groupBy(*TRACK_MARKET_KEY)
            .agg(F.sum(F.bit_count("days")).alias("n_days"), *min_max_aggs)
            .groupBy("track_id")
            .agg(
                F.count("*").alias("n_markets"),
                F.sum("n_days").alias("n_market_days"),
                *min_max_aggs,
                F.min_by("market", F.struct("first_date", "market")).alias(
                    "first_market"
                ),
                F.min(global_date).alias("global_debut"),
                month_key(F.max("last_date")).alias("month"),
            )
        )

    day = F.col("snapshot_date")
    incoming = _select_ranked_entries(batch).withColumnRenamed(
        "daily_rank", "peak_rank"
    )
    incoming = incoming.withColumns(
        {"days": day_bit(F.dayofmonth(day)), "first_date": day, "last_date": day}
    )
    upsert(draft, "track_months", incoming, key, _TRACK_LAYOUT, aggregate_by_month)
    if "track_reach" not in draft:
        layout = _TRACK_LAYOUT.sized_for(draft.spark, draft.row_count("track_months"))
        draft.replace("track_reach", aggregate_by_track(draft["track_months"]), layout)
        return
    track_ids = KeySet(incoming.select("track_id"))
    existing = materialize(draft.rows_with("track_reach", "track_id", track_ids))
    debuts = incoming.select("first_date").union(existing.select("first_date"))
    earliest_month = debuts.agg(month_key(F.min("first_date"))).first()[0]
    history = draft.rows_with("track_months", "track_id", track_ids, spread_by="market")
    recomputed = aggregate_by_track(history.where(F.col("month") >= earliest_month))
    replace_rows(draft, "track_reach", existing, recomputed, ["track_id"])


def chart_runs(draft: Draft, batch: DataFrame) -> None:
    """Update `chart_runs`: each track's runs of consecutive chart days in a market.

    A late-arriving day can merge two runs. Runs are partitioned by the month in which they end.
    Months that end more than a day before the batch's earliest date cannot change and are pruned,
    as are buckets with none of the batch's tracks. Only partitions with changed runs are rewritten.
    """
    day = F.col("snapshot_date")
    by_day = _select_ranked_entries(batch).groupBy(
        *TRACK_MARKET_KEY, day.alias("start_date"), day.alias("end_date")
    )
    runs = _merge_contiguous_runs(by_day.agg(F.min("daily_rank").alias("best_rank")))
    if "chart_runs" not in draft:
        draft.replace(
            "chart_runs", runs, _TRACK_LAYOUT.sized_for(draft.spark, batch.count())
        )
        return
    runs, metrics = materialize_with_metrics(
        runs, eve=month_key(F.date_sub(F.min("start_date"), 1))
    )
    if metrics["eve"] is not None:
        track_ids = KeySet(runs.select("track_id"))
        stored = draft.rows_with(
            "chart_runs", "track_id", track_ids, spread_by="market"
        )
        recent = stored.where(F.col("month") >= metrics["eve"])
        existing = materialize(recent.join(runs, list(TRACK_MARKET_KEY), "left_semi"))
        merged = _merge_contiguous_runs(existing.unionByName(runs))
        replace_rows(
            draft, "chart_runs", existing, merged, [*TRACK_MARKET_KEY, "start_date"]
        )


UPDATES = {
    update.__name__: update
    for update in (clean_entries, weekly_points, daily_overlap, track_reach, chart_runs)
}


def _select_ranked_entries(batch: DataFrame) -> DataFrame:
    ranked = filter_complete_rows(batch).where(~out_of_range("daily_rank"))
    return ranked.select(
        *GRAIN, "daily_rank", month_key("snapshot_date").alias("month")
    )


def _merge_contiguous_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs for each track and market."""
    window = Window.partitionBy(*TRACK_MARKET_KEY).orderBy("start_date")
    max_previous_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_gap", F.datediff("start_date", max_previous_end) > 1)
        .withColumn("run_no", F.count_if("after_gap").over(window))
        .groupBy(*TRACK_MARKET_KEY, "run_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            (F.datediff(F.max("end_date"), F.min("start_date")) + 1).alias("n_days"),
            F.min("best_rank").alias("best_rank"),
            month_key(F.max("end_date")).alias("month"),
        )
        .drop("run_no")
    )
