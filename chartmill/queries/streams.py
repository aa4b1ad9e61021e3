"""Snapshots of the streaming tables after all available feed data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.queries.common import create_temp_store
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import StoreSnapshot
from chartmill.streaming import updates
from chartmill.streaming.feed import UpdateFn, catch_up, read_feed_stream


def stream_clean_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row per track, market and day, with its version count."""
    return _run_stream_update(spark, folder, updates.clean_entries)[
        "clean_entries"
    ].drop("month")


def stream_weekly_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly chart points per market and track, with corrections applied."""
    return _run_stream_update(spark, folder, updates.weekly_points)[
        "weekly_points"
    ].drop("month")


def stream_daily_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's overlap with the same day's global chart."""
    return _run_stream_update(spark, folder, updates.daily_overlap)[
        "daily_overlap"
    ].drop("month")


def stream_track_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's markets, chart days, peak rank and debuts."""
    return _run_stream_update(spark, folder, updates.track_reach)["track_reach"].drop(
        "month"
    )


def stream_chart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of consecutive chart days per track and market."""
    return _run_stream_update(spark, folder, updates.chart_runs)["chart_runs"].drop(
        "month"
    )


def _run_stream_update(
    spark: SparkSession, folder: str, update: UpdateFn
) -> StoreSnapshot:
    stream = read_feed_stream(
        spark, Inputs(spark, folder).locate("chart_feed", ".parquet")
    )
    return catch_up(stream, create_temp_store(spark), update)
