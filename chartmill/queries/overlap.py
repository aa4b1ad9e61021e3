"""Queries on the overlap between local market charts and the global chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartmill.analytics import head_to_head, overlap
from chartmill.operators.cleaning import CleanFeed
from chartmill.operators.sketches import roll_up_overlap
from chartmill.plans.serving import store_overlap_summaries
from chartmill.queries.common import load_feed_charts, create_temp_store
from chartmill.sources.inputs import Inputs


def market_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline metric: the share of each market's tracks that ever charted globally."""
    return overlap.market_overlap(load_feed_charts(spark, folder))


def listed_market_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overlap of every market in the metadata, including those without a chart."""
    charts = load_feed_charts(spark, folder)
    return overlap.listed_overlap(
        charts, charts.market_meta.select("market", "country_name")
    )


def compare_markets(
    spark: SparkSession,
    folder: str,
    compared_with: str = "NA",
    markets: Sequence[str] = (),
) -> DataFrame:
    """Compare all or selected markets with one market on overlap, local hits and shared tracks."""
    return head_to_head.compare_markets(
        load_feed_charts(spark, folder), compared_with, markets
    )


def overlap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return overlap with the same year's global chart, per market and pooled across markets."""
    return overlap.overlap_trend(load_feed_charts(spark, folder))


def overlap_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean market overlap per continent and worldwide."""
    return overlap.overlap_by_continent(market_overlap(spark, folder))


def overlap_trend_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each market as converging, diverging or stable relative to the global chart."""
    return overlap.trend_verdict(overlap_trend(spark, folder))


def overlap_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bottom seven and top seven markets by overlap with the global chart."""
    return overlap.overlap_extremes(market_overlap(spark, folder))


def local_exclusives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's five longest-charting titles that never charted globally."""
    return overlap.local_exclusives(load_feed_charts(spark, folder))


def divergence_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from continent to market to the six local hits that distinguish each market."""
    return overlap.divergence_drilldown(load_feed_charts(spark, folder))


def global_hit_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days by which each market leads or lags the global chart."""
    return overlap.global_hit_lag(load_feed_charts(spark, folder))


def similar_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's five nearest neighbours by charted tracks."""
    return overlap.similar_markets(load_feed_charts(spark, folder))


def approx_overlap_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly overlap per market, per continent and worldwide from stored sketches."""
    inputs = Inputs(spark, folder)
    summaries = store_overlap_summaries(
        CleanFeed(inputs.feed).entries, create_temp_store(spark)
    )
    return roll_up_overlap(summaries, inputs.market_meta)
