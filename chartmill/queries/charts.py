"""Title rankings by week, year and genre, and the aggregates and summaries built on them."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.analytics import best_titles, briefs, cubes, rankings
from chartmill.model import GLOBAL_MARKET
from chartmill.plans import serving
from chartmill.queries.common import load_feed_charts, create_temp_store
from chartmill.sources.store import Store


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's weekly chart with popularity, peak rank and audio features per title."""
    return rankings.weekly_chart(load_feed_charts(spark, folder))


def weekly_genre_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly chart for each market and macro genre."""
    chart = rankings.weekly_chart(load_feed_charts(spark, folder), by_genre=True)
    return chart.drop("peak_rank", "avg_danceability", "avg_energy", "avg_valence")


def yearly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 titles per market and year."""
    return rankings.yearly_chart(load_feed_charts(spark, folder))


def yearly_genre_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 titles per market, year and macro genre."""
    return rankings.yearly_chart(load_feed_charts(spark, folder), by_genre=True)


def worldwide_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 titles per year across all markets."""
    return rankings.worldwide_chart(load_feed_charts(spark, folder))


def worldwide_genre_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 titles per year and macro genre across all markets."""
    return rankings.worldwide_chart(load_feed_charts(spark, folder), by_genre=True)


def universal_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 titles on the global chart that reached the most markets."""
    return rankings.universal_hits(load_feed_charts(spark, folder))


def weighted_chart(
    spark: SparkSession, folder: str, local_weight: int = 50, global_weight: int = 50
) -> DataFrame:
    """Re-rank each market's weekly chart by weighting local rank and worldwide popularity."""
    return rankings.weighted_chart(
        load_feed_charts(spark, folder), local_weight, global_weight
    )


def popular_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 400 most popular combinations of title and audio features."""
    return rankings.popular_tracks(load_feed_charts(spark, folder))


def market_brief(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each market's weekly chart: size, mood, energy and top 3 titles."""
    return briefs.market_briefs(weekly_chart(spark, folder))


def market_narratives(
    spark: SparkSession, folder: str, store: str | None = None, genre: str | None = None
) -> DataFrame:
    """Generate narratives per market and week, standalone and compared with the global chart.

    Pass a `store` path to cache the narratives; later calls reuse them if the facts are unchanged.
    """
    cache_store = Store(spark, store) if store else create_temp_store(spark)
    return serving.narrate_markets(
        load_feed_charts(spark, folder).where(genre=genre), cache_store
    )


def compare_genre_scenes(
    spark: SparkSession,
    folder: str,
    compared_with: str = GLOBAL_MARKET,
    macro_genre: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Compare each market to a baseline market by week and macro genre, as metrics and narratives.

    Pass a `store` path to cache the narratives; later calls reuse those that are still valid.
    """
    cache_store = Store(spark, store) if store else create_temp_store(spark)
    return serving.narrate_genre_scenes(
        load_feed_charts(spark, folder), cache_store, compared_with, macro_genre
    )


def weekly_market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rank and mood per market and week."""
    return cubes.weekly_market_stats(load_feed_charts(spark, folder))


def weekly_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the aggregate by week, market and track."""
    return serving.store_weekly_cube(
        load_feed_charts(spark, folder), create_temp_store(spark)
    )


def weekly_cube_slice(
    spark: SparkSession, folder: str, year: int = 2024, week: int = 1
) -> DataFrame:
    """Write the weekly aggregate and read one week from it."""
    return cubes.cube_slice(weekly_cube(spark, folder), year, week)


def points_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate chart points by continent, season, mood and release decade, with all subtotals."""
    return cubes.points_cube(load_feed_charts(spark, folder))


def market_best_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time top 5 titles by rank per market."""
    return best_titles.market_best_titles(load_feed_charts(spark, folder))


def genre_week_best_titles(
    spark: SparkSession, folder: str, genre: str = "Hip-Hop"
) -> DataFrame:
    """Return the top 5 titles by rank per market and week for one macro genre."""
    return best_titles.genre_week_best_titles(load_feed_charts(spark, folder), genre)


def week_best_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 titles by rank per market and week, including the global chart."""
    return best_titles.week_best_titles(load_feed_charts(spark, folder))


def income_group_best_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 titles by rank per income group and week."""
    return best_titles.income_group_best_titles(load_feed_charts(spark, folder))
