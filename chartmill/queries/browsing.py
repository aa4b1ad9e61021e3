"""Detail and search queries for tracks, titles and artists."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.analytics import artists, titles
from chartmill.plans import searching
from chartmill.plans.warehouse import Warehouse
from chartmill.queries.common import load_feed_charts, create_star_store
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import StoreSnapshot


def track_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the details of every charted track."""
    return titles.track_detail(load_feed_charts(spark, folder))


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's daily rank per market, alongside its global rank."""
    return titles.rank_history(load_feed_charts(spark, folder))


def title_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the markets in which each title charted."""
    return titles.title_markets(load_feed_charts(spark, folder))


def search_titles(spark: SparkSession, folder: str, text: str = "ka") -> DataFrame:
    """Return the 15 longest-charting titles that contain `text`."""
    return titles.search_titles(load_feed_charts(spark, folder), text)


def search_artists(spark: SparkSession, folder: str, text: str = "ka") -> DataFrame:
    """Return the first 15 artists whose name contains `text`."""
    return artists.search_artists(load_feed_charts(spark, folder), text)


def serve_title_page(
    spark: SparkSession,
    folder: str,
    title: str | None = None,
    preferred_market: str = "NA",
    year: int = 2024,
) -> DataFrame:
    """Write the star schema and query a title's page, defaulting to the top result for "ka"."""
    charts = Warehouse(
        create_star_store(Inputs(spark, folder), with_genres=False).current()
    )
    if title is None:
        top_match = titles.search_titles(charts, "ka", k=1).first()
        if top_match is None:
            return titles.title_page(charts, "").limit(0)
        title = top_match.title
    return titles.title_page(charts, title, preferred_market, year)


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema, index titles and artists, and return the name count per n-gram."""
    return searching.count_ngram_frequencies(_build_indexed_star(spark, folder))


def search_indexed_titles(
    spark: SparkSession, folder: str, text: str = "ka"
) -> DataFrame:
    """Write the star schema and its search index, then use them to search titles."""
    return titles.search_titles(Warehouse(_build_indexed_star(spark, folder)), text)


def artist_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's charted titles, longest-charting first."""
    return artists.artist_titles(load_feed_charts(spark, folder))


def artist_weighted_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart points per artist and year, splitting points among collaborators."""
    return artists.artist_weighted_points(load_feed_charts(spark, folder))


def artist_collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of artists linked by shared tracks."""
    return artists.collaboration_groups(load_feed_charts(spark, folder))


def _build_indexed_star(spark: SparkSession, folder: str) -> StoreSnapshot:
    return searching.build_search_index(
        create_star_store(Inputs(spark, folder), with_genres=False)
    )
