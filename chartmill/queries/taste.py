"""Queries on the genres and audio features of charting tracks."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.analytics import genres, sound
from chartmill.queries.common import load_feed_charts


def genre_share_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each macro genre's share of chart entries per continent."""
    return genres.genre_share_by_continent(load_feed_charts(spark, folder))


def genre_share_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot genre shares to one row per continent and one column per macro genre."""
    return genres.genre_share_matrix(genre_share_by_continent(spark, folder))


def top_artist_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight genres with the most charting artists."""
    return genres.top_artist_genres(load_feed_charts(spark, folder))


def audio_profile_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return audio feature profiles by continent, language and income group."""
    return sound.profiles_by_region(load_feed_charts(spark, folder))


def market_vs_global_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each market's mood, energy, danceability and explicit share with the global chart."""
    return sound.market_vs_global(load_feed_charts(spark, folder))


def hits_vs_all_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the audio features of top-ten entries with those of all tracks."""
    return sound.hits_vs_all_tracks(load_feed_charts(spark, folder))


def duration_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean track duration by chart tier, to show whether bigger hits are shorter."""
    return sound.duration_by_tier(load_feed_charts(spark, folder))
