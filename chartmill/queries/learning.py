"""Machine learning queries: prediction, imputation and clustering on chart data."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.learning import audio, breakout, genre, tastes
from chartmill.model import MOVEMENT_COLUMNS
from chartmill.operators.cleaning import CleanFeed, extract_tracks
from chartmill.queries.common import (
    load_feed_charts,
    load_raw_feed,
    load_derived_tables,
)


def learn_track_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre for every track with audio features, training on catalogue labels."""
    derived = load_derived_tables(spark, folder)
    known_genres = derived.catalogue
    return genre.learn_track_genre(
        extract_tracks(derived.clean.first_rows), known_genres
    )


def learn_top_ten_breakout(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a new entry reaches its market's top ten within four weeks."""
    cleaned_feed = CleanFeed(load_raw_feed(spark, folder), keep=MOVEMENT_COLUMNS)
    return breakout.learn_top_ten_breakout(cleaned_feed.credited_entries)


def learn_missing_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Impute danceability, energy and valence from a track's artists, album, genre and markets."""
    derived = load_derived_tables(spark, folder)
    genres = derived.catalogue
    cleaned_feed = derived.clean
    tracks = extract_tracks(cleaned_feed.first_rows)
    return audio.learn_missing_audio(
        tracks,
        artist=cleaned_feed.credits.select("track_id", "artist_id"),
        album=tracks.select("track_id", "album_id"),
        genre=genres.select("track_id", "genre"),
        market=cleaned_feed.rows.select("track_id", "market").distinct(),
    )


def cluster_market_tastes(spark: SparkSession, folder: str) -> DataFrame:
    """Group markets into four clusters by the audio profile of their charts, ignoring geography."""
    return tastes.cluster_market_tastes(load_feed_charts(spark, folder))
