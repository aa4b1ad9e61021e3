"""Assign genres to tracks and artists from external sources, and propagate them between the two.

A labelled table has a `genre` column and a `source` column recording its provenance. The labelling
functions add both columns if they are missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.ids import content_hash_id
from chartmill.model import OTHER_GENRE
from chartmill.operators.catalogue import vote_artist_genres
from chartmill.operators.joining import salted_join
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.lookups import get_latest_logged_genres


def with_missing_string_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add any missing `columns` as null string columns."""
    missing_columns = [column for column in columns if column not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))


def _apply_labels(
    df: DataFrame, join_key: str, labels: DataFrame, source: str, overwrite: bool
) -> DataFrame:
    """Update matching rows with the columns from `labels`, ignoring labels with a null genre."""
    labels = labels.where(F.isnotnull("genre")).withColumn("source", F.lit(source))
    columns = [column for column in labels.columns if column != join_key]
    candidates = labels.select(join_key, F.struct(*columns).alias("_offer"))
    should_update = (
        F.isnotnull("_offer")
        if overwrite
        else F.isnotnull("_offer") & F.isnull("genre")
    )
    updates = {
        c: F.when(should_update, F.col("_offer")[c]).otherwise(F.col(c))
        for c in columns
    }
    joined = with_missing_string_columns(df, *columns).join(
        candidates, join_key, "left"
    )
    return joined.withColumns(updates).drop("_offer")


def most_common_genre() -> Column:
    """Return an aggregate for the most frequent genre, breaking ties by code-point order.

    The aggregation buffer holds one counter per genre, regardless of an artist's track count.
    """
    return F.mode("genre", deterministic=True)


def label_tracks_from_catalogue(
    tracks: DataFrame, classified_tracks: DataFrame
) -> DataFrame:
    """Overwrite track genres with catalogue genres, matching on track ID."""
    labels = classified_tracks.select("track_id", "genre")
    return _apply_labels(tracks, "track_id", labels, "catalogue", overwrite=True)


def label_artists_from_catalogue(
    artists: DataFrame, classified_tracks: DataFrame
) -> DataFrame:
    """Overwrite artist genres with catalogue genres, matching on exact artist name."""
    labels = vote_artist_genres(classified_tracks).select(
        content_hash_id("artist").alias("artist_id"), "genre"
    )
    return _apply_labels(artists, "artist_id", labels, "catalogue", overwrite=True)


def label_artists_from_log(artists: DataFrame, lookup_log: DataFrame) -> DataFrame:
    """Overwrite artist genres with the latest genres found in the lookup log."""
    return _apply_labels(
        artists,
        "artist_id",
        get_latest_logged_genres(lookup_log),
        "lookup",
        overwrite=True,
    )


def fill_artists_from_tracks(
    artists: DataFrame, credits: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Fill each missing artist genre with the most frequent genre among the artist's tracks.

    Track genres inherited from an artist are excluded so that reruns do not propagate them further.
    """
    has_own_genre = F.isnotnull("genre") & ~F.col("source").eqNullSafe("artist")
    tracks = with_missing_string_columns(tracks, "genre", "source")
    track_genres = tracks.where(has_own_genre).select("track_id", "genre")
    genres_by_artist = credits.join(track_genres, "track_id").groupBy("artist_id")
    labels = genres_by_artist.agg(most_common_genre().alias("genre"))
    return _apply_labels(artists, "artist_id", labels, "tracks", overwrite=False)


def fill_tracks_from_artists(
    tracks: DataFrame, credits: DataFrame, artists: DataFrame
) -> DataFrame:
    """Fill missing track genres from the first credited artist with a genre, recorded in `donor`."""
    artist_genres = (
        with_missing_string_columns(artists, "genre")
        .select("artist_id", "genre")
        .dropna()
    )
    candidate = F.struct("genre", F.col("artist_name").alias("donor"))
    labels = (
        salted_join(credits, artist_genres, "artist_id", spread_by="track_id")
        .groupBy("track_id")
        .agg(F.min_by(candidate, "credit_pos").alias("lead"))
        .select("track_id", "lead.*")
    )
    return _apply_labels(tracks, "track_id", labels, "artist", overwrite=False)


def with_macro_genre(df: DataFrame, key_column: str, rules: KeywordRules) -> DataFrame:
    """Roll `genre` up to `macro_genre`: Other if no `macro` rule matches, null if `genre` is null."""
    labelled = rules.label(
        df, key_column, F.array(F.lower("genre")), "macro", into="macro_genre"
    )
    fallback = F.when(F.isnotnull("genre"), OTHER_GENRE)
    return labelled.withColumn("macro_genre", F.coalesce("macro_genre", fallback))
