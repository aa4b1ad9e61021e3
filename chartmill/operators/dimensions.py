"""Build the star schema's six dimensions and the bridge table from facts to artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.dates import date_key, decade, season
from chartmill.functions.ids import content_hash_id
from chartmill.functions.measures import feature_band, credit_weight
from chartmill.functions.text import join_names, unjoin_names
from chartmill.model import MARKET_ATTRIBUTES, SOUND_FEATURES, UNKNOWN
from chartmill.operators.combining import union_with_label
from chartmill.operators.genres import with_macro_genre
from chartmill.operators.keys import SurrogateKeys
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.ranking import with_row_number


def dim_date(df: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct snapshot dates, without filling gaps.

    `week` is the ISO week but `year` is the calendar year, so late December dates can have week 1
    without `year` advancing. `iso_year` is the year that the week belongs to.
    """
    snapshot_date = F.col("snapshot_date")
    return (
        df.select(snapshot_date)
        .distinct()
        .select(
            date_key(snapshot_date).alias("date_key"),
            snapshot_date,
            F.year(snapshot_date).alias("year"),
            F.quarter(snapshot_date).alias("quarter"),
            F.month(snapshot_date).alias("month"),
            F.weekofyear(snapshot_date).alias("week"),
            F.extract(F.lit("YEAROFWEEK"), snapshot_date).alias("iso_year"),
            (F.weekday(snapshot_date) + 1).alias("day_of_week"),
            season(snapshot_date).alias("season"),
        )
    )


def with_market_attributes(
    df: DataFrame, market_meta: DataFrame, *attributes: str
) -> DataFrame:
    """Join market attributes, defaulting the name to the market code and continent to Unknown."""
    defaults = {"country_name": F.col("market"), "continent": F.lit(UNKNOWN)}
    joined = df.join(market_meta.select("market", *attributes), "market", "left")
    return joined.withColumns(
        {
            name: F.coalesce(name, value)
            for name, value in defaults.items()
            if name in attributes
        }
    )


def dim_market(df: DataFrame, market_meta: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Build the market dimension from the distinct markets, with attributes and display order."""
    markets = df.select("market").distinct()
    markets = with_market_attributes(markets, market_meta, *MARKET_ATTRIBUTES)
    markets = with_row_number(markets, by=[], order=["country_name", "market"])
    return markets.select(keys.of("market").alias("country_key"), "*")


def dim_genre(
    tracks: DataFrame, artists: DataFrame, rules: KeywordRules, keys: SurrogateKeys
) -> DataFrame:
    """Build the genre dimension from track and artist genres, including their macro genres."""
    genre_usages = union_with_label(
        "kind", {"track": tracks.select("genre"), "artist": artists.select("genre")}
    )
    genre_counts = (
        genre_usages.where(F.isnotnull("genre"))
        .groupBy("genre")
        .agg(
            F.count_if(F.col("kind") == "track").alias("n_tracks"),
            F.count_if(F.col("kind") == "artist").alias("n_artists"),
        )
    )
    return build_dim_genre_from_counts(genre_counts, rules, keys)


def build_dim_genre_from_counts(
    genre_counts: DataFrame, rules: KeywordRules, keys: SurrogateKeys
) -> DataFrame:
    """Build the genre dimension from `n_tracks` and `n_artists` counts per `genre`."""
    return with_macro_genre(genre_counts, "genre", rules).select(
        keys.of("genre").alias("genre_key"),
        F.col("genre").alias("genre_name"),
        "macro_genre",
        "n_tracks",
        "n_artists",
    )


def dim_track(tracks: DataFrame, keys: SurrogateKeys, *extra_columns: str) -> DataFrame:
    """Build the track dimension with feature bands and `extra_columns`. Mood is the valence band."""
    return tracks.select(
        keys.of("track_id").alias("track_key"),
        "track_id",
        "name",
        "duration_ms",
        "is_explicit",
        *SOUND_FEATURES,
        feature_band("valence").alias("mood_band"),
        feature_band("energy").alias("energy_band"),
        feature_band("valence").alias("valence_band"),
        "genre",
        keys.of("genre").alias("genre_key"),
        *extra_columns,
    )


def dim_artist(
    artists: DataFrame, rules: KeywordRules, keys: SurrogateKeys
) -> DataFrame:
    """Build the artist dimension, which references the same genre dimension as tracks."""
    return with_macro_genre(artists, "artist_id", rules).select(
        keys.of("artist_id").alias("artist_key"),
        "artist_id",
        "name",
        F.col("genre").alias("genre_raw"),
        "macro_genre",
        keys.of("genre").alias("genre_key"),
    )


def dim_album(albums: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Build the album dimension with its own time hierarchy: release date, year and decade."""
    return albums.select(
        keys.of("album_id").alias("album_key"),
        "album_id",
        "name",
        "release_date",
        F.year("release_date").alias("release_year"),
        decade("release_date").alias("release_decade"),
    )


def line_ups(credits: DataFrame) -> DataFrame:
    """Aggregate `artist_names` per track. Size is bounded because they came from a single field."""
    artist_names = join_names(F.collect_list("artist_name"))
    return credits.groupBy("track_id").agg(artist_names.alias("artist_names"))


def artist_bridge(track_artist_names: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Build one bridge row per artist group and member. Tracks with the same artists share a group.

    Multiply a measure by `weight_factor` to allocate it across the members, so that summing over
    artists does not double-count collaborations.
    """
    members = unjoin_names("artist_names")
    return (
        track_artist_names.groupBy("artist_names")
        .agg(F.count("*").alias("n_tracks"))
        .withColumn("artist_group_key", keys.of("artist_names"))
        .withColumn("weight_factor", credit_weight(F.size(members)))
        .withColumn("artist_name", F.explode(members))
        .withColumn("artist_id", content_hash_id("artist_name"))
        .withColumn("artist_key", keys.of("artist_id"))
    )
