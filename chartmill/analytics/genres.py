"""Genre distribution by continent and by artist count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.numbers import rounded_percent
from chartmill.model import OTHER_GENRE
from chartmill.operators.ranking import top_k_per_group

# Maps each standard macro genre to its column name in `genre_share_matrix`.
MACRO_GENRE_COLUMNS = {
    "Hip-Hop/Rap": "hip_hop_rap",
    "Pop/R&B": "pop_rnb",
    "Rock/Metal": "rock_metal",
    "Electronic/Dance": "electronic_dance",
    "Jazz/Blues": "jazz_blues",
    "Classical": "classical",
    "Country/Folk": "country_folk",
    "Latin/World": "latin_world",
}


def genre_share_by_continent(charts: Charts) -> DataFrame:
    """Compute each macro genre's share of a continent's facts, excluding Other and missing genres."""
    continent_total = F.sum("n_facts").over(Window.partitionBy("continent"))
    return (
        charts.with_market(charts.local_facts, "continent")
        .groupBy("track_id", "continent")
        .agg(F.count("*").alias("n_facts"))
        .join(
            charts.track_genres.where(F.col("macro_genre") != OTHER_GENRE), "track_id"
        )
        .groupBy("continent", "macro_genre")
        .agg(F.sum("n_facts").alias("n_facts"))
        .withColumn("share_pct", rounded_percent("n_facts", continent_total))
    )


def genre_share_matrix(
    shares: DataFrame, columns: Mapping[str, str] = MACRO_GENRE_COLUMNS
) -> DataFrame:
    """Pivot `genre_share_by_continent` to one row per continent and one column per macro genre."""
    pivot_aggs = [
        F.max(F.when(F.col("macro_genre") == genre, F.col("share_pct"))).alias(name)
        for genre, name in columns.items()
    ]
    return shares.groupBy("continent").agg(*pivot_aggs)


def top_artist_genres(charts: Charts, k: int = 8) -> DataFrame:
    """Return the k genres with the most artists, excluding those whose macro genre is Other."""
    classified_artists = charts.artist_genres.where(F.col("macro_genre") != OTHER_GENRE)
    counts = classified_artists.groupBy("genre").agg(F.count("*").alias("n_artists"))
    return top_k_per_group(counts, k, [F.desc("n_artists"), "genre"]).select(
        "position", "genre", "n_artists"
    )
