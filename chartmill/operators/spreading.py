"""Iterative genre label propagation between tracks and artists, run until convergence."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.combining import union_tables
from chartmill.operators.genres import most_common_genre
from chartmill.operators.joining import salted_join
from chartmill.scratch import materialize

_LAYERS_PER_UNION = 16


def propagate_genres(tracks: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each track's final genre and the `round_no` that assigned it (0 if already labelled).

    The artists of unlabelled tracks must be unlabelled, as they are after the third genre pass. In
    each round, these artists get the most common genre of their labelled tracks, then unlabelled
    tracks get the genre of their first-credited labelled artist. Labels are never overwritten.

    This is a breadth-first search. A layer's neighbours are in the previous or the next layer, so
    each round needs only the last two layers and writes only the new ones.
    """
    tracks = materialize(tracks.select("track_id", "genre"))
    unlabelled = tracks.where(F.isnull("genre"))
    pending_credits = materialize(credits.join(unlabelled, "track_id", "left_semi"))

    frontier_tracks = tracks.where(F.isnotnull("genre"))
    pending_artists = pending_credits.select("artist_id").distinct()
    artists = _majority_genre_per_artist(frontier_tracks, credits).join(
        pending_artists, "artist_id", "left_semi"
    )
    layers = [frontier_tracks.withColumn("round_no", F.lit(0))]
    for round_no in count(1):
        artists = materialize(artists)
        if artists.isEmpty():
            return tracks.select("track_id").join(
                union_tables(layers), "track_id", "left"
            )
        frontier_tracks = materialize(
            salted_join(pending_credits, artists, "artist_id", spread_by="track_id")
            .join(frontier_tracks, "track_id", "left_anti")
            .groupBy("track_id")
            .agg(F.min_by("genre", "credit_pos").alias("genre"))
        )
        artists = _majority_genre_per_artist(frontier_tracks, pending_credits).join(
            artists, "artist_id", "left_anti"
        )
        layers.append(frontier_tracks.withColumn("round_no", F.lit(round_no)))
        if len(layers) > _LAYERS_PER_UNION:
            layers = [materialize(union_tables(layers))]


def _majority_genre_per_artist(tracks: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each artist's most common genre across the given tracks."""
    by_artist = credits.join(tracks, "track_id").groupBy("artist_id")
    return by_artist.agg(most_common_genre().alias("genre"))
