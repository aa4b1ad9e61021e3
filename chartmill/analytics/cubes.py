"""Weekly fact aggregates and a cube of chart points with all subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.dates import decade, season
from chartmill.functions.measures import feature_band
from chartmill.functions.numbers import feature_mean
from chartmill.model import MARKET_WEEK_KEY, SOUND_FEATURES, UNKNOWN
from chartmill.operators.combining import with_subtotals


def weekly_market_stats(charts: Charts) -> DataFrame:
    """Compute mean rank and valence per week and market name, merging markets that share a name."""
    track_stats = charts.facts.groupBy("track_id", *MARKET_WEEK_KEY).agg(
        F.count("*").alias("n"), F.sum("daily_rank").alias("sum_rank")
    )
    return (
        charts.with_market(
            track_stats.join(charts.tracks("valence"), "track_id"), "country_name"
        )
        .groupBy("year", "week", "country_name")
        .agg(
            F.sum("n").alias("n_facts"),
            (F.sum("sum_rank") / F.sum("n")).alias("avg_rank"),
            feature_mean("valence", "n").alias("avg_valence"),
        )
    )


def weekly_cube(charts: Charts) -> DataFrame:
    """Pre-aggregate the facts to one row per week, market and track for fast dashboard reads."""
    track_stats = charts.facts.groupBy("track_id", *MARKET_WEEK_KEY).agg(
        F.count("*").alias("total_presence"),
        F.min("peak_rank").alias("min_peak_rank"),
        F.avg("daily_rank").alias("avg_rank"),
        F.avg("popularity").alias("avg_popularity"),
    )
    enriched = track_stats.join(charts.tracks("title", *SOUND_FEATURES), "track_id")
    return charts.with_market(enriched, "country_name", "continent").select(
        "year",
        "week",
        "market",
        "country_name",
        "continent",
        "track_id",
        "title",
        "total_presence",
        "min_peak_rank",
        "avg_rank",
        "avg_popularity",
        *[F.col(name).cast("double").alias(f"avg_{name}") for name in SOUND_FEATURES],
    )


def cube_slice(cube: DataFrame, year: int, week: int) -> DataFrame:
    """Filter `weekly_cube` to one week.

    To compute a market's mean rank, weight `avg_rank` by `total_presence`.
    """
    return cube.where((F.col("year") == year) & (F.col("week") == week)).select(
        "market",
        "track_id",
        "country_name",
        "total_presence",
        "avg_rank",
        "avg_valence",
    )


def points_cube(charts: Charts) -> DataFrame:
    """Cube fact counts, points and distinct tracks by continent, season, mood and release decade.

    Rolled-up dimensions are labeled ALL. Each track has exactly one mood and one decade, so even
    distinct track counts are additive along those two. Only continent and season therefore need
    cubing at track grain, which expands each row into four instead of sixteen.
    """

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    tracks = charts.tracks("valence", "album_release_date").select(
        "track_id",
        F.coalesce(feature_band("valence"), F.lit(UNKNOWN)).alias("mood_band"),
        F.coalesce(decade("album_release_date"), F.lit(UNKNOWN)).alias(
            "release_decade"
        ),
    )
    track_stats = (
        charts.with_market(charts.local_facts, "continent")
        .groupBy("track_id", "continent", season("snapshot_date").alias("season"))
        .agg(F.count("*").alias("n_facts"), F.sum("performance_score").alias("points"))
    )
    dimensions = ["continent", "season", "mood_band", "release_decade"]
    partial_cube = (
        with_subtotals(track_stats, "continent", "season")
        .groupBy("track_id", "continent", "season")
        .agg(*sum_columns("n_facts", "points"))
        .join(tracks, "track_id")
        .groupBy(dimensions)
        .agg(*sum_columns("n_facts", "points"), F.count("*").alias("n_tracks"))
    )
    return (
        with_subtotals(partial_cube, "mood_band", "release_decade")
        .groupBy(dimensions)
        .agg(*sum_columns("n_facts", "points", "n_tracks"))
    )
