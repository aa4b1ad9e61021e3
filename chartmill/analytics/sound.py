"""Audio feature profiles by market, region and rank tier.

Each track is weighted by its number of fact rows. Facts are counted per track first and the counts
are used as weights, which avoids joining the audio features to individual fact rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.numbers import feature_mean, sum_or_zero, weighted_mean
from chartmill.model import GLOBAL_MARKET, SOUND_FEATURES, TOP_TEN
from chartmill.operators.combining import aggregate_each
from chartmill.operators.ranking import with_row_number

PROFILE_FEATURES = ("valence", "energy", "danceability")
NOT_AVAILABLE = "N/A"
RANK_TIERS = {"rank_11_30": (11, 30), "rank_1_10": (1, TOP_TEN)}


def _explicit_share(weight: Column | str) -> Column:
    return weighted_mean(F.col("is_explicit").cast("int"), weight)


def _profile_aggregates() -> list[Column]:
    return [
        feature_mean(name, "n_facts").alias(f"avg_{name}") for name in PROFILE_FEATURES
    ]


def _get_market_tracks(charts: Charts, facts_df: DataFrame) -> DataFrame:
    counts_df = facts_df.groupBy("track_id", "market").agg(
        F.count("*").alias("n_facts")
    )
    return counts_df.join(charts.tracks(*SOUND_FEATURES, "is_explicit"), "track_id")


def market_profiles(charts: Charts) -> DataFrame:
    """Return mean valence, energy and danceability per market, excluding the global chart."""
    return (
        _get_market_tracks(charts, charts.local_facts)
        .groupBy("market")
        .agg(*_profile_aggregates())
    )


def profiles_by_region(
    charts: Charts, n_languages: int = 10, include_global: bool = True
) -> DataFrame:
    """Return mean audio features by continent, income group and language, ranked by valence.

    Only the `n_languages` languages with the highest valence are kept. With `include_global`, the
    global chart counts towards the language and income group in its market metadata.
    """
    dimensions = ["continent", "language", "income_group"]
    facts_df = charts.facts if include_global else charts.local_facts
    tracks_df = charts.with_market(_get_market_tracks(charts, facts_df), *dimensions)
    profiles_df = (
        tracks_df.unpivot(
            ["n_facts", *PROFILE_FEATURES], dimensions, "dimension", "member"
        )
        .where((F.col("dimension") == "continent") | (F.col("member") != NOT_AVAILABLE))
        .groupBy("dimension", "member")
        .agg(*_profile_aggregates())
    )
    return (
        with_row_number(
            profiles_df, ["dimension"], [F.desc_nulls_last("avg_valence"), "member"]
        )
        .where((F.col("dimension") != "language") | (F.col("position") <= n_languages))
        .select("dimension", "member", "position", *profiles_df.columns[2:])
    )


def market_vs_global(charts: Charts) -> DataFrame:
    """Compare each market's mean audio features and explicit share with the global chart's.

    Returns one row per market and metric.
    """
    facts_df = charts.local_facts.unionByName(charts.global_facts)
    is_global = F.col("market") == GLOBAL_MARKET
    global_value = F.max(F.when(is_global, F.col("market_value")))
    return (
        _get_market_tracks(charts, facts_df)
        .groupBy("market")
        .agg(
            *[feature_mean(name, "n_facts").alias(name) for name in PROFILE_FEATURES],
            _explicit_share("n_facts").alias("explicit"),
        )
        .unpivot("market", None, "metric", "market_value")
        .withColumn("global_value", global_value.over(Window.partitionBy("metric")))
        .where(~is_global)
    )


def _tracks_with_tier_counts(charts: Charts, *attributes: str) -> DataFrame:
    """Return all tracks with their fact row count in each rank tier."""
    rank = F.col("daily_rank")
    count_exprs = [
        F.count_if(rank.between(*bounds)).alias(tier)
        for tier, bounds in RANK_TIERS.items()
    ]
    counts_df = charts.facts.groupBy("track_id").agg(*count_exprs)
    return charts.tracks(*attributes).join(counts_df, "track_id", "left")


def hits_vs_all_tracks(charts: Charts) -> DataFrame:
    """Compare audio features of all tracks (unweighted) and the top 10 (weighted by appearances)."""

    def build_aggregates(weight: Column) -> dict[str, Column]:
        means = {f"avg_{name}": feature_mean(name, weight) for name in SOUND_FEATURES}
        return {
            "n_members": sum_or_zero(weight),
            **means,
            "explicit_share": _explicit_share(weight),
        }

    population_aggs = {
        "all_tracks": build_aggregates(F.lit(1)),
        "top_10": build_aggregates(F.col("rank_1_10")),
    }
    tracks_df = _tracks_with_tier_counts(charts, *SOUND_FEATURES, "is_explicit")
    return aggregate_each(tracks_df, "population", population_aggs)


def duration_by_tier(charts: Charts) -> DataFrame:
    """Return mean duration of all tracks (unweighted) and each rank tier (weighted by appearances)."""
    weights = {"all_tracks": F.lit(1), **{tier: F.col(tier) for tier in RANK_TIERS}}
    tier_aggs = {
        tier: {
            "n_members": sum_or_zero(weight),
            "avg_seconds": weighted_mean("duration_ms", weight, divisor=1000),
        }
        for tier, weight in weights.items()
    }
    return aggregate_each(
        _tracks_with_tier_counts(charts, "duration_ms"), "tier", tier_aggs
    )
