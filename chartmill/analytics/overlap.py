"""Track overlap and divergence between each market and the global chart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.numbers import (
    to_fixed_point,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
    weighted_mean,
)
from chartmill.model import MARKET_ATTRIBUTES, OTHER_GENRE
from chartmill.operators.combining import union_with_label, with_subtotals
from chartmill.operators.facts import stays
from chartmill.operators.ranking import with_row_number, top_k_per_group
from chartmill.operators.similarity import nearest_sets

# Minimum change in overlap, in percentage points, that counts as a trend.
TREND_THRESHOLD_POINTS = 2.0


def count_overlap(
    facts: DataFrame, global_facts: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Count distinct tracks per market and period, and those also in that period's global chart."""
    join_keys = ["track_id", *period_cols]
    global_tracks = (
        global_facts.select(join_keys).distinct().withColumn("is_hit", F.lit(True))
    )
    return (
        facts.select("market", *join_keys)
        .distinct()
        .join(global_tracks, join_keys, "left")
        .groupBy("market", *period_cols)
        .agg(
            F.count("*").alias("total_tracks"), F.count("is_hit").alias("shared_tracks")
        )
        .withColumn("overlap_pct", rounded_percent("shared_tracks", "total_tracks"))
    )


def _mean_overlap(sum_pct_tenths: Column, n_markets: Column) -> Column:
    return rounded_ratio(sum_pct_tenths, n_markets * 10, decimals=0).cast("int")


def market_overlap(charts: Charts) -> DataFrame:
    """Rank markets by the share of their tracks that ever reached the global chart, lowest first."""
    overlap = count_overlap(charts.local_facts, charts.global_facts)
    enriched = charts.with_market(overlap, "country_name", "continent").select(
        "market",
        "country_name",
        "continent",
        "total_tracks",
        "shared_tracks",
        "overlap_pct",
    )
    return with_row_number(enriched, by=[], order=["overlap_pct", "market"])


def market_cards(charts: Charts) -> DataFrame:
    """Return the geographic and economic attributes of each market in the filtered facts."""
    return charts.with_market(
        charts.facts.select("market").distinct(), *MARKET_ATTRIBUTES
    )


def listed_overlap(charts: Charts, markets: DataFrame) -> DataFrame:
    """Compute the overlap for each row of `markets`.

    Markets without chart data get track counts of 0 and a null percentage.
    """
    overlap = count_overlap(charts.facts, charts.global_facts)
    return markets.join(overlap, "market", "left").fillna(
        0, ["total_tracks", "shared_tracks"]
    )


def overlap_trend(charts: Charts) -> DataFrame:
    """Compute yearly overlap with the global chart, per market and pooled across markets (ALL)."""
    facts = with_subtotals(charts.local_facts, "market")
    return count_overlap(facts, charts.global_facts, ["year"])


def overlap_by_continent(overlap: DataFrame) -> DataFrame:
    """Compute the unweighted mean of `market_overlap` per continent and overall (ALL)."""
    sum_pct_tenths = F.sum(to_fixed_point("overlap_pct", 10))
    return (
        with_subtotals(overlap, "continent")
        .groupBy("continent")
        .agg(
            F.count("*").alias("n_markets"),
            _mean_overlap(sum_pct_tenths, F.count("*")).alias("avg_overlap_pct"),
        )
    )


def trend_verdict(trend: DataFrame) -> DataFrame:
    """Classify each market's `overlap_trend` as convergence, divergence or stable."""
    delta = F.col("delta_points")
    trend_label = (
        F.when(delta >= TREND_THRESHOLD_POINTS, "convergence")
        .when(delta <= -TREND_THRESHOLD_POINTS, "divergence")
        .otherwise("stable")
    )
    return (
        trend.groupBy("market")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("overlap_pct", "year").alias("first_pct"),
            F.max_by("overlap_pct", "year").alias("last_pct"),
        )
        .withColumn(
            "delta_points",
            (to_fixed_point("last_pct", 10) - to_fixed_point("first_pct", 10)) / 10,
        )
        .withColumn("verdict", trend_label)
    )


def overlap_extremes(overlap: DataFrame, k: int = 7) -> DataFrame:
    """Return the k lowest ("local") and k highest ("global") markets from `market_overlap`."""
    markets = overlap.select("market", "country_name", "overlap_pct")
    extremes = {
        "local": top_k_per_group(markets, k, ["overlap_pct", "market"]),
        "global": top_k_per_group(
            markets, k, [F.desc("overlap_pct"), F.desc("market")]
        ),
    }
    return union_with_label("side", extremes).select(
        "side", "position", *markets.columns
    )


def local_exclusives(charts: Charts, k: int = 5, by_genre: bool = False) -> DataFrame:
    """Return each market's k longest-charting titles among tracks never in the global chart."""
    global_tracks = charts.global_facts.select("track_id").distinct()
    local_tracks = charts.tracks("title", "artist_names").join(
        global_tracks, "track_id", "left_anti"
    )
    title_cols = ["title"]
    if by_genre:
        title_cols.append("macro_genre")
        local_tracks = local_tracks.join(charts.track_genres, "track_id", "left")
        local_tracks = local_tracks.fillna(OTHER_GENRE, ["macro_genre"])
    title_stats = (
        charts.local_facts.groupBy("track_id", "market")
        .agg(F.count("*").alias("presence"))
        .join(local_tracks, "track_id")
        .groupBy("market", *title_cols)
        .agg(
            F.min("artist_names").alias("artist_names"),
            F.sum("presence").alias("presence"),
        )
    )
    top_titles = top_k_per_group(
        title_stats, k, [F.desc("presence"), *title_cols], by=["market"]
    )
    return top_titles.select(
        "market", "position", *title_cols, "artist_names", "presence"
    )


def divergence_drilldown(charts: Charts, k: int = 6) -> DataFrame:
    """Drill down from continent to market overlap to the top k local hits and their macro genres."""
    continent_window = Window.partitionBy("continent")
    sum_pct_tenths = F.sum(to_fixed_point("overlap_pct", 10)).over(continent_window)
    markets = market_overlap(charts).select(
        "continent",
        _mean_overlap(sum_pct_tenths, F.count("*").over(continent_window)).alias(
            "continent_overlap_pct"
        ),
        "market",
        "overlap_pct",
    )
    local_hits = local_exclusives(charts, k, by_genre=True)
    return markets.join(local_hits, "market").select(
        *markets.columns, *local_hits.drop("market").columns
    )


def global_hit_lag(charts: Charts) -> DataFrame:
    """Summarize, per market, the lag in days from a track's global debut to its local debut.

    A negative lag means the track charted locally first. Lags are pre-aggregated into counts, so
    the exact median needs only one row per distinct lag.
    """
    global_debuts = stays(charts.global_facts).selectExpr(
        "track_id", "debut AS global_debut"
    )
    lag, n_tracks = F.col("lag"), F.col("n")
    return (
        stays(charts.local_facts)
        .join(global_debuts, "track_id")
        .groupBy("market", F.datediff("debut", "global_debut").alias("lag"))
        .agg(F.count("*").alias("n"))
        .groupBy("market")
        .agg(
            F.sum(n_tracks).alias("shared_tracks"),
            sum_or_zero(F.when(lag < 0, n_tracks)).alias("n_earlier"),
            sum_or_zero(F.when(lag == 0, n_tracks)).alias("n_same_day"),
            sum_or_zero(F.when(lag > 0, n_tracks)).alias("n_later"),
            weighted_mean(lag, n_tracks).alias("avg_lag_days"),
            F.percentile(lag, 0.5, n_tracks).alias("median_lag_days"),
        )
    )


def similar_markets(charts: Charts, k: int = 5) -> DataFrame:
    """Return each market's k nearest neighbors by Jaccard similarity of their track sets."""
    return nearest_sets(charts.local_facts, "market", "track_id", k)
