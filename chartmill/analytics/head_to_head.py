"""Comparisons of markets against a baseline market, across all tracks or by week and genre."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics import overlap, rankings
from chartmill.analytics.base import Charts
from chartmill.analytics.briefs import (
    TOP_TITLE_COLUMNS,
    value_at_position,
    audio_summary_aggregates,
    describe_audio_summary,
)
from chartmill.functions.numbers import rounded_percent
from chartmill.model import GLOBAL_MARKET, MARKET_WEEK_KEY

MARKET_WEEK_GENRE_KEY = (*MARKET_WEEK_KEY, "macro_genre")

_MARKET_METRIC_COLUMNS = ("total_tracks", "shared_tracks", "overlap_pct", "local_hits")
_GENRE_METRIC_COLUMNS = ("n_titles", "avg_valence", "avg_energy")


def compare_markets(
    charts: Charts, compared_with: str, markets: Sequence[str] = ()
) -> DataFrame:
    """Compare each market with `compared_with` on global overlap, local hits and common tracks.

    `markets` optionally filters the output; the global chart and `compared_with` are always
    excluded. The `other_` columns describe `compared_with`; if it has no facts, its track counts
    are 0 and its percentage is null. `common_local_tracks` counts the `common_tracks` that never
    appeared in the global chart.
    """
    baseline = charts.in_market(compared_with)
    baseline_tracks = baseline.facts.select(
        "track_id", F.lit(True).alias("is_common")
    ).distinct()
    baseline_metrics = (
        _compute_market_metrics(baseline, baseline_tracks)
        .select(F.struct(*_MARKET_METRIC_COLUMNS))
        .scalar()
    )
    market_metrics = _compute_market_metrics(charts, baseline_tracks)
    if markets:
        market_metrics = market_metrics.where(F.col("market").isin(*markets))
    return (
        market_metrics.where(~F.col("market").isin(GLOBAL_MARKET, compared_with))
        .withColumn("other", baseline_metrics)
        .select(
            "market",
            F.lit(compared_with).alias("compared_with"),
            *_MARKET_METRIC_COLUMNS,
            *[
                F.col("other")[name].alias(f"other_{name}")
                for name in _MARKET_METRIC_COLUMNS
            ],
            "common_tracks",
            "common_local_tracks",
        )
        .fillna({"other_total_tracks": 0, "other_shared_tracks": 0})
        .fillna("", ["local_hits", "other_local_hits"])
    )


def _compute_market_metrics(charts: Charts, baseline_tracks: DataFrame) -> DataFrame:
    global_tracks = charts.global_facts.select(
        "track_id", F.lit(True).alias("is_hit")
    ).distinct()
    sorted_titles = F.array_sort(F.collect_list(F.struct("position", "title")))
    local_hits = F.array_join(sorted_titles["title"], "|").alias("local_hits")
    return (
        charts.facts.select("market", "track_id")
        .distinct()
        .join(global_tracks, "track_id", "left")
        .join(baseline_tracks, "track_id", "left")
        .groupBy("market")
        .agg(
            F.count("*").alias("total_tracks"),
            F.count("is_hit").alias("shared_tracks"),
            F.count("is_common").alias("common_tracks"),
            F.count_if(F.col("is_common") & F.isnull("is_hit")).alias(
                "common_local_tracks"
            ),
        )
        .withColumn("overlap_pct", rounded_percent("shared_tracks", "total_tracks"))
        .join(
            overlap.local_exclusives(charts).groupBy("market").agg(local_hits),
            "market",
            "left",
        )
    )


def genre_scenes(
    charts: Charts, compared_with: str = GLOBAL_MARKET, macro_genre: str | None = None
) -> DataFrame:
    """Compare every other market with `compared_with` by week and macro genre.

    Titles are weighted equally in the means, and missing audio features count as 0. The `other_`
    metrics are 0 where `compared_with` has no matching chart. The `figures` struct holds all
    inputs for the commentary; in it, titles without audio features are counted separately and
    excluded from the means.
    """
    chart = _build_genre_chart(charts, macro_genre)
    if charts.scope.has_all_markets:
        baseline_chart = chart.where(F.col("market") == compared_with)
    else:
        baseline_chart = _build_genre_chart(
            charts.in_market(compared_with), macro_genre
        )

    join_keys = [name for name in MARKET_WEEK_GENRE_KEY if name != "market"]
    baseline_titles = baseline_chart.select(
        *join_keys, "title", F.lit(True).alias("is_common")
    )
    baseline_metrics = baseline_chart.groupBy(join_keys).agg(
        *_genre_aggregates(prefix="other_")
    )
    comparisons = (
        chart.where(F.col("market") != compared_with)
        .join(baseline_titles, [*join_keys, "title"], "left")
        .groupBy(*MARKET_WEEK_GENRE_KEY)
        .agg(*_genre_aggregates(), F.count("is_common").alias("common_titles"))
        .join(baseline_metrics, join_keys, "left")
        .fillna(0)
        .withColumn("compared_with", F.lit(compared_with))
    )
    return comparisons.select(
        *MARKET_WEEK_GENRE_KEY,
        "compared_with",
        *_GENRE_METRIC_COLUMNS,
        *[
            F.get("side.top_titles", index).alias(name)
            for index, name in enumerate(TOP_TITLE_COLUMNS)
        ],
        *[f"other_{name}" for name in _GENRE_METRIC_COLUMNS],
        "common_titles",
        F.struct(
            *MARKET_WEEK_GENRE_KEY,
            "compared_with",
            "side",
            "other_side",
            "common_titles",
        ).alias("figures"),
    )


def scene_commentary(figures: Column) -> Column:
    """Generate a paragraph describing both markets' top three titles and audio features.

    `figures` is the struct column of that name returned by `genre_scenes`.
    """

    def describe_market(market: Column, metrics: Column) -> Column:
        n_titles = metrics["n_titles"]
        n_missing = metrics["n_without_audio"]
        titles_text = F.format_string(
            'The chart of %s held %d %s, led by "%s".',
            market,
            n_titles,
            F.when(n_titles == 1, "title").otherwise("titles"),
            F.array_join(metrics["top_titles"], '", then "'),
        )
        missing_audio_note = F.format_string(
            "That leaves out %d without audio features.", n_missing
        )
        audio_summary = F.concat_ws(
            " ",
            describe_audio_summary(metrics),
            F.when(n_missing > 0, missing_audio_note),
        )
        audio_fallback = "Audio features are missing for most of its titles."
        audio_text = F.when(2 * n_missing > n_titles, audio_fallback).otherwise(
            audio_summary
        )
        missing_chart_text = F.format_string(
            "The chart of %s is missing for this genre and week.", market
        )
        return F.when(metrics.isNull(), missing_chart_text).otherwise(
            F.concat_ws(" ", titles_text, audio_text)
        )

    heading_fields = [
        figures[name]
        for name in ("macro_genre", "week", "year", "market", "compared_with")
    ]
    common_titles_text = F.format_string(
        "Titles in common: %d.", figures["common_titles"]
    )
    return F.concat_ws(
        " ",
        F.format_string("%s in week %d of %d, %s against %s.", *heading_fields),
        describe_market(figures["market"], figures["side"]),
        describe_market(figures["compared_with"], figures["other_side"]),
        F.when(figures["other_side"].isNotNull(), common_titles_text),
    )


def _build_genre_chart(charts: Charts, macro_genre: str | None) -> DataFrame:
    if macro_genre is None:
        return rankings.weekly_chart(charts, by_genre=True)
    # The genre filter matches substrings, so it only prefilters; the exact match is applied after.
    prefiltered = charts.where(genre=charts.scope.genre or macro_genre)
    return rankings.weekly_chart(prefiltered, by_genre=True).where(
        F.col("macro_genre") == macro_genre
    )


def _genre_aggregates(prefix: str = "") -> list[Column]:
    """Return the aggregate expressions that summarize one genre chart."""
    top_title_aggs = [
        value_at_position(position, F.col("title"))
        for position, _ in enumerate(TOP_TITLE_COLUMNS, 1)
    ]
    top_titles = F.array_compact(F.array(*top_title_aggs)).alias("top_titles")
    metrics = {
        "n_titles": F.count("*"),
        "avg_valence": F.avg(F.coalesce("avg_valence", F.lit(0))),
        "avg_energy": F.avg(F.coalesce("avg_energy", F.lit(0))),
        "side": F.struct(
            F.count("*").alias("n_titles"), *audio_summary_aggregates(), top_titles
        ),
    }
    return [expr.alias(prefix + name) for name, expr in metrics.items()]
