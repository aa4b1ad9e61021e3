"""Track and title lookups: search, track details and rank history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.measures import feature_band
from chartmill.model import ALBUM_COLUMNS, GLOBAL_MARKET, GRAIN, SOUND_FEATURES
from chartmill.operators.joining import salted_join
from chartmill.operators.ranking import with_row_number, top_k_per_group
from chartmill.scratch import materialize


def _aggregate_track_stats(facts_df: DataFrame) -> DataFrame:
    """Aggregate each track's peak chart statistics across all markets."""
    return (
        facts_df.groupBy("track_id", "market")
        .agg(
            F.min("daily_rank").alias("best_rank"),
            F.max("popularity").alias("max_popularity"),
            F.count("*").cast("int").alias("n_days"),
        )
        .groupBy("track_id")
        .agg(
            F.min("best_rank").alias("best_rank"),
            F.max("max_popularity").alias("max_popularity"),
            F.max("n_days").alias("max_days_on_chart"),
            F.count("*").alias("n_markets"),
        )
    )


def track_detail(charts: Charts) -> DataFrame:
    """Return attributes, feature bands, album, artists and peak stats for each charted track."""
    return _build_track_summaries(charts, charts.facts)


def _build_track_summaries(charts: Charts, facts_df: DataFrame) -> DataFrame:
    tracks_df = charts.tracks_in_scope(
        "title",
        "artist_names",
        *ALBUM_COLUMNS,
        "duration_ms",
        "is_explicit",
        *SOUND_FEATURES,
    )
    return tracks_df.join(_aggregate_track_stats(facts_df), "track_id").select(
        "track_id",
        "title",
        "artist_names",
        "album_name",
        "album_release_date",
        F.year("album_release_date").alias("release_year"),
        "duration_ms",
        "is_explicit",
        *SOUND_FEATURES,
        feature_band("energy").alias("energy_band"),
        feature_band("valence").alias("mood_band"),
        "best_rank",
        "max_days_on_chart",
        "n_markets",
    )


def search_titles(charts: Charts, text: str, k: int = 15) -> DataFrame:
    """Return the top k titles by days on chart that contain `text` (case-insensitive).

    Only the facts of matching tracks are aggregated.
    """
    matches_df = charts.tracks_matching(text, "title", "artist_names")
    titles_df = (
        _aggregate_track_stats(charts.facts_of(matches_df))
        .join(matches_df, "track_id")
        .groupBy("title")
        .agg(
            F.min("artist_names").alias("artist_names"),
            F.max("max_popularity").alias("max_popularity"),
            F.min("best_rank").alias("best_rank"),
            F.max("max_days_on_chart").alias("days_on_chart"),
        )
    )
    return top_k_per_group(titles_df, k, [F.desc("days_on_chart"), "title"]).select(
        "position", *titles_df.columns
    )


def rank_history(charts: Charts) -> DataFrame:
    """Return each title's best rank per market and day, with its global rank for that day."""
    titles_df = charts.tracks_in_scope("title")
    global_ranks_df = (
        charts.global_facts.join(titles_df, "track_id")
        .groupBy("title", "snapshot_date")
        .agg(F.min("daily_rank").alias("global_rank"))
    )
    return (
        salted_join(charts.facts, titles_df, "track_id", spread_by="market")
        .groupBy("title", "market", "snapshot_date", "year")
        .agg(F.min("daily_rank").alias("best_rank"))
        .join(global_ranks_df, ["title", "snapshot_date"], "left")
        .select("title", "market", "snapshot_date", "year", "best_rank", "global_rank")
    )


def title_markets(charts: Charts) -> DataFrame:
    """Return the markets where each title charted, numbered in country name order."""
    title_markets_df = (
        charts.facts.select("track_id", "market")
        .distinct()
        .join(charts.tracks_in_scope("title"), "track_id")
        .select("title", "market")
        .distinct()
    )
    with_country_df = charts.with_market(title_markets_df, "country_name").select(
        "title", "market", "country_name"
    )
    return with_row_number(with_country_df, ["title"], ["country_name", "market"])


def title_page(
    charts: Charts,
    title: str,
    preferred_market: str = GLOBAL_MARKET,
    year: int | None = None,
) -> DataFrame:
    """Return one row per market where the title ever charted, numbered in country name order.

    `is_shown` flags the preferred market, or the first market if the title never charted there.
    `local_history` and `global_history` hold the best daily ranks as `|`-delimited `date:rank`
    pairs, filtered to `year` if given. The remaining columns are the details of the track with the
    lowest ID among those sharing the title. The title's facts are scanned only once.
    """
    title_charts = charts.where(title=title)
    facts_df = materialize(
        title_charts.facts.select(*GRAIN, "year", "daily_rank", "popularity")
    )
    detail_df = (
        _build_track_summaries(title_charts, facts_df)
        .drop("title")
        .agg(F.min(F.struct("*")))
    )

    entry = F.struct(
        "snapshot_date", F.concat_ws(":", "snapshot_date", "rank").alias("text")
    )
    entries = F.collect_list(
        entry if year is None else F.when(F.col("year") == year, entry)
    )
    history_df = (
        facts_df.groupBy("market", "snapshot_date", "year")
        .agg(F.min("daily_rank").alias("rank"))
        .groupBy("market")
        .agg(F.array_join(F.sort_array(entries)["text"], "|").alias("local_history"))
    )

    def get_market_value(market: str, column: str, default: str | int) -> Column:
        value = F.max(F.when(F.col("market") == market, F.col(column))).over(
            Window.partitionBy()
        )
        return F.coalesce(value, F.lit(default))

    with_country_df = charts.with_market(history_df, "country_name")
    page_df = with_row_number(
        with_country_df, by=[], order=["country_name", "market"]
    ).select(
        F.lit(title).alias("title"),
        *["market", "country_name", "position"],
        (F.col("position") == get_market_value(preferred_market, "position", 1)).alias(
            "is_shown"
        ),
        "local_history",
        get_market_value(GLOBAL_MARKET, "local_history", "").alias("global_history"),
    )
    return page_df.withColumn("card", detail_df.scalar()).select(
        *page_df.columns, "card.*"
    )
