"""Top-ranked titles for the standard OLAP operations: slice, dice, drill down and pivot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.text import join_names, unjoin_names
from chartmill.model import MARKET_WEEK_KEY
from chartmill.operators.ranking import top_k_per_group
from chartmill.scratch import materialize

_TITLE_KEY_COLUMNS = ("title", "artist_names")


def best_titles(
    facts: DataFrame, tracks: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the k titles with the best daily rank in each group.

    Tracks with the same title are merged if they also match on any extra columns of `tracks`, and
    each title lists the artists of all its merged tracks. Artist names are collected only after
    the top k titles are selected.
    """
    title_cols = tracks.drop("track_id", "artist_names").columns
    keyed_tracks = tracks.select(
        "track_id", "artist_names", F.struct(*title_cols).alias("listing")
    )
    track_ranks = materialize(
        facts.groupBy("track_id", *group_cols)
        .agg(F.min("daily_rank").alias("best_rank"))
        .join(keyed_tracks, "track_id")
        .drop("track_id")
    )
    title_ranks = track_ranks.groupBy(*group_cols, "listing").agg(
        F.min("best_rank").alias("best_rank")
    )
    order = ["best_rank", *[F.asc_nulls_last(f"listing.{name}") for name in title_cols]]
    return (
        materialize(top_k_per_group(title_ranks, k, order, by=group_cols))
        .join(track_ranks.drop("best_rank"), [*group_cols, "listing"])
        .withColumn("artist_name", F.explode(unjoin_names("artist_names")))
        .groupBy(*group_cols, "listing", "position", "best_rank")
        .agg(join_names(F.collect_set("artist_name")).alias("artist_names"))
        .select(*group_cols, "position", "listing.*", "artist_names", "best_rank")
    )


def market_best_titles(charts: Charts, k: int = 5) -> DataFrame:
    """Slice: return each market's all-time top k titles, with their valence."""
    top_titles = best_titles(
        charts.facts, charts.tracks(*_TITLE_KEY_COLUMNS, "valence"), ["market"], k
    )
    return top_titles.select(
        "market", "position", "title", "artist_names", "best_rank", "valence"
    )


def genre_week_best_titles(charts: Charts, genre: str, k: int = 5) -> DataFrame:
    """Dice: return the top k titles per market and week whose macro genre contains `genre`."""
    genre_tracks = charts.track_genres.where(F.col("macro_genre").contains(genre))
    tracks = materialize(
        charts.tracks(*_TITLE_KEY_COLUMNS).join(genre_tracks.drop("genre"), "track_id")
    )
    return best_titles(charts.facts, tracks, MARKET_WEEK_KEY, k)


def week_best_titles(charts: Charts, k: int = 5) -> DataFrame:
    """Drill down from the global chart: return the top k titles per market and week."""
    top_titles = best_titles(
        charts.facts, charts.tracks(*_TITLE_KEY_COLUMNS), MARKET_WEEK_KEY, k
    )
    return top_titles.withColumn(
        "period", F.format_string("%d, week %d", "year", "week")
    )


def income_group_best_titles(
    charts: Charts, k: int = 5, include_global: bool = True
) -> DataFrame:
    """Pivot from geography to income: return the top k titles per income group and week.

    The global chart counts toward its listed income group unless `include_global` is False.
    """
    facts = charts.facts if include_global else charts.local_facts
    facts = charts.with_market(facts, "income_group").where(F.isnotnull("income_group"))
    return best_titles(
        facts, charts.tracks(*_TITLE_KEY_COLUMNS), ["income_group", "year", "week"], k
    )
