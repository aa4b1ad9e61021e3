"""Weekly, yearly and worldwide charts aggregated from the daily ranks.

Charts are grouped by title, so different tracks with the same title are merged. Facts are
pre-aggregated per track to reduce the row count before joining string columns. `artist_names` is
the minimum value, in code-point order, among the merged tracks. With `by_genre`, a separate chart
is built for each macro genre and tracks without a genre are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.dates import DAYS_PER_BLOCK, day_bit, day_block
from chartmill.functions.numbers import feature_mean, rounded_ratio
from chartmill.model import MARKET_WEEK_KEY, SOUND_FEATURES
from chartmill.operators.ranking import with_distributed_row_number, top_k_per_group

HIT_POPULARITY_THRESHOLD = 75


def _day_bitmasks(period_cols: Sequence[str]) -> list[Column]:
    """Return bitmasks for counting distinct days in a period: one for a week, six for a year."""
    if "week" in period_cols:
        return [day_bit(F.dayofmonth("snapshot_date"))]
    day = F.dayofyear("snapshot_date")
    blocks = range(366 // DAYS_PER_BLOCK + 1)
    return [
        F.when(day_block(day) == block, day_bit(day)).otherwise(0) for block in blocks
    ]


def _aggregate_by_title(
    charts: Charts,
    period_cols: Sequence[str],
    by_genre: bool,
    score: Column | None = None,
    features: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return all chart measures per period and title, and the key columns that identify a chart.

    Spark prunes any measures the caller does not use. Columns in `features` are averaged.
    """
    day_masks = {
        f"days_{index}": mask for index, mask in enumerate(_day_bitmasks(period_cols))
    }
    track_totals_df = charts.facts.groupBy("track_id", *period_cols).agg(
        F.count("*").alias("n_facts"),
        F.sum("performance_score").alias("points"),
        F.min("daily_rank").alias("best_rank"),
        F.min("peak_rank").alias("running_peak"),
        F.max("performance_score" if score is None else score).alias("score"),
        F.sum("popularity").alias("sum_popularity"),
        F.count("popularity").alias("n_popularity"),
        *[F.bit_or(mask).alias(name) for name, mask in day_masks.items()],
    )
    tracks_df = charts.tracks("title", "artist_names", *features)
    chart_keys = list(period_cols)
    if by_genre:
        tracks_df = tracks_df.join(charts.track_genres, "track_id")
        chart_keys = [*period_cols, "macro_genre"]
    totals_df = (
        track_totals_df.join(tracks_df, "track_id")
        .groupBy("title", *chart_keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("points", "sum_popularity", "n_popularity")
            ],
            *[
                F.min(name).alias(name)
                for name in ("best_rank", "running_peak", "artist_names")
            ],
            F.max("score").alias("score"),
            sum(F.bit_count(F.bit_or(name)) for name in day_masks).alias(
                "days_on_chart"
            ),
            *[feature_mean(name, "n_facts").alias(f"avg_{name}") for name in features],
        )
    )
    return totals_df, chart_keys


def _mean_popularity() -> Column:
    return F.try_divide("sum_popularity", "n_popularity")


def _rounded_mean_popularity() -> Column:
    return rounded_ratio("sum_popularity", "n_popularity", decimals=1)


def weekly_chart(charts: Charts, by_genre: bool = False) -> DataFrame:
    """Rank all titles per market and week by points, then by popularity.

    `peak_rank` is the best rank to date, including earlier weeks.
    """
    totals_df, chart_keys = _aggregate_by_title(
        charts, MARKET_WEEK_KEY, by_genre, features=SOUND_FEATURES
    )
    entries_df = totals_df.select(
        *chart_keys,
        "title",
        "artist_names",
        "points",
        "days_on_chart",
        F.col("running_peak").alias("peak_rank"),
        _mean_popularity().alias("avg_popularity"),
        *[f"avg_{name}" for name in SOUND_FEATURES],
    )
    order_by = [F.desc("points"), F.desc_nulls_last("avg_popularity"), "title"]
    value_cols = entries_df.drop(*chart_keys).columns
    return with_distributed_row_number(entries_df, chart_keys, order_by).select(
        *chart_keys, "position", *value_cols
    )


def yearly_chart(charts: Charts, k: int = 10, by_genre: bool = False) -> DataFrame:
    """Return the top k titles by points per market and year.

    `peak_rank` is the best rank within that year.
    """
    totals_df, chart_keys = _aggregate_by_title(charts, ["market", "year"], by_genre)
    return top_k_per_group(
        totals_df, k, [F.desc("points"), "title"], by=chart_keys
    ).select(
        *chart_keys,
        "position",
        "title",
        "artist_names",
        "points",
        F.col("best_rank").alias("peak_rank"),
        "days_on_chart",
        _rounded_mean_popularity().alias("avg_popularity"),
    )


def worldwide_chart(charts: Charts, k: int = 10, by_genre: bool = False) -> DataFrame:
    """Return each year's top k titles by points across all markets, including the global chart."""
    market_totals_df, (_, *chart_keys) = _aggregate_by_title(
        charts, ["market", "year"], by_genre
    )
    totals_df = market_totals_df.groupBy(*chart_keys, "title").agg(
        *[
            F.sum(name).alias(name)
            for name in ("points", "sum_popularity", "n_popularity")
        ],
        F.min("artist_names").alias("artist_names"),
        F.min("best_rank").alias("peak_rank"),
        F.count("*").alias("n_markets"),
    )
    return top_k_per_group(
        totals_df, k, [F.desc("points"), "title"], by=chart_keys
    ).select(
        *chart_keys,
        "position",
        "title",
        "artist_names",
        "points",
        "peak_rank",
        "n_markets",
        _rounded_mean_popularity().alias("avg_popularity"),
    )


def weighted_chart(
    charts: Charts,
    local_weight: int = 50,
    global_weight: int = 50,
    k: int = 10,
    by_genre: bool = False,
) -> DataFrame:
    """Return the top k titles per market and week by weighted score.

    A title's score is its highest daily weighted sum of local points and popularity.
    """
    weights = (local_weight, global_weight)
    if not all(isinstance(w, int) and w >= 0 for w in weights) or sum(weights) != 100:
        raise ValueError(
            f"The weights must be whole percentages adding up to 100, not {weights}"
        )
    weighted_score = (
        F.col("performance_score") * local_weight + F.col("popularity") * global_weight
    )
    totals_df, chart_keys = _aggregate_by_title(
        charts, MARKET_WEEK_KEY, by_genre, score=weighted_score
    )
    return top_k_per_group(
        totals_df, k, [F.desc_nulls_last("score"), "title"], by=chart_keys
    ).select(
        *chart_keys,
        "position",
        "title",
        "artist_names",
        "score",
        "best_rank",
        _mean_popularity().alias("avg_popularity"),
    )


def universal_hits(charts: Charts, k: int = 10) -> DataFrame:
    """Return the top k titles by number of markets reached while on the global chart."""
    reach_sort_key = F.struct(-F.col("n_markets"), "track_id")
    titles_df = (
        charts.with_reach(charts.global_facts)
        .groupBy("track_id")
        .agg(F.max("n_countries_charted").cast("long").alias("n_markets"))
        .join(charts.tracks("title", "artist_names"), "track_id")
        .groupBy("title")
        .agg(
            F.min_by("artist_names", reach_sort_key).alias("artist_names"),
            F.max("n_markets").alias("n_markets"),
        )
    )
    return top_k_per_group(titles_df, k, [F.desc("n_markets"), "title"]).select(
        "position", *titles_df.columns
    )


def popular_tracks(charts: Charts, k: int = 400) -> DataFrame:
    """Return the k most popular distinct (title, energy, danceability, popularity) rows.

    `is_hit` flags rows at or above the hit popularity threshold.
    """
    distinct_df = (
        charts.facts.select("track_id", "popularity")
        .where(F.isnotnull("popularity"))
        .distinct()
        .join(charts.tracks("title", "energy", "danceability"), "track_id")
        .select("title", "energy", "danceability", "popularity")
        .distinct()
    )
    tiebreakers = [F.asc_nulls_last("energy"), F.asc_nulls_last("danceability")]
    return top_k_per_group(
        distinct_df, k, [F.desc("popularity"), "title", *tiebreakers]
    ).select(
        "position",
        *distinct_df.columns,
        (F.col("popularity") >= HIT_POPULARITY_THRESHOLD).alias("is_hit"),
    )
