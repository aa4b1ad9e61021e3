"""Approximate aggregations using bounded-size sketches that can be stored and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.numbers import percent, sum_or_zero
from chartmill.model import ALL, GLOBAL_MARKET
from chartmill.operators.cleaning import with_market
from chartmill.operators.dimensions import with_market_attributes

# 2^14 HyperLogLog registers: 16 KB at most, for a standard error of about 0.8%.
HLL_LOG_SIZE = 14
# A KLL sketch of this size has a rank error of at most about 0.3%.
KLL_SIZE = 1000

_LEVELS = ("market", "continent", "world")
_DISTINCT_COUNT_COLUMNS = {
    "n_tracks": "track_id",
    "n_titles": "name",
    "n_artist_texts": "artists",
}
_QUANTILES = {
    "popularity_p50": ("popularity", 0.5),
    "duration_p50": ("duration_ms", 0.5),
    "duration_p90": ("duration_ms", 0.9),
}


def _hash_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Hash text columns for sketching: hashes are narrower, and sketches skip empty strings."""
    return df.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    )


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LOG_SIZE)


def approximate_profile(feed: DataFrame) -> DataFrame:
    """Return row counts, cardinalities and quantiles per market, merging the sketches for ALL."""
    quantile_columns = sorted({column for column, _ in _QUANTILES.values()})
    per_market = (
        _hash_text_columns(with_market(feed), *_DISTINCT_COUNT_COLUMNS.values())
        .groupBy("market")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                _distinct_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ],
            *[
                F.kll_sketch_agg_bigint(column, KLL_SIZE).alias(column)
                for column in quantile_columns
            ],
            *[F.count(column).alias(f"n_{column}") for column in quantile_columns],
        )
    )
    overall = per_market.agg(
        F.lit(ALL).alias("market"),
        sum_or_zero("n_rows").alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS],
        *[
            F.kll_merge_agg_bigint(column, KLL_SIZE).alias(column)
            for column in quantile_columns
        ],
        *[
            sum_or_zero(f"n_{column}").alias(f"n_{column}")
            for column in quantile_columns
        ],
    )

    def estimate_quantile(column: str, probability: float) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint(column, F.lit(probability)).cast(
            "int"
        )
        return F.when(F.col(f"n_{column}") > 0, estimate)

    return per_market.unionByName(overall).select(
        "market",
        "n_rows",
        *[F.hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS],
        *[estimate_quantile(*spec).alias(name) for name, spec in _QUANTILES.items()],
    )


def build_overlap_summaries(entries: DataFrame) -> DataFrame:
    """Count entries per market and year, and sketch all tracks and those on the global chart too.

    Shared tracks are sketched separately because intersecting with a sketch of the global chart
    would be imprecise for a much smaller market.
    """
    track_years = (
        _hash_text_columns(entries, "track_id")
        .groupBy("track_id", "market", F.year("snapshot_date").alias("year"))
        .agg(F.count("*").alias("n_entries"))
    )
    is_global = F.col("market") == GLOBAL_MARKET
    global_tracks = track_years.where(is_global).selectExpr(
        "track_id", "year", "track_id AS hit_id"
    )
    return (
        track_years.where(~is_global)
        .join(global_tracks, ["track_id", "year"], "left")
        .groupBy("market", "year")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            _distinct_sketch("track_id").alias("tracks"),
            _distinct_sketch("hit_id").alias("shared_tracks"),
        )
    )


def roll_up_overlap(summaries: DataFrame, market_meta: DataFrame) -> DataFrame:
    """Estimate yearly overlap with the global chart at market, continent and world level."""
    n_tracks = F.hll_sketch_estimate(F.hll_union_agg("tracks"))
    n_shared = F.hll_sketch_estimate(F.hll_union_agg("shared_tracks"))
    return (
        with_market_attributes(summaries, market_meta, "continent")
        .withColumn("world", F.lit(ALL))
        .unpivot(summaries.drop("market").columns, _LEVELS, "level", "member")
        .groupBy("level", "member", "year")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            n_tracks.alias("total_tracks"),
            percent(F.least(n_shared, n_tracks), n_tracks).alias("overlap_pct"),
        )
    )
