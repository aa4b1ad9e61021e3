"""Build the fact table: one row per track, market and day, with running measures.

A global hit appears in nearly every chart, so partitioning entries by track alone would cause skew.
They are partitioned by track and market (at most one row per day), by track and month, or by track
and salt (`lane`). Each salt covers a subset of a track's markets; larger tracks get more salts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.functions.dates import date_key, month_index
from chartmill.functions.ids import album_id
from chartmill.functions.measures import chart_points
from chartmill.functions.numbers import sum_or_zero
from chartmill.functions.text import has_names, join_names, split_names
from chartmill.model import GRAIN, TRACK_MARKET_KEY
from chartmill.operators.combining import broadcast_if_small, union_tables
from chartmill.operators.keys import SurrogateKeys
from chartmill.scratch import materialize, materialize_with_metrics

RUNNING_MEASURES = ("days_on_chart", "peak_rank", "n_countries_charted")
FACT_MEASURES = (
    "daily_rank",
    "popularity",
    "daily_movement",
    "weekly_movement",
    "chart_presence",
    "performance_score",
    *RUNNING_MEASURES,
)
FACT_KEYS = ("date_key", "country_key", "track_key", "album_key", "artist_group_key")

ROWS_PER_LANE = 2**14
# Per-row broadcast overhead, excluding string data.
_ROW_BYTES = 32

# Maps the hash of a track and salt to the key used for repartitioning.
PartitionKeyFn = Callable[[Column], Column]


def with_market_history(entries: DataFrame, *partition_columns: str) -> DataFrame:
    """Add the running entry count (`days_on_chart`) and `peak_rank` per track and market.

    Neither resets when a track re-enters the chart. No shuffle is needed if the entries are already
    partitioned by `partition_columns`, which must co-locate all rows for a track and market.
    """
    running_window = (
        Window.partitionBy("track_id", "market", *partition_columns)
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return entries.withColumns(
        {
            "days_on_chart": F.row_number().over(running_window),
            "peak_rank": F.min("daily_rank").over(running_window),
        }
    )


def stays(entries: DataFrame) -> DataFrame:
    """Return the first (`debut`) and last (`last_date`) chart dates per track and market."""
    return entries.groupBy("track_id", "market").agg(
        F.min("snapshot_date").alias("debut"), F.max("snapshot_date").alias("last_date")
    )


def build_market_reach_intervals(market_date_ranges: DataFrame) -> DataFrame:
    """Compute each track's cumulative market count (`n_countries_charted`) from `stays` output.
    Each interval runs from a `debut` `until` the day before the next, with one row per month.
    """
    track_window = Window.partitionBy("track_id")
    debut_window = track_window.orderBy("debut")
    end_date = F.coalesce(
        F.lead("debut").over(debut_window) - 1, F.max("last_date").over(track_window)
    )
    return (
        market_date_ranges.groupBy("track_id", "debut")
        .agg(F.count("*").alias("n_debuts"), F.max("last_date").alias("last_date"))
        .select(
            "track_id",
            "debut",
            end_date.alias("until"),
            F.sum("n_debuts")
            .over(debut_window)
            .cast("int")
            .alias("n_countries_charted"),
        )
        .withColumn(
            "month_no",
            F.explode(F.sequence(month_index("debut"), month_index("until"))),
        )
    )


def with_reach(entries: DataFrame, reach_intervals: DataFrame) -> DataFrame:
    """Range-join each entry to the reach interval that contains its date.

    Including the month in the join key reduces skew and limits each entry to 31 candidate intervals.
    """
    return (
        entries.withColumn("month_no", month_index("snapshot_date"))
        .join(materialize(reach_intervals), ["track_id", "month_no"])
        .where(F.col("snapshot_date").between(F.col("debut"), F.col("until")))
        .drop("month_no", "debut", "until")
    )


def with_track_foreign_keys(tracks: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Add `album_key` and `artist_group_key`, derived from `album_id` and `artist_names`."""
    return tracks.withColumns(
        {"album_key": keys.of("album_id"), "artist_group_key": keys.of("artist_names")}
    )


def extract_track_foreign_keys(first_rows: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Derive `album_key` and `artist_group_key` directly from one feed row per track."""
    artist_names = F.when(
        has_names("artists"), join_names(split_names("artists"))
    ).alias("artist_names")
    tracks = first_rows.select("track_id", album_id().alias("album_id"), artist_names)
    return with_track_foreign_keys(tracks, keys)


def build_facts(
    entries: DataFrame,
    tracks_with_keys: DataFrame,
    keys: SurrogateKeys,
    partition_key_fn: PartitionKeyFn | None = None,
) -> DataFrame:
    """Build fact rows, skipping entries whose track is unknown or has a null foreign key.

    Facts retain the track ID, market, date and week alongside the surrogate keys, so most queries
    avoid a join. The entries are shuffled once. Passing a layout's `gathering` as
    `partition_key_fn` makes that shuffle also partition them into the layout's buckets.
    """
    foreign_keys = tracks_with_keys.select(
        "track_id", "album_key", "artist_group_key"
    ).dropna()
    salted_hash = F.xxhash64("track_id", "lane")
    salted_df = _salt_entries_and_debuts(
        entries, _get_market_debuts(entries).join(foreign_keys, "track_id")
    )
    salted_df = salted_df.withColumn(
        "task", partition_key_fn(salted_hash) if partition_key_fn else salted_hash
    ).repartition("task")
    running_window = (
        Window.partitionBy("track_id", "lane", "task")
        .orderBy("snapshot_date", F.asc_nulls_last("n_lanes"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_fill_columns = ("n_countries_charted", "album_key", "artist_group_key")
    salted_df = salted_df.withColumns(
        {name: F.max(name).over(running_window) for name in forward_fill_columns}
    )
    facts = with_market_history(
        salted_df.where("n_lanes IS NULL AND album_key IS NOT NULL"), "task"
    )
    derived_columns = {
        "year": F.year("snapshot_date"),
        "week": F.weekofyear("snapshot_date"),
        "date_key": date_key("snapshot_date"),
        "country_key": keys.of("market"),
        "track_key": keys.of("track_id"),
        "chart_presence": F.lit(1),
        "performance_score": chart_points(),
    }
    return facts.withColumns(derived_columns).select(
        *GRAIN, "year", "week", *FACT_KEYS, *FACT_MEASURES
    )


def _get_market_debuts(entries: DataFrame) -> DataFrame:
    """Return each track's market debut dates, `n_countries_charted` and salt count (`n_lanes`)."""
    track_window = Window.partitionBy("track_id")
    cumulative_debuts = F.sum("n_debuts").over(track_window.orderBy("snapshot_date"))
    return (
        entries.groupBy(*TRACK_MARKET_KEY)
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            F.count("*").alias("n_entries"),
        )
        .groupBy("track_id", "snapshot_date")
        .agg(F.count("*").alias("n_debuts"), F.sum("n_entries").alias("n_entries"))
        .select(
            "track_id",
            "snapshot_date",
            cumulative_debuts.cast("int").alias("n_countries_charted"),
            (cumulative_debuts == F.col("n_debuts")).alias("is_first"),
            F.ceil(F.sum("n_entries").over(track_window) / ROWS_PER_LANE).alias(
                "n_lanes"
            ),
        )
    )


def _salt_entries_and_debuts(entries: DataFrame, debuts: DataFrame) -> DataFrame:
    """Union salted entries with debuts replicated per salt (`lane`). Only debuts have `n_lanes`."""
    is_hot_key = F.col("is_first") & (F.col("n_lanes") > 1)
    hot_key_bytes = sum_or_zero(
        F.when(is_hot_key, F.octet_length("track_id") + _ROW_BYTES)
    )
    debuts, metrics = materialize_with_metrics(debuts, hit_bytes=hot_key_bytes)
    hot_keys = debuts.where(is_hot_key).select("track_id", "n_lanes")
    entries = entries.join(
        broadcast_if_small(hot_keys, metrics["hit_bytes"]), "track_id", "left"
    )
    salt = F.pmod(F.xxhash64("market"), F.coalesce("n_lanes", F.lit(1)))
    replicated_debuts = debuts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    return union_tables(
        [entries.withColumn("lane", salt).drop("n_lanes"), replicated_debuts]
    )


def checksum_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used to compute the fact table's `signature`."""
    return {
        "n_facts": F.count("*"),
        "sum_rank": F.sum("daily_rank"),
        "sum_score": F.sum("performance_score"),
        "sum_popularity": F.sum("popularity"),
    }


def signature(facts: DataFrame) -> DataFrame:
    """Return a single row with the control totals and their two fingerprints."""
    return with_fingerprints(
        facts.agg(*[expr.alias(name) for name, expr in checksum_aggregates().items()])
    )


def with_fingerprints(control_totals: DataFrame) -> DataFrame:
    """Add two MD5 fingerprints to a row of `checksum_aggregates` results.

    `load_signature` covers ranks and points and is used to compare rebuilds. `status_signature`
    covers ranks and popularity and is used to detect stale downstream results.
    """

    def compute_fingerprint(*columns: str) -> Column:
        string_values = [
            F.coalesce(F.col(name).cast("string"), F.lit("None")) for name in columns
        ]
        return F.md5(F.concat_ws("|", *string_values))

    return control_totals.withColumns(
        {
            "load_signature": compute_fingerprint("n_facts", "sum_rank", "sum_score"),
            "status_signature": compute_fingerprint(
                "n_facts", "sum_rank", "sum_popularity"
            ),
        }
    )
