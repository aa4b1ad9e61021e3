"""Star schema exports for downstream tools, and queries to validate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.model import NO_GENRE
from chartmill.operators.combining import union_with_label
from chartmill.plans.warehouse import STAR_LAYOUTS, STAR_TABLES, Tables, Warehouse
from chartmill.scratch import materialize
from chartmill.sources.exports import BucketSpec, write_export

# Pre-join the track dimensions so the facts are joined to only one large table. That table has
# one row per track and market, which avoids skew by spreading a global hit's facts over many tasks.
# Facts compress so well that, without the MERGE hint, Spark can mistake them for the smaller side.
_DENORMALIZED_FACTS_SQL = """
    WITH line_ups AS (
        SELECT artist_group_key, array_join(sort_array(collect_list(name)), ', ') AS artist_names
        FROM bridge_artist JOIN dim_artist USING (artist_key)
        GROUP BY artist_group_key
    ), tracks AS (
        SELECT track_key, country_key, track_id, dim_track.name AS title, line_ups.artist_names,
               dim_album.name AS album_name, genre_name AS genre
        FROM dim_track
        JOIN line_ups USING (artist_group_key)
        JOIN dim_album USING (album_key)
        LEFT JOIN dim_genre USING (genre_key)
        JOIN (SELECT DISTINCT track_key, country_key FROM fact_chart) USING (track_key)
    )
    SELECT /*+ MERGE(tracks) */
           tracks.track_id, dim_market.market, dim_date.snapshot_date, dim_date.week, daily_rank,
           title, artist_names, album_name, genre, country_name, continent
    FROM fact_chart
    JOIN tracks USING (track_key, country_key)
    JOIN dim_date USING (date_key)
    JOIN dim_market USING (country_key)
"""


def export_parquet(star: Tables, target: str, n_buckets: int | None = None) -> Tables:
    """Overwrite the export with the eight tables as Snappy Parquet, partitioning facts by year.

    If `n_buckets` is set, facts are bucketed by track and market, so they join to tracks without
    being shuffled and a global hit does not skew any bucket. Bucketed facts are no longer sorted
    by week.
    """
    layouts = dict(STAR_LAYOUTS)
    if n_buckets:
        layouts["fact_chart"] = BucketSpec(
            "year", ("track_key", "country_key"), n_buckets
        )
    return write_export(
        {name: star[name] for name in STAR_TABLES}, target, "parquet", layouts
    )


def export_csv(star: Tables, target: str) -> Tables:
    """Overwrite the export with the eight tables as UTF-8 CSV with headers."""
    return write_export({name: star[name] for name in STAR_TABLES}, target, "csv")


def described_facts(star: Tables) -> DataFrame:
    """Register the tables as SQL views and join each fact to all its dimensions."""
    Warehouse(star).register_views()
    return star["fact_chart"].sparkSession.sql(_DENORMALIZED_FACTS_SQL)


def count_facts_per_member(star: Tables) -> DataFrame:
    """Return the id, name and fact count of every track, artist and market."""
    keys = ["track_key", "artist_group_key", "country_key"]
    counts = materialize(
        star["fact_chart"]
        .unpivot([], keys, "key_name", "key")
        .groupBy("key_name", "key")
        .agg(F.count("*").alias("n_facts"))
    )
    by_track, by_group, by_market = (
        counts.where(F.col("key_name") == key).select(
            F.col("key").alias(key), "n_facts"
        )
        for key in keys
    )
    by_artist = (
        star["bridge_artist"]
        .join(by_group, "artist_group_key")
        .groupBy("artist_key")
        .agg(F.sum("n_facts").alias("n_facts"))
    )

    def join_counts(
        table: str, fact_counts: DataFrame, id_col: str, name_col: str
    ) -> DataFrame:
        joined = star[table].join(fact_counts, fact_counts.columns[0], "left")
        return joined.select(id_col, name_col, F.zeroifnull("n_facts")).toDF(
            "id", "name", "n_facts"
        )

    tables = {
        "dim_track": join_counts("dim_track", by_track, "track_id", "name"),
        "dim_artist": join_counts("dim_artist", by_artist, "artist_id", "name"),
        "dim_market": join_counts("dim_market", by_market, "market", "country_name"),
    }
    return union_with_label("table_name", tables)


def compute_control_totals(star: Tables) -> DataFrame:
    """Total the facts, distinct tracks and markets, and points by year, continent and macro genre."""
    warehouse = Warehouse(star)
    per_track = warehouse.facts.groupBy("year", "track_id", "market").agg(
        F.count("*").alias("n_facts"), F.sum("performance_score").alias("points")
    )
    return (
        warehouse.with_market(
            per_track.join(warehouse.track_genres, "track_id", "left"), "continent"
        )
        .fillna(NO_GENRE, ["macro_genre"])
        .groupBy("year", "continent", "macro_genre")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count_distinct("track_id").alias("n_tracks"),
            F.count_distinct("market").alias("n_markets"),
            F.sum("points").alias("points"),
        )
    )
