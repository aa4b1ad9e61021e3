"""Row-level diff of two star schemas. Surrogate key values do not affect the result."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.concurrency import run_concurrently
from chartmill.functions.text import join_names
from chartmill.model import GRAIN, MARKET_ATTRIBUTES, SOUND_FEATURES, TRACK_MARKET_KEY
from chartmill.operators.combining import union_with_label
from chartmill.operators.facts import FACT_MEASURES
from chartmill.operators.joining import HashFilter, salted_join
from chartmill.operators.star_rules import BAND_COLUMNS
from chartmill.operators.stretches import Stretches
from chartmill.scratch import materialize

CHANGE_TYPES = ADDED, REMOVED, CHANGED = "added", "removed", "changed"

# For each table, the natural key to join on and the value columns to compare.
COMPARED_COLUMNS = {
    "dim_date": (
        ["snapshot_date"],
        ["year", "quarter", "month", "week", "iso_year", "day_of_week", "season"],
    ),
    "dim_market": (["market"], MARKET_ATTRIBUTES),
    "dim_genre": (["genre_name"], ["macro_genre"]),
    "dim_track": (
        ["track_id"],
        ["name", "duration_ms", "is_explicit", *SOUND_FEATURES, *BAND_COLUMNS, "genre"],
    ),
    "dim_artist": (["artist_id"], ["name", "genre_raw", "macro_genre"]),
    "dim_album": (
        ["album_id"],
        ["name", "release_date", "release_year", "release_decade"],
    ),
    "bridge_artist": (["members", "artist_name"], ["weight_factor"]),
    "fact_chart": (GRAIN, ["year", *FACT_MEASURES, "album_id", "members"]),
}

_LINK_COLUMNS = ("album_key", "artist_group_key")

StarSchema = Mapping[str, DataFrame]


def diff_star_schemas(before: StarSchema, after: StarSchema) -> DataFrame:
    """Return the `outcome` and the `before` and `after` values per `table_name` and `natural_key`.

    Keys and values are JSON objects, and comparisons are null-safe. Unchanged rows are omitted.
    Facts are joined only in the buckets that differ (see `Stretches`); the rest are never shuffled.
    """
    spark = before["fact_chart"].sparkSession
    sides = run_concurrently(
        spark, *[partial(_resolve_natural_keys, star) for star in (before, after)]
    )
    changed_buckets = _find_changed_buckets(*sides)
    for side in sides:
        facts = changed_buckets.likely(side["fact_chart"]).withColumn(
            "link", F.struct(*_LINK_COLUMNS)
        )
        side["fact_chart"] = salted_join(
            facts, side["links"], "link", F.struct(*TRACK_MARKET_KEY)
        )
    return union_with_label(
        "table_name",
        {
            name: _diff_table(name, *[side[name] for side in sides])
            for name in COMPARED_COLUMNS
        },
    )


def _diff_table(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key_columns, value_columns = COMPARED_COLUMNS[table_name]

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*key_columns).alias("natural_key"),
            F.struct(*value_columns).alias(side),
        )

    def to_json(column: str) -> Column:
        return F.to_json(column, {"ignoreNullFields": "false"}).alias(column)

    change_type = F.when(F.isnull("before"), ADDED).when(F.isnull("after"), REMOVED)
    change_type = change_type.otherwise(CHANGED).alias("outcome")
    return (
        pack_structs(before, "before")
        .join(pack_structs(after, "after"), "natural_key", "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            to_json("natural_key"), change_type, to_json("before"), to_json("after")
        )
    )


def _resolve_natural_keys(star: StarSchema) -> dict[str, DataFrame]:
    """Add artist names to the bridge, and a `links` lookup from fact keys to albums and artists.

    The data may be heavily skewed towards one artist or album, so these joins are salted.
    """
    artists = star["dim_artist"].select(
        "artist_key", F.col("name").alias("artist_name")
    )
    group_key = "artist_group_key"
    bridge = materialize(
        salted_join(star["bridge_artist"], artists, "artist_key", group_key, "left")
    )
    groups = bridge.groupBy(group_key).agg(
        join_names(F.collect_list("artist_name")).alias("members")
    )

    albums = star["dim_album"].select("album_key", "album_id")
    link_key = F.struct(*_LINK_COLUMNS)
    links = materialize(star["fact_chart"].select(*_LINK_COLUMNS).distinct())
    links = materialize(salted_join(links, albums, "album_key", group_key, "left"))
    links = salted_join(links, groups, group_key, "album_key", "left")
    links = materialize(links.select(link_key.alias("link"), "album_id", "members"))
    return {
        **{name: star[name] for name in COMPARED_COLUMNS},
        "bridge_artist": bridge.join(groups, group_key, "left"),
        "fact_chart": star["fact_chart"].select(
            *GRAIN, "year", *FACT_MEASURES, *_LINK_COLUMNS
        ),
        "links": links,
    }


def _find_changed_buckets(before: StarSchema, after: StarSchema) -> HashFilter:
    """Return a filter for buckets whose facts differ or whose foreign keys resolve differently."""
    mapping_counts = (
        before["links"].union(after["links"]).distinct().groupBy("link").count()
    )
    remapped_keys = mapping_counts.where(F.col("count") > 1).select("link.*")
    remapped_filter = HashFilter(
        remapped_keys.select(F.xxhash64(*_LINK_COLUMNS)), F.xxhash64(*_LINK_COLUMNS)
    )
    old_facts = before["fact_chart"]
    new_facts = after["fact_chart"]
    return Stretches.of_stays().differing(
        old_facts, new_facts, doubtful=remapped_filter.likely(new_facts)
    )
