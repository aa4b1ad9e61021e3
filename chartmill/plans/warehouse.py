"""Build the star schema from the normalized tables, validate it and query it."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.concurrency import run_concurrently
from chartmill.functions.text import matches_search
from chartmill.model import ALBUM_COLUMNS, SOUND_FEATURES
from chartmill.operators import dimensions, facts, history, profiling
from chartmill.operators.combining import create_counts_df, union_with_label
from chartmill.operators.constraints import require_no_violations
from chartmill.operators.genres import with_missing_string_columns
from chartmill.operators.joining import KeySet
from chartmill.operators.keys import SurrogateKeys
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.profiling import ForeignKey
from chartmill.operators.star_rules import check_star_rules
from chartmill.plans import searching
from chartmill.scratch import materialize
from chartmill.sources.exports import read_export
from chartmill.sources.layouts import Layout
from chartmill.sources.store import Draft, StoreSnapshot, Store

STAR_TABLES = (
    "dim_date",
    "dim_market",
    "dim_genre",
    "dim_track",
    "dim_artist",
    "dim_album",
    "bridge_artist",
    "fact_chart",
)
# Facts are sorted to enable data skipping by week and to cluster each track's rows.
STAR_LAYOUTS = {
    "fact_chart": Layout(
        "year", "track_id", ("week", "market", "track_id", "snapshot_date")
    ),
    "dim_track": Layout(key="track_key", sort_by=("track_key",), searched_by=("name",)),
    "dim_artist": Layout(key="artist_key", sort_by=("artist_key",)),
    "dim_album": Layout(key="album_key", sort_by=("album_key",)),
    "bridge_artist": Layout(key="artist_group_key", sort_by=("artist_group_key",)),
}
# The snapshot metadata key that stores `SurrogateKeys.moved`.
REMAPPED_KEYS = "moved_keys"

# Columns profiled for data quality before and after the build, with their expected ranges.
PROFILED_COLUMNS = {
    "track": {
        **dict.fromkeys(SOUND_FEATURES, (0, 1)),
        "duration_ms": (1000, 900_000),
        "genre": None,
    },
    "artist": {"genre": None},
    "entry": {
        "daily_rank": (1, 200),
        "popularity": (0, 100),
        "daily_movement": None,
        "weekly_movement": None,
    },
}

Tables = Mapping[str, DataFrame]


def build_dimension_tables(
    normalized: Tables, market_meta: DataFrame, rules: KeywordRules
) -> tuple[Tables, SurrogateKeys]:
    """Build the six dimensions and the artist bridge; return them with their surrogate keys."""
    artist_names = dimensions.line_ups(normalized["credits"])
    tracks = with_missing_string_columns(normalized["tracks"], "genre")
    tracks = materialize(tracks.join(artist_names, "track_id", "left"))
    artists = with_missing_string_columns(normalized["artists"], "genre")
    keys = SurrogateKeys.distinct_for(
        tracks.select(F.explode(F.array("track_id", "artist_names", "genre"))),
        artists.select(F.explode(F.array("artist_id", "genre"))),
        normalized["albums"].select("album_id"),
        normalized["markets"].select("market"),
    )
    tables = {
        "dim_date": normalized["calendar"],
        "dim_market": dimensions.dim_market(normalized["markets"], market_meta, keys),
        "dim_genre": dimensions.dim_genre(tracks, artists, rules, keys),
        "dim_track": build_tracks_with_foreign_keys(tracks, keys),
        "dim_artist": dimensions.dim_artist(artists, rules, keys),
        "dim_album": dimensions.dim_album(normalized["albums"], keys),
        "bridge_artist": bridge_artist(tracks.where(F.isnotnull("artist_names")), keys),
    }
    return tables, keys


def build_tracks_with_foreign_keys(tracks: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Build `dim_track` rows, including artist names and the foreign keys copied to the facts."""
    extra_columns = ("artist_names", "album_key", "artist_group_key")
    return dimensions.dim_track(
        facts.with_track_foreign_keys(tracks, keys), keys, *extra_columns
    )


def bridge_artist(artist_groups: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Build `bridge_artist` rows from the `artist_names` column."""
    bridge = dimensions.artist_bridge(artist_groups, keys)
    return bridge.select("artist_group_key", "artist_key", "weight_factor")


def with_fact_table(
    normalized: Tables,
    tables: Tables,
    keys: SurrogateKeys,
    partition_key_fn: facts.PartitionKeyFn | None = None,
) -> Tables:
    """Return the tables from `build_dimension_tables` with `fact_chart` added."""
    fact_chart = facts.build_facts(
        normalized["entries"], tables["dim_track"], keys, partition_key_fn
    )
    return {**tables, "fact_chart": fact_chart}


def build_star_tables(
    normalized: Tables, market_meta: DataFrame, rules: KeywordRules
) -> Tables:
    """Build all eight star schema tables."""
    return with_fact_table(
        normalized, *build_dimension_tables(normalized, market_meta, rules)
    )


def get_star_layouts(
    spark: SparkSession, n_tracks: int, n_entries: int
) -> dict[str, Layout]:
    """Return `STAR_LAYOUTS` sized for the given row counts.

    The track count also approximates the number of artists, albums and artist groups.
    """
    return {
        name: layout.sized_for(spark, n_entries if name == "fact_chart" else n_tracks)
        for name, layout in STAR_LAYOUTS.items()
    }


def write_star_schema(
    normalized: Tables, market_meta: DataFrame, rules: KeywordRules, draft: Draft
) -> None:
    """Replace the entire contents of `draft` with the eight star schema tables."""
    (tables, keys), *row_counts = run_concurrently(
        draft.spark,
        lambda: build_dimension_tables(normalized, market_meta, rules),
        normalized["tracks"].count,
        normalized["entries"].count,
    )
    draft.start_empty()
    draft.notes[REMAPPED_KEYS] = keys.moved
    layouts = get_star_layouts(draft.spark, *row_counts)
    tables = with_fact_table(normalized, tables, keys, layouts["fact_chart"].gathering)
    draft.replace_all(tables, layouts, gathered=["fact_chart"])


def build_warehouse(
    normalized: Tables, market_meta: DataFrame, rules: KeywordRules, warehouse: Store
) -> StoreSnapshot:
    """Atomically replace all eight star schema tables and the reports from `check_and_report`.

    An existing search index is rebuilt in the same transaction.
    """
    checksum_aggs = facts.checksum_aggregates()
    with warehouse.publish() as draft:
        was_indexed = searching.has_search_index(draft)
        draft.watch("fact_chart", checksum_aggs)
        write_star_schema(normalized, market_meta, rules, draft)
        checksums = create_counts_df(
            draft.spark,
            {name: draft.observed["fact_chart"][name] for name in checksum_aggs},
        )
        check_and_report(normalized, draft, facts.with_fingerprints(checksums))
        if was_indexed:
            searching.write_name_indexes(draft)
    return draft


def store_track_history(feed: DataFrame, store: Store) -> DataFrame:
    """Overwrite `track_history` with the version history of every track."""
    with store.publish() as draft:
        return draft.replace("track_history", history.build_track_versions(feed))


def check_and_report(normalized: Tables, draft: Draft, signature: DataFrame) -> None:
    """Validate the star schema in `draft` and write its data quality reports.

    The reports are `table_counts`, `signature`, `link_checks`, `rule_checks`, `layer_profiles` and
    `quality_change`. Raise IntegrityError on orphaned foreign keys, duplicate keys or violations
    of a binding rule.
    """
    star = {name: draft[name] for name in STAR_TABLES}
    link_checks, rule_checks, *_ = run_concurrently(
        draft.spark,
        lambda: draft.replace("link_checks", check_star_links(star)),
        lambda: draft.replace("rule_checks", check_star_rules(star)),
        lambda: draft.replace("layer_profiles", layer_profiles(normalized, star)),
        lambda: draft.replace("signature", signature),
    )
    require_no_violations(link_checks, "n_orphans", "n_repeated_keys")
    require_no_violations(rule_checks.where("is_binding"), "n_violations")
    summarize_profiles(draft)


def summarize_profiles(draft: Draft) -> None:
    """Write `quality_change` and `table_counts` (with skipped entries) using `layer_profiles`."""
    profiles = draft["layer_profiles"]
    n_entries = profiles.where("layer = 'source' AND table_name = 'entry'").agg(
        F.max("n_rows")
    )
    n_skipped = F.when(
        F.col("table_name") == "fact_chart", n_entries.scalar() - F.col("n_rows")
    )
    counts = draft.row_counts(STAR_TABLES).withColumn(
        "n_skipped", n_skipped.otherwise(0)
    )
    quality_change = profiling.compare_completeness(profiles)
    draft.replace_all({"quality_change": quality_change, "table_counts": counts})


def layer_profiles(normalized: Tables, star: Tables) -> DataFrame:
    """Profile the `source` (normalized tables) and `warehouse` (star schema) layers."""
    artists = star["dim_artist"].withColumnRenamed("genre_raw", "genre")
    layers = {
        "source": _profile_layer(
            *[normalized[name] for name in ("tracks", "artists", "entries")]
        ),
        "warehouse": _profile_layer(star["dim_track"], artists, star["fact_chart"]),
    }
    return union_with_label("layer", layers)


def _profile_layer(
    tracks: DataFrame, artists: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute data quality metrics for the profiled columns in one layer."""
    tables = {
        "track": with_missing_string_columns(tracks, "genre"),
        "artist": with_missing_string_columns(artists, "genre"),
        "entry": entries,
    }
    return union_with_label(
        "table_name",
        {
            name: profiling.profile_columns(tables[name], PROFILED_COLUMNS[name])
            for name in tables
        },
    )


def check_star_links(star: Tables) -> DataFrame:
    """Check referential integrity: every foreign key should match exactly one row."""
    fact = star["fact_chart"]
    bridge = star["bridge_artist"]
    tracks = star["dim_track"]
    groups = (
        star.get("line_ups", tracks)
        .select("artist_group_key", "artist_names")
        .distinct()
    )
    bridge_groups = bridge.select("artist_group_key").distinct()
    genre_refs = (
        tracks.select("genre_key")
        .union(star["dim_artist"].select("genre_key"))
        .dropna()
    )
    return profiling.check_foreign_keys(
        {
            "fact_date": ForeignKey(fact, star["dim_date"], "date_key"),
            "fact_market": ForeignKey(fact, star["dim_market"], "country_key"),
            "fact_track": ForeignKey(fact, tracks, "track_key"),
            "fact_album": ForeignKey(fact, star["dim_album"], "album_key"),
            "fact_group": ForeignKey(fact, bridge_groups, "artist_group_key"),
            "bridge_group": ForeignKey(bridge, groups, "artist_group_key"),
            "bridge_artist": ForeignKey(bridge, star["dim_artist"], "artist_key"),
            "genre": ForeignKey(genre_refs, star["dim_genre"], "genre_key"),
        }
    )


class Warehouse(Charts):
    """Chart data backed by the star schema tables.

    Filtering by year or title prunes the fact table scan, and searches use the name index if the
    warehouse has one.
    """

    def __init__(self, tables: Tables):
        self.tables = tables

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open the current snapshot of a warehouse, or a warehouse export."""
        snapshot = Store(spark, folder).current() or read_export(spark, folder)
        if missing := [name for name in STAR_TABLES if name not in snapshot]:
            raise FileNotFoundError(
                f"{folder} holds no warehouse: it lacks {', '.join(missing)}"
            )
        return cls(snapshot)

    def register_views(self) -> None:
        """Register each star schema table as a temporary view with the same name."""
        for name in STAR_TABLES:
            self.tables[name].createOrReplaceTempView(name)

    def row_count(self, name: str) -> int:
        """Return the number of rows in a star schema table."""
        if isinstance(self.tables, StoreSnapshot):
            return self.tables.row_count(name)
        return self.tables[name].count()

    @cached_property
    def all_facts(self) -> DataFrame:
        return self.tables["fact_chart"]

    def all_facts_of(self, tracks: KeySet) -> DataFrame:
        return self._rows_with("fact_chart", "track_id", tracks, spread_by="market")

    def with_reach(self, facts: DataFrame) -> DataFrame:
        return facts

    def tracks(self, *attributes: str) -> DataFrame:
        return self._described(self.tables["dim_track"], attributes, are_few=False)

    def tracks_titled(self, title: str, *attributes: str) -> DataFrame:
        matching_tracks = self.tables["dim_track"].where(F.col("name") == title)
        return self._described(matching_tracks, attributes, are_few=True)

    def tracks_matching(self, text: str, *attributes: str) -> DataFrame:
        return self._described(
            self._matching("dim_track", text), attributes, are_few=True
        )

    def artists_matching(self, text: str) -> DataFrame:
        return self._matching("dim_artist", text).select(
            F.col("name").alias("artist_name")
        )

    @property
    def track_genres(self) -> DataFrame:
        labelled = self.tables["dim_track"].join(self.tables["dim_genre"], "genre_key")
        return labelled.select("track_id", "genre", "macro_genre")

    @property
    def credits(self) -> DataFrame:
        members = self.tables["bridge_artist"].join(
            self.tables["dim_artist"], "artist_key"
        )
        groups = self.tables["dim_track"].select("track_id", "artist_group_key")
        credits = groups.join(members, "artist_group_key")
        return credits.select(
            "track_id", F.col("name").alias("artist_name"), "weight_factor"
        )

    @property
    def artist_names(self) -> DataFrame:
        return self.tables["dim_artist"].select(F.col("name").alias("artist_name"))

    @property
    def artist_genres(self) -> DataFrame:
        labelled = self.tables["dim_artist"].where(F.isnotnull("genre_raw"))
        return labelled.select(
            "artist_id", F.col("genre_raw").alias("genre"), "macro_genre"
        )

    @property
    def market_meta(self) -> DataFrame:
        return self.tables["dim_market"]

    def _described(
        self, tracks: DataFrame, attributes: Sequence[str], are_few: bool
    ) -> DataFrame:
        tracks = tracks.withColumnRenamed("name", "title")
        if set(attributes) & set(ALBUM_COLUMNS):
            if are_few:
                album_keys = KeySet(tracks.select("album_key"))
                albums = self._rows_with("dim_album", "album_key", album_keys)
            else:
                albums = self.tables["dim_album"]
            albums = albums.select("album_key", "name", "release_date")
            tracks = tracks.join(albums.toDF("album_key", *ALBUM_COLUMNS), "album_key")
        return tracks.select("track_id", *attributes)

    def _matching(self, dimension: str, text: str) -> DataFrame:
        if isinstance(self.tables, StoreSnapshot) and searching.has_search_index(
            self.tables
        ):
            candidates = searching.find_candidate_members(self.tables, dimension, text)
        else:
            candidates = self.tables[dimension]
        return candidates.where(matches_search("name", text))

    def _rows_with(
        self, name: str, column: str, keys: KeySet, spread_by: str | None = None
    ) -> DataFrame:
        if isinstance(self.tables, StoreSnapshot):
            return self.tables.rows_with(name, column, keys, spread_by)
        return keys.among(self.tables[name], column, spread_by)
