"""Incrementally update dimensions and reports after a merge, without a full scan.

A warehouse that supports merges stores four state tables alongside the star schema:

- `reference_counts`: the number of clean rows referencing each date, market and album, and of
  tracks referencing each artist group. A dimension member is deleted when its count reaches zero.
- `line_ups` and `credits`: the artists in each group, and their order on each track.
- `value_counts`: the frequency of each value in the profiled columns, which keeps distinct counts
  exact when rows are deleted.

Genre changes propagate one hop in each direction. An artist whose credits changed is relabelled,
and if the label differs, so are that artist's other tracks. Reports are additive over rows, so each
is updated by computing it on the affected slice of the star schema before and after the merge.
"""

from collections.abc import Callable, Sequence
from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.concurrency import run_concurrently
from chartmill.functions.dates import date_key
from chartmill.functions.ids import album_id, content_hash_id
from chartmill.functions.measures import chart_points
from chartmill.functions.numbers import sum_or_zero
from chartmill.model import ALBUM_COLUMNS
from chartmill.operators import cleaning, dimensions, facts, genres, profiling
from chartmill.operators.catalogue import classify_catalogue
from chartmill.operators.cleaning import CleanRows
from chartmill.operators.combining import union_tables, union_with_label
from chartmill.operators.constraints import require_no_violations
from chartmill.operators.deltas import (
    SIGN_COLUMN,
    sum_counts,
    as_inserts,
    update_counts,
    compute_delta,
)
from chartmill.operators.joining import KeySet
from chartmill.operators.keys import SurrogateKeys
from chartmill.operators.star_rules import check_star_rules
from chartmill.plans import searching, warehouse
from chartmill.plans.derived import LabelledArtists, build_normalized_tables
from chartmill.plans.warehouse import REMAPPED_KEYS, PROFILED_COLUMNS, Tables
from chartmill.scratch import materialize
from chartmill.sources.inputs import Inputs
from chartmill.sources.layouts import Layout
from chartmill.sources.store import Draft, StoreSnapshot
from chartmill.sources.upserts import replace_rows

STATE_TABLE_LAYOUTS = {
    "reference_counts": Layout(key="key", sort_by=("key",)),
    "line_ups": Layout(key="artist_group_key", sort_by=("artist_group_key",)),
    "credits": Layout(
        key="track_id", sort_by=("artist_id",), searched_by=("artist_id",)
    ),
    "value_counts": Layout(),
}

# The key column of each reference-counted table.
_REF_COUNTED_KEYS = {
    "dim_date": "date_key",
    "dim_market": "country_key",
    "dim_album": "album_key",
    "line_ups": "artist_group_key",
}
# Count each dimension's columns separately: their combined cardinality is close to the row count.
_REFERENCING_COLUMNS = {
    "dim_date": ("snapshot_date",),
    "dim_market": ("market",),
    "dim_album": ALBUM_COLUMNS,
}
_MEMBER_KEY = ("table_name", "key")
_VALUE_COUNT_KEY = ("layer", "table_name", "column_name", "value")


def side_inputs_digest(inputs: Inputs) -> str:
    """Return a digest of every input the dimensions depend on, excluding the chart rows."""
    tables = {
        "catalogue": inputs.catalogue,
        "log": inputs.lookup_log,
        "responses": inputs.lookup_responses,
        "markets": inputs.market_meta,
        "rules": inputs.genre_rules.table,
    }
    hashes = union_tables(
        df.select(F.xxhash64(F.lit(name), F.to_json(F.struct("*"))).alias("hash"))
        for name, df in tables.items()
    )
    return str(hashes.agg(F.sum(F.col("hash").cast("decimal(20)"))).first()[0])


def rebuild_dimensions(inputs: Inputs, clean: CleanRows, draft: Draft) -> None:
    """Rebuild dimensions, reports and state tables, plus the facts if the key remapping changed."""
    normalized = build_normalized_tables(inputs, clean)
    tables, keys = warehouse.build_dimension_tables(
        normalized, inputs.market_meta, inputs.genre_rules
    )
    n_tracks = normalized["tracks"].count()
    if keys.moved != draft.notes.get(REMAPPED_KEYS, {}):
        tables = warehouse.with_fact_table(normalized, tables, keys)
    draft.notes[REMAPPED_KEYS] = keys.moved
    layouts = warehouse.get_star_layouts(
        draft.spark, n_tracks, draft.row_count("clean_rows")
    )
    draft.replace_all(tables, layouts)

    ref_deltas = _diff_references(clean.rows.limit(0), clean.rows)
    state_tables = {
        "reference_counts": _count_references(
            ref_deltas, as_inserts(draft["dim_track"]), keys
        ),
        "line_ups": _distinct_artist_groups(draft["dim_track"]),
        "credits": clean.credits,
        "value_counts": _count_profiled_values(clean.entries, draft),
    }
    layouts = {
        name: STATE_TABLE_LAYOUTS[name].sized_for(draft.spark, n_tracks)
        for name in state_tables
    }
    signature = facts.signature(draft["fact_chart"])
    run_concurrently(
        draft.spark,
        partial(draft.replace_all, state_tables, layouts),
        partial(warehouse.check_and_report, normalized, draft, signature),
    )
    if searching.has_search_index(draft):
        searching.write_name_indexes(draft)


class IncrementalUpdate:
    """Updates dimensions and reports once `draft` has the new clean rows and facts for `tracks`.

    `old` and `new` hold all clean rows for those tracks, in the `before` snapshot and in `draft`.
    """

    def __init__(
        self,
        inputs: Inputs,
        before: StoreSnapshot,
        draft: Draft,
        tracks: KeySet,
        old: CleanRows,
        new: CleanRows,
    ):
        self._inputs = inputs
        self._before = before
        self._draft = draft
        self._tracks = tracks
        self._old = old
        self._new = new
        self._keys = SurrogateKeys(draft.notes.get(REMAPPED_KEYS))

    def run(self) -> None:
        """Apply the update. Raise IntegrityError if validation fails, e.g. on a key collision."""
        artist_changes, affected_tracks = self._update_artists()
        track_changes, track_keys = self._update_tracks(affected_tracks)
        updates = [
            partial(self._update_members, track_changes),
            partial(self._update_genres, track_changes, artist_changes),
        ]
        if searching.has_search_index(self._draft):
            updates.append(
                partial(searching.reindex, self._draft, "dim_track", track_changes)
            )
            updates.append(
                partial(searching.reindex, self._draft, "dim_artist", artist_changes)
            )
        album_keys, *_ = run_concurrently(self._draft.spark, *updates)
        self._update_reports(*self._slices(track_keys, album_keys))

    def _update_artists(self) -> tuple[DataFrame, KeySet]:
        """Update credits and artists; return the `dim_artist` delta and track IDs to relabel."""
        draft = self._draft
        existing = draft.rows_with("credits", "track_id", self._tracks)
        credit_key = ["track_id", "artist_id"]
        credit_changes = replace_rows(
            draft, "credits", existing, self._new.credits, credit_key
        )
        artist_ids = KeySet(credit_changes.select("artist_id"))
        existing = self._stored_members(
            "dim_artist", "artist_key", "artist_id", artist_ids
        )
        if artist_ids.is_empty:
            return as_inserts(existing), self._tracks

        credits = materialize(
            draft.rows_with("credits", "artist_id", artist_ids, "track_id")
        )
        artists = LabelledArtists(
            self._inputs_for(artist_ids, credits), lambda: credits
        ).artists
        artists = dimensions.dim_artist(artists, self._inputs.genre_rules, self._keys)
        changes = replace_rows(draft, "dim_artist", existing, artists, ["artist_id"])
        affected_credits = KeySet(changes.select("artist_id")).among(
            credits, "artist_id", "track_id"
        )
        return changes, KeySet(
            self._tracks.table.union(affected_credits.select("track_id"))
        )

    def _inputs_for(self, artist_ids: KeySet, credits: DataFrame) -> Inputs:
        """Return the inputs filtered to the rows that determine the given artists' genres."""
        inputs = copy(self._inputs)
        catalogue = self._inputs.catalogue
        catalogue_credits = catalogue.select(
            "track_id", content_hash_id("artist").alias("artist_id")
        )
        catalogue_credits = artist_ids.among(catalogue_credits, "artist_id", "track_id")
        track_ids = KeySet(
            catalogue_credits.select("track_id").union(credits.select("track_id"))
        )
        inputs.catalogue = track_ids.among(catalogue, "track_id", "row_seq")
        inputs.lookup_log = artist_ids.among(inputs.lookup_log, "artist_id", "log_seq")
        inputs.lookup_responses = artist_ids.among(
            inputs.lookup_responses, "artist_id", "response_id"
        )
        return inputs

    def _update_tracks(self, track_ids: KeySet) -> tuple[DataFrame, KeySet]:
        """Update `dim_track`; return its delta and the surrogate keys of all affected tracks."""
        draft, keys = self._draft, self._keys
        existing = self._stored_members("dim_track", "track_key", "track_id", track_ids)
        incoming = cleaning.extract_tracks(self._new.first_rows)
        incoming = incoming.join(
            dimensions.line_ups(self._new.credits), "track_id", "left"
        )
        incoming = warehouse.build_tracks_with_foreign_keys(
            genres.with_missing_string_columns(incoming, "genre"), keys
        )
        existing_only = existing.join(
            incoming.select("track_id"), "track_id", "left_anti"
        )
        unlabelled = incoming.unionByName(existing_only).drop("genre", "genre_key")

        credits = materialize(draft.rows_with("credits", "track_id", track_ids))
        artist_keys = KeySet(credits.select(keys.of("artist_id")))
        artists = draft.rows_with("dim_artist", "artist_key", artist_keys)
        catalogue = track_ids.among(self._inputs.catalogue, "track_id", "row_seq")
        classified = classify_catalogue(catalogue, self._inputs.genre_rules)
        labelled = genres.fill_tracks_from_artists(
            genres.label_tracks_from_catalogue(unlabelled, classified),
            credits,
            artists.withColumnRenamed("genre_raw", "genre"),
        )
        labelled = labelled.withColumn("genre_key", keys.of("genre")).select(
            existing.columns
        )
        changes = replace_rows(draft, "dim_track", existing, labelled, ["track_id"])
        return changes, KeySet(track_ids.table.select(keys.of("key")))

    def _stored_members(
        self, name: str, key: str, natural_key: str, members: KeySet
    ) -> DataFrame:
        surrogate_keys = KeySet(members.table.select(self._keys.of("key")))
        return members.among(
            self._draft.rows_with(name, key, surrogate_keys), natural_key
        )

    def _update_members(self, track_changes: DataFrame) -> KeySet:
        """Update reference counts, insert or delete members, and return the affected album keys."""
        draft, keys = self._draft, self._keys
        ref_deltas = _diff_references(self._old.rows, self._new.rows)
        writes = [partial(materialize, df) for df in ref_deltas.values()]
        ref_deltas = dict(zip(ref_deltas, run_concurrently(draft.spark, *writes)))
        count_deltas = materialize(_count_references(ref_deltas, track_changes, keys))
        old_counts = draft.rows_with(
            "reference_counts", "key", KeySet(count_deltas.select("key"))
        )
        counts = materialize(sum_counts(_MEMBER_KEY, old_counts, count_deltas))

        def sync_table(name: str, incoming: DataFrame) -> tuple[KeySet, DataFrame]:
            key = _REF_COUNTED_KEYS[name]
            member_counts = counts.where(F.col("table_name") == name).withColumnRenamed(
                "key", key
            )
            affected_keys = KeySet(
                member_counts.select(F.col(key).cast(incoming.schema[key].dataType))
            )
            old = draft.rows_with(name, key, affected_keys)
            new = old.union(incoming).distinct()
            new = new.join(member_counts.where("n_references > 0"), key, "left_semi")
            return affected_keys, replace_rows(draft, name, old, new, [key])

        def sync_artist_groups() -> None:
            _, changes = sync_table("line_ups", _distinct_artist_groups(track_changes))
            old, new = (changes.where(F.col(SIGN_COLUMN) == sign) for sign in (-1, 1))
            bridges = warehouse.bridge_artist(old, keys), warehouse.bridge_artist(
                new, keys
            )
            replace_rows(
                draft, "bridge_artist", *bridges, ["artist_group_key", "artist_key"]
            )

        def sync_markets() -> None:
            """Recompute all of `dim_market`, as a market's pick list position depends on the rest."""
            old = draft["dim_market"]
            unreferenced = counts.where("n_references = 0")
            unreferenced = unreferenced.where("table_name = 'dim_market'").selectExpr(
                "key AS country_key"
            )
            markets = old.select("market").union(
                ref_deltas["dim_market"].select("market")
            )
            markets = markets.withColumn("country_key", keys.of("market"))
            markets = markets.join(unreferenced, "country_key", "left_anti")
            new = dimensions.dim_market(markets, self._inputs.market_meta, keys)
            replace_rows(draft, "dim_market", old, new, ["market"])

        positive_counts = counts.where("n_references > 0")
        changed_albums = cleaning.extract_albums(ref_deltas["dim_album"])
        (album_keys, _), *_ = run_concurrently(
            draft.spark,
            lambda: sync_table("dim_album", dimensions.dim_album(changed_albums, keys)),
            lambda: sync_table("dim_date", dimensions.dim_date(ref_deltas["dim_date"])),
            lambda: replace_rows(
                draft, "reference_counts", old_counts, positive_counts, _MEMBER_KEY
            ),
            sync_artist_groups,
            sync_markets,
        )
        return album_keys

    def _update_genres(
        self, track_changes: DataFrame, artist_changes: DataFrame
    ) -> None:
        """Update `dim_genre`, using its track and artist counts as reference counts."""
        existing = self._draft["dim_genre"]
        genre_counts = sum_counts(
            ["genre"],
            existing.selectExpr("genre_name AS genre", "n_tracks", "n_artists"),
            track_changes.selectExpr("genre", f"{SIGN_COLUMN} n_tracks", "0 n_artists"),
            artist_changes.selectExpr(
                "genre_raw AS genre", "0 n_tracks", f"{SIGN_COLUMN} n_artists"
            ),
        ).where("genre IS NOT NULL AND n_tracks + n_artists > 0")
        updated = dimensions.build_dim_genre_from_counts(
            genre_counts, self._inputs.genre_rules, self._keys
        )
        replace_rows(self._draft, "dim_genre", existing, updated, ["genre_name"])

    def _slices(
        self, track_keys: KeySet, affected_albums: KeySet
    ) -> tuple[Tables, Tables]:
        """Return before and after slices covering the changed rows and the rows they reference."""
        snapshots = self._before, self._draft
        slices = [
            {n: snapshot[n] for n in ("dim_date", "dim_market", "dim_genre")}
            for snapshot in snapshots
        ]

        def add_to_slices(
            name: str, column: str, keys: KeySet, spread_by: str | None = None
        ) -> None:
            for tables, snapshot in zip(slices, snapshots):
                tables[name] = snapshot.rows_with(name, column, keys, spread_by)

        def get_referenced_keys(name: str, column: str) -> DataFrame:
            return union_tables(tables[name].select(column) for tables in slices)

        add_to_slices("fact_chart", "track_id", self._tracks, "market")
        add_to_slices("dim_track", "track_key", track_keys)
        album_keys = get_referenced_keys("dim_track", "album_key").union(
            affected_albums.table
        )
        add_to_slices("dim_album", "album_key", KeySet(album_keys))
        group_keys = KeySet(get_referenced_keys("dim_track", "artist_group_key"))
        add_to_slices("line_ups", "artist_group_key", group_keys)
        add_to_slices("bridge_artist", "artist_group_key", group_keys)
        add_to_slices(
            "dim_artist",
            "artist_key",
            KeySet(get_referenced_keys("bridge_artist", "artist_key")),
        )
        return tuple(slices)

    def _update_reports(self, old: Tables, new: Tables) -> None:
        draft = self._draft

        def update_report(
            name: str, group_by: Sequence[str], report_fn: Callable[[Tables], DataFrame]
        ) -> DataFrame:
            return draft.replace(
                name,
                update_counts(group_by, draft[name], report_fn(old), report_fn(new)),
            )

        def update_value_counts() -> DataFrame:
            slice_counts = _count_profiled_values(
                self._old.entries, old
            ), _count_profiled_values(self._new.entries, new)
            counts = update_counts(
                _VALUE_COUNT_KEY, draft["value_counts"], *slice_counts
            )
            return draft.replace("value_counts", counts.where("n_rows > 0"))

        link_checks, rule_checks, value_counts = run_concurrently(
            draft.spark,
            partial(
                update_report, "link_checks", ["relation"], warehouse.check_star_links
            ),
            partial(
                update_report,
                "rule_checks",
                ["rule_name", "is_binding"],
                check_star_rules,
            ),
            update_value_counts,
        )
        require_no_violations(link_checks, "n_orphans", "n_repeated_keys")
        require_no_violations(rule_checks.where("is_binding"), "n_violations")
        draft.replace_all(
            {
                "layer_profiles": _build_layer_profiles(value_counts),
                "signature": _compute_signature(value_counts),
            }
        )
        warehouse.summarize_profiles(draft)


def _diff_references(old_rows: DataFrame, new_rows: DataFrame) -> Tables:
    """For each dimension, compute the delta of the clean-row columns that reference it."""
    return {
        name: compute_delta(old_rows.select(*columns), new_rows.select(*columns))
        for name, columns in _REFERENCING_COLUMNS.items()
    }


def _count_references(
    ref_deltas: Tables, tracks: DataFrame, keys: SurrogateKeys
) -> DataFrame:
    """Sum signed reference and track deltas into a net `n_references` per `table_name` and `key`."""

    def select_references(df: DataFrame, name: str, key: Column) -> DataFrame:
        return df.select(F.lit(name), key.cast("long"), SIGN_COLUMN).toDF(
            *_MEMBER_KEY, SIGN_COLUMN
        )

    albums = ref_deltas["dim_album"].withColumn("album_id", album_id())
    return (
        select_references(ref_deltas["dim_date"], "dim_date", date_key("snapshot_date"))
        .union(
            select_references(ref_deltas["dim_market"], "dim_market", keys.of("market"))
        )
        .union(select_references(albums, "dim_album", keys.of("album_id")))
        .union(
            select_references(tracks, "line_ups", F.col("artist_group_key")).dropna()
        )
        .groupBy(*_MEMBER_KEY)
        .agg(F.sum(SIGN_COLUMN).alias("n_references"))
    )


def _distinct_artist_groups(tracks: DataFrame) -> DataFrame:
    return tracks.select("artist_group_key", "artist_names").dropna().distinct()


def _count_profiled_values(entries: DataFrame, star: Tables) -> DataFrame:
    """Count the values of the profiled columns in the source and warehouse layers.

    Dimension values map one-to-one to source values, so their counts are reused for both layers.
    """
    artists = star["dim_artist"].withColumnRenamed("genre_raw", "genre")

    def count_values(name: str, df: DataFrame, *layers: str) -> DataFrame:
        counts = profiling.value_counts(df, PROFILED_COLUMNS[name])
        return counts.select(F.explode(F.lit(list(layers))), F.lit(name), "*")

    tables = [
        count_values("entry", entries, "source"),
        count_values("entry", star["fact_chart"], "warehouse"),
        count_values("track", star["dim_track"], "source", "warehouse"),
        count_values("artist", artists, "source", "warehouse"),
    ]
    return union_tables(table.toDF(*_VALUE_COUNT_KEY, "n_rows") for table in tables)


def _build_layer_profiles(value_counts: DataFrame) -> DataFrame:
    def profile_table(layer: str, name: str) -> DataFrame:
        counts = value_counts.where(
            (F.col("layer") == layer) & (F.col("table_name") == name)
        )
        return profiling.profile_from_value_counts(counts, PROFILED_COLUMNS[name])

    def profile_layer(layer: str) -> DataFrame:
        return union_with_label(
            "table_name",
            {name: profile_table(layer, name) for name in PROFILED_COLUMNS},
        )

    return union_with_label(
        "layer", {layer: profile_layer(layer) for layer in ("source", "warehouse")}
    )


def _compute_signature(value_counts: DataFrame) -> DataFrame:
    measures = {
        name: F.when(F.col("column_name") == name, F.col("value").try_cast("int"))
        for name in ("daily_rank", "popularity")
    }
    warehouse_counts = value_counts.where("layer = 'warehouse'").withColumns(measures)
    n_rows = F.col("n_rows")
    rank = F.col("daily_rank")
    totals = warehouse_counts.agg(
        sum_or_zero(F.when(rank.isNotNull(), n_rows)).alias("n_facts"),
        F.sum(n_rows * rank).alias("sum_rank"),
        F.sum(n_rows * chart_points()).alias("sum_score"),
        F.sum(n_rows * F.col("popularity")).alias("sum_popularity"),
    )
    return facts.with_fingerprints(totals)
