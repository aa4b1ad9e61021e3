"""Queries for individual star schema tables, and jobs to build, refresh and export them."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.concurrency import run_concurrently
from chartmill.model import ALBUM_COLUMNS, MOVEMENT_COLUMNS
from chartmill.operators import cleaning, dimensions, facts
from chartmill.operators.cleaning import CleanFeed
from chartmill.operators.keys import SurrogateKeys
from chartmill.plans import audits, incremental, publishing, serving, warehouse
from chartmill.plans.derived import build_normalized_tables
from chartmill.plans.intake import extended_feed
from chartmill.plans.refresh import refresh
from chartmill.queries.common import (
    load_feed_charts,
    load_raw_feed,
    create_temp_store,
    create_star_store,
    load_derived_tables,
)
from chartmill.scratch import materialize, create_scratch_folder
from chartmill.sources.deliveries import typed_records
from chartmill.sources.inputs import Inputs


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension. Corrections keep their date, so the feed needs no deduplication."""
    return dimensions.dim_date(
        cleaning.filter_complete_rows(load_raw_feed(spark, folder))
    )


def week_pick_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return an ordered list of the weeks that have chart data."""
    return serving.build_week_pick_list(build_dim_date(spark, folder))


def build_dim_market(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of charted markets with their geographic and economic attributes."""
    inputs = Inputs(spark, folder)
    markets = materialize(
        cleaning.filter_complete_rows(inputs.feed).select("market").distinct()
    )
    return dimensions.dim_market(
        markets, inputs.market_meta, _build_surrogate_keys(markets, "market")
    )


def build_dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Build the genre dimension, mapping each track and artist genre to its macro genre."""
    derived = load_derived_tables(spark, folder)
    tracks = materialize(derived.track_genres)
    artists = derived.artists
    keys = SurrogateKeys.distinct_for(tracks.select("genre"), artists.select("genre"))
    return dimensions.dim_genre(tracks, artists, derived.inputs.genre_rules, keys)


def build_dim_track(spark: SparkSession, folder: str) -> DataFrame:
    """Build the track dimension with binned audio features and genre."""
    tracks = materialize(load_derived_tables(spark, folder).tracks)
    return dimensions.dim_track(
        tracks, _build_surrogate_keys(tracks, "track_id", "genre")
    )


def build_track_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each track's version history: renames, credit changes and re-releases."""
    return warehouse.store_track_history(
        load_raw_feed(spark, folder), create_temp_store(spark)
    )


def build_dim_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Build the artist dimension with genre and macro genre."""
    derived = load_derived_tables(spark, folder)
    keys = _build_surrogate_keys(derived.artists, "artist_id", "genre")
    return dimensions.dim_artist(derived.artists, derived.inputs.genre_rules, keys)


def build_dim_album(spark: SparkSession, folder: str) -> DataFrame:
    """Build the album dimension with release year and decade."""
    cleaned_rows = cleaning.clean_rows(load_raw_feed(spark, folder), ALBUM_COLUMNS)
    albums = materialize(cleaning.extract_albums(cleaned_rows))
    return dimensions.dim_album(albums, _build_surrogate_keys(albums, "album_id"))


def build_artist_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table of artist groups credited on a track, with each member's weight."""
    credits = CleanFeed(load_raw_feed(spark, folder)).credits
    track_artists = materialize(dimensions.line_ups(credits))
    keys = SurrogateKeys.distinct_for(
        track_artists.select("artist_names"), credits.select("artist_id")
    )
    return dimensions.artist_bridge(track_artists, keys).selectExpr(
        "artist_group_key",
        "artist_names AS members",
        "artist_name",
        "weight_factor",
        "n_tracks",
    )


def build_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table partitioned by year and return it with its running measures."""
    cleaned_feed = CleanFeed(load_raw_feed(spark, folder), keep=MOVEMENT_COLUMNS)
    snapshot = incremental.store_facts(cleaned_feed, create_temp_store(spark))
    columns = ["track_id", "market", "date_key", "year", *facts.FACT_MEASURES]
    return snapshot["fact_chart"].select(columns)


def refresh_facts_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts, apply the delivered files and return the facts whose measures changed."""
    inputs = Inputs(spark, folder)
    store = create_temp_store(spark)
    incremental.bootstrap_from_feed(inputs, store)
    refreshed = incremental.refresh_facts(typed_records(inputs.delivered_files), store)
    changes = refreshed["fact_changes"].where("outcome != 'relinked'")
    return changes.select(
        "track_id",
        "market",
        "date_key",
        "outcome",
        "daily_rank",
        *facts.RUNNING_MEASURES
    )


def refresh_warehouse_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh facts and dimensions from the delivered files and return control totals."""
    inputs = Inputs(spark, folder)
    store = create_temp_store(spark)
    incremental.bootstrap_warehouse(inputs, store)
    return publishing.compute_control_totals(
        incremental.refresh_warehouse(inputs, store)
    )


def merge_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files into a warehouse and return the changes to each table."""
    inputs = Inputs(spark, folder)
    store = create_temp_store(spark)
    before = warehouse.Warehouse(incremental.bootstrap_warehouse(inputs, store))
    after = warehouse.Warehouse(incremental.refresh_warehouse(inputs, store))
    return audits.reconcile_warehouses(before, after, create_temp_store(spark))[
        "reconciliation"
    ]


def reconcile_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse without and with the delivered files and return per-table differences."""

    def build_variant(with_deliveries: bool) -> warehouse.Warehouse:
        inputs = Inputs(spark, folder)
        if with_deliveries:
            inputs.feed = extended_feed(
                inputs.feed, typed_records(inputs.delivered_files)
            )
        return warehouse.Warehouse.open(spark, create_star_store(inputs).root)

    before, after = run_concurrently(
        spark, lambda: build_variant(False), lambda: build_variant(True)
    )
    return audits.reconcile_warehouses(before, after, create_temp_store(spark))[
        "reconciliation"
    ]


def warehouse_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals and fingerprints of the fact table."""
    return facts.signature(load_feed_charts(spark, folder).facts)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate the eight star schema tables and return row and skipped-entry counts."""
    inputs = Inputs(spark, folder)
    tables = warehouse.build_warehouse(
        build_normalized_tables(inputs),
        inputs.market_meta,
        inputs.genre_rules,
        create_temp_store(spark),
    )
    return tables["table_counts"]


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write and audit the star schema, returning violating row counts by table and rule type."""
    location = create_scratch_folder(spark)
    publishing.export_parquet(_load_star_tables(spark, folder), location)
    stored_warehouse = warehouse.Warehouse.open(spark, location)
    return audits.audit_warehouse(stored_warehouse.tables, create_temp_store(spark))[
        "warehouse_audit"
    ]


def export_warehouse_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as Parquet and join the exported facts to their dimensions in SQL."""
    export = publishing.export_parquet(
        _load_star_tables(spark, folder), create_scratch_folder(spark)
    )
    return publishing.described_facts(export)


def export_warehouse_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema with bucketed facts; join dimensions without shuffling the facts."""
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    export = publishing.export_parquet(
        _load_star_tables(spark, folder), create_scratch_folder(spark), n_buckets
    )
    return publishing.described_facts(export)


def export_warehouse_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as CSV and count the exported facts per track, artist and market."""
    export = publishing.export_csv(
        _load_star_tables(spark, folder), create_scratch_folder(spark)
    )
    return publishing.count_facts_per_member(export)


def dashboard_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema and its dashboard extracts, and return the headline metrics."""
    export = publishing.export_parquet(
        _load_star_tables(spark, folder), create_scratch_folder(spark)
    )
    stored_warehouse = warehouse.Warehouse(export)
    return serving.get_headline_metrics(
        serving.store_extracts(stored_warehouse, create_temp_store(spark))
    )


def refresh_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage from raw feed to export and return control totals of the published copy."""
    return publishing.compute_control_totals(
        refresh(Inputs(spark, folder), create_scratch_folder(spark))
    )


def _load_star_tables(spark: SparkSession, folder: str) -> warehouse.Tables:
    inputs = Inputs(spark, folder)
    return warehouse.build_star_tables(
        build_normalized_tables(inputs), inputs.market_meta, inputs.genre_rules
    )


def _build_surrogate_keys(members: DataFrame, *natural_keys: str) -> SurrogateKeys:
    return SurrogateKeys.distinct_for(*[members.select(key) for key in natural_keys])
