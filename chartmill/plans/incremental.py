"""Incrementally update clean rows and facts as chart files are delivered.

`clean_rows` is partitioned by month and, like the facts, hash-bucketed by track. Arrival order is
defined by `file_id` (null for the original feed), then `row_seq` (the record number for delivered
rows). The latest arrival always wins, so applying files is idempotent and independent of
processing order.
"""

import logging
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.concurrency import run_concurrently
from chartmill.functions.dates import month_key
from chartmill.model import ALBUM_COLUMNS, GRAIN, MEASURES
from chartmill.operators import cleaning, facts
from chartmill.operators.cleaning import CleanRows
from chartmill.operators.combining import create_counts_df
from chartmill.operators.constraints import IntegrityError
from chartmill.operators.joining import HashFilter, KeySet
from chartmill.operators.keys import SurrogateKeys
from chartmill.operators.ranking import keep_first
from chartmill.operators.stretches import Stretches
from chartmill.plans.upkeep import (
    IncrementalUpdate,
    rebuild_dimensions,
    side_inputs_digest,
)
from chartmill.plans.warehouse import REMAPPED_KEYS, STAR_LAYOUTS
from chartmill.scratch import materialize, materialize_with_metrics
from chartmill.sources.deliveries import typed_records
from chartmill.sources.inputs import Inputs
from chartmill.sources.layouts import Layout
from chartmill.sources.listings import (
    build_modification_time_filter,
    compute_listing_digest,
)
from chartmill.sources.store import Draft, StoreSnapshot, Store
from chartmill.sources.upserts import replace_by_key, upsert

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("file_id", "row_seq")
CLEAN_ROWS_LAYOUT = Layout("month", key="track_id", sort_by=GRAIN)

# Metadata key for the digest of the side inputs used to build the dimensions and state tables.
# Set only while those match the clean rows: a job that changes just the rows removes it.
SIDE_INPUTS_KEY = "side_inputs"
# Metadata key that maps the digest of the side inputs' last file listing to their content digest.
_SIDE_LISTING_KEY = "side_listing"
_SIDE_INPUTS = (
    "catalogue",
    "lookup_responses",
    "lookup_log",
    "market_meta",
    "genre_rules",
)


class StoredCleanRows(CleanRows):
    """The `clean_rows` table, or the full history of a subset of its tracks."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    @property
    def rows(self) -> DataFrame:
        return self._rows

    @cached_property
    def first_rows(self) -> DataFrame:
        """Each track's first row by arrival, prefiltered on three columns to sort few wide rows."""
        arrival_order = [F.asc_nulls_first(column) for column in ARRIVAL_ORDER]
        first_per_file = self._rows.groupBy("track_id", "file_id").agg(
            F.min("row_seq").alias("row_seq")
        )
        arrival_hash = F.xxhash64("track_id", *ARRIVAL_ORDER)
        prefilter = HashFilter(
            keep_first(first_per_file, ["track_id"], arrival_order).select(
                arrival_hash
            ),
            arrival_hash,
        )
        return materialize(
            keep_first(prefilter.likely(self._rows), ["track_id"], arrival_order)
        )


class _AffectedTracks(NamedTuple):
    """The tracks in a delivery, with all their clean rows before and after the upsert."""

    tracks: KeySet
    old: CleanRows
    new: CleanRows


class _PendingDeliveries(NamedTuple):
    """Unapplied deliveries, and the metadata fingerprints of the files read to find them."""

    files: DataFrame
    n_files: int
    stamps: DataFrame | None


def store_clean_rows(feed: DataFrame, store: Store) -> StoreSnapshot:
    """Initialize the `clean_rows` table from the full feed."""
    metadata_columns = {
        "file_id": F.lit(None).cast("long"),
        "in_feed": F.lit(True),
        "month": month_key("snapshot_date"),
    }
    layout = CLEAN_ROWS_LAYOUT.sized_for(store.spark, feed.count())
    # Sorting clusters each track's rows, which greatly improves compression in the write shuffle.
    rows = (
        cleaning.clean_rows_in_place(feed)
        .sortWithinPartitions(*GRAIN)
        .withColumns(metadata_columns)
    )
    if layout.n_buckets == 1:
        rows = rows.hint("rebalance", layout.partition_by)
    with store.publish() as txn:
        txn.notes.pop(SIDE_INPUTS_KEY, None)
        txn.replace("clean_rows", rows, layout)
    return txn


def merge_deliveries(records: DataFrame, store: Store) -> StoreSnapshot:
    """Upsert delivered records into `clean_rows`, rewriting only the affected partitions."""
    with store.publish() as txn:
        _upsert_records(txn, records)
    return txn


def get_merge_outcomes(clean_rows: DataFrame) -> DataFrame:
    """Return each clean row's measures and merge outcome: `inserted`, `updated` or `kept`."""
    outcome = F.when(F.isnull("file_id"), "kept").when(F.col("in_feed"), "updated")
    outcome = outcome.otherwise("inserted")
    return clean_rows.select(*GRAIN, *MEASURES, outcome.alias("outcome"), "file_id")


def store_facts(clean: CleanRows, store: Store) -> StoreSnapshot:
    """Overwrite year-partitioned `fact_chart`. `fact_report` counts rows read, loaded and skipped."""
    layout = STAR_LAYOUTS["fact_chart"].sized_for(store.spark, clean.n_entries)
    with store.publish() as txn:
        txn.notes.pop(SIDE_INPUTS_KEY, None)
        tables = {"fact_chart": _build_fact_rows(clean, txn, layout.gathering)}
        txn.replace_all(tables, {"fact_chart": layout}, gathered=tables)
        _write_fact_report(txn, clean.n_entries)
    return txn


def bootstrap_from_feed(inputs: Inputs, store: Store) -> StoredCleanRows:
    """Run a full load of `clean_rows` and `fact_chart` if missing, and return the clean rows."""
    if "clean_rows" not in store.current():
        store_clean_rows(inputs.feed, store)
    clean = StoredCleanRows(store.current()["clean_rows"])
    if "fact_chart" not in store.current():
        store_facts(clean, store)
    return clean


def bootstrap_warehouse(inputs: Inputs, store: Store) -> StoreSnapshot:
    """Run `bootstrap_from_feed`, then add the dimensions and their incremental state tables."""
    clean = bootstrap_from_feed(inputs, store)
    if SIDE_INPUTS_KEY not in store.current().notes:
        with store.publish() as txn:
            side_metadata = _get_side_input_metadata(inputs, txn)
            rebuild_dimensions(inputs, clean, txn)
            txn.notes.update(side_metadata)
    return store.current()


def refresh_facts(records: DataFrame, store: Store) -> StoreSnapshot:
    """Upsert delivered records into `clean_rows` and update `fact_chart` in one transaction.

    Running measures never span tracks, so only the delivered tracks are read and recomputed, and
    only partitions with changed facts are rewritten. `fact_changes` lists those facts with an
    `outcome`: inserted, updated, deleted, or relinked if only the album or artist key changed.
    """
    with store.publish() as txn:
        _recompute_affected_facts(txn, records)
    return txn


def refresh_warehouse(inputs: Inputs, store: Store) -> StoreSnapshot:
    """Apply the delivered files not yet listed in `applied_files`, as in `refresh_facts`.

    Dimensions and all reports are updated in the same transaction, so the store matches a fully
    built `Warehouse`. They are updated from the changed rows alone (see `upkeep`), and rebuilt only
    if the state tables are missing or stale, the genre sources or market metadata have changed, or
    there is a new key collision. Nothing is published if nothing has changed.

    With a fresh `inputs` instance, changes are detected from file listings, without reading
    previously merged files or unchanged side inputs.
    """
    snapshot = store.current()
    pending, side_metadata = run_concurrently(
        store.spark,
        lambda: _find_pending_deliveries(inputs, snapshot),
        lambda: _get_side_input_metadata(inputs, snapshot),
    )
    is_state_current = (
        snapshot.notes.get(SIDE_INPUTS_KEY) == side_metadata[SIDE_INPUTS_KEY]
    )
    if is_state_current and not pending.n_files:
        return snapshot
    with store.publish() as txn:
        affected = _recompute_affected_facts(txn, typed_records(pending.files))
        txn.append("applied_files", pending.files.select("file_id", "digest"))
        if pending.stamps is not None:
            txn.append("opened_files", pending.stamps)
        if not (
            is_state_current
            and _try_incremental_update(
                IncrementalUpdate(inputs, snapshot, txn, *affected)
            )
        ):
            rebuild_dimensions(inputs, StoredCleanRows(txn["clean_rows"]), txn)
        txn.notes.update(side_metadata)
    return txn


def _find_pending_deliveries(
    inputs: Inputs, snapshot: StoreSnapshot
) -> _PendingDeliveries:
    """Find unapplied deliveries by content digest. Metadata fingerprints only avoid rereads."""
    listing = inputs.list_files("delivered_files")
    fingerprints = None
    if listing is None:
        delivered = inputs.delivered_files
    else:
        if "opened_files" in snapshot:
            listing = listing.join(snapshot["opened_files"], "stamp", "left_anti")
        listing = materialize(listing)
        delivered = inputs.read_deliveries(build_modification_time_filter(listing))
        fingerprints = listing.select("stamp")
    pending = delivered.withColumn("digest", F.xxhash64("file_id", "content"))
    if "applied_files" in snapshot:
        pending = pending.join(
            snapshot["applied_files"], ["file_id", "digest"], "left_anti"
        )
    pending, metrics = materialize_with_metrics(pending, n_files=F.count("*"))
    return _PendingDeliveries(pending, metrics["n_files"], fingerprints)


def _get_side_input_metadata(inputs: Inputs, snapshot: StoreSnapshot) -> dict:
    """Return side input metadata, reusing the stored digest if the file listing is unchanged."""
    if (listing := inputs.list_files(*_SIDE_INPUTS)) is None:
        return {SIDE_INPUTS_KEY: side_inputs_digest(inputs)}
    listing_digest = compute_listing_digest(listing)
    content_digest = snapshot.notes.get(_SIDE_LISTING_KEY, {}).get(
        listing_digest
    ) or side_inputs_digest(inputs)
    return {
        SIDE_INPUTS_KEY: content_digest,
        _SIDE_LISTING_KEY: {listing_digest: content_digest},
    }


def _try_incremental_update(update: IncrementalUpdate) -> bool:
    try:
        update.run()
    except IntegrityError as error:
        log.warning(
            "Rebuilding the dimensions, as updating them broke a rule: %s", error
        )
        return False
    return True


def _build_fact_rows(
    clean: CleanRows, txn: Draft, partition_key_fn: facts.PartitionKeyFn | None = None
) -> DataFrame:
    keys = SurrogateKeys(txn.notes.get(REMAPPED_KEYS))
    foreign_keys = facts.extract_track_foreign_keys(
        clean.first_values("artists", *ALBUM_COLUMNS), keys
    )
    return facts.build_facts(clean.entries, foreign_keys, keys, partition_key_fn)


def _write_fact_report(txn: Draft, n_read: int) -> None:
    n_loaded = txn.row_count("fact_chart")
    counts = {"n_read": n_read, "n_loaded": n_loaded, "n_skipped": n_read - n_loaded}
    txn.replace("fact_report", create_counts_df(txn.spark, counts))


def _recompute_affected_facts(txn: Draft, records: DataFrame) -> _AffectedTracks:
    records = materialize(records)
    track_ids = KeySet(records.where(cleaning.is_complete()).select("track_id"))

    def read_track_history() -> StoredCleanRows:
        rows = txn.rows_with("clean_rows", "track_id", track_ids, spread_by="market")
        return StoredCleanRows(materialize(rows))

    if SIDE_INPUTS_KEY in txn.notes and "fact_report" in txn:
        n_read = txn["fact_report"].first().n_read
    else:
        n_read = StoredCleanRows(txn["clean_rows"]).n_entries
    old_rows = read_track_history()
    _upsert_records(txn, records)
    new_rows = read_track_history()

    stored_facts = txn.rows_with(
        "fact_chart", "track_id", track_ids, spread_by="market"
    )
    txn.watch("fact_changes", {"parts": F.collect_set(txn.layout("fact_chart").part())})
    recomputed_facts = materialize(_build_fact_rows(new_rows, txn))
    changes = txn.replace(
        "fact_changes", _diff_facts(stored_facts, recomputed_facts), "year"
    )
    metrics = txn.observed["fact_changes"]
    upsert_rows = changes.where("outcome != 'deleted'").drop("outcome")
    changed_keys = changes.select(*GRAIN)
    replace_by_key(
        txn,
        "fact_chart",
        changed_keys,
        upsert_rows,
        metrics["parts"],
        metrics["n_rows"],
    )
    _write_fact_report(txn, n_read - old_rows.n_entries + new_rows.n_entries)
    return _AffectedTracks(track_ids, old_rows, new_rows)


def _upsert_records(txn: Draft, records: DataFrame) -> None:
    updates = (
        cleaning.filter_complete_rows(records)
        .withColumn("row_seq", F.col("record_no").cast("long"))
        .withColumns({"in_feed": F.lit(False), "month": month_key("snapshot_date")})
        .drop("record_no")
    )
    txn.notes.pop(SIDE_INPUTS_KEY, None)
    upsert(
        txn, "clean_rows", updates, GRAIN, CLEAN_ROWS_LAYOUT, _deduplicate_by_arrival
    )


def _deduplicate_by_arrival(rows: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct(*rows.drop(*GRAIN, "in_feed").columns), F.struct(*ARRIVAL_ORDER)
    )
    return (
        rows.groupBy(*GRAIN)
        .agg(latest.alias("latest"), F.max("in_feed").alias("in_feed"))
        .select(*GRAIN, "latest.*", "in_feed")
    )


def _diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed facts with their new values. Deleted facts keep only their grain and dates."""
    before, after = map(
        Stretches.of_stays().differing(before, after).likely, (before, after)
    )
    join_keys = [*GRAIN, "year", "week", "date_key"]
    measures = F.struct(*facts.FACT_MEASURES)
    foreign_keys = F.struct(*facts.FACT_KEYS)
    old_facts = before.select(
        *join_keys, measures.alias("old_measures"), foreign_keys.alias("old_keys")
    )
    outcome = (
        F.when(F.isnull("old_keys"), "inserted")
        .when(F.isnull("track_key"), "deleted")
        .when(measures != F.col("old_measures"), "updated")
        .when(foreign_keys != F.col("old_keys"), "relinked")
    )
    compared = after.join(old_facts, join_keys, "full").select(
        *after.columns, outcome.alias("outcome")
    )
    return compared.where(F.isnotnull("outcome"))
