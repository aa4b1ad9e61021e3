"""Load the staged CSV tables into the seven normalized tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.model import GRAIN, MEASURES
from chartmill.operators import constraints, profiling
from chartmill.operators.combining import union_tables, union_with_label
from chartmill.operators.dimensions import dim_date
from chartmill.operators.profiling import ForeignKey
from chartmill.operators.stretches import Stretches
from chartmill.sources.store import StoreSnapshot, Store

NORMALIZED_TABLES = (
    "calendar",
    "markets",
    "albums",
    "tracks",
    "artists",
    "credits",
    "entries",
)

# Tables loaded unchanged from staging, mapped to their non-nullable columns.
_REQUIRED_COLUMNS = {
    "albums": ("album_id", "name"),
    "tracks": ("track_id", "name"),
    "artists": ("artist_id", "name"),
    "credits": ("track_id", "artist_id"),
}


def load_normalized(
    staged: Mapping[str, DataFrame], normalized: Store
) -> StoreSnapshot:
    """Atomically replace all seven normalized tables.

    Invalid chart rows are written to `quarantine` with the rules they violate. Invalid tracks,
    artists and albums are still loaded, and listed in `constraint_violations`. A null, duplicate or
    orphaned key raises IntegrityError and leaves the previous load in place.
    """
    rules = {**constraints.not_null_rules("entry", *GRAIN), **constraints.entry_rules()}
    chart_rows = staged["chart_rows"].select(*GRAIN, *MEASURES)
    reasons = F.array_join(constraints.violated_rule_names(rules), ", ")
    is_invalid = constraints.violates_any_rule(rules)
    with normalized.publish() as txn:
        loaded = txn.replace_all(
            {
                "entries": chart_rows.where(~is_invalid),
                "quarantine": chart_rows.where(is_invalid).withColumn(
                    "reasons", reasons
                ),
                **{name: staged[name] for name in _REQUIRED_COLUMNS},
            }
        )
        chart_rows = union_tables([loaded["entries"], loaded["quarantine"]])
        rows_with_keys = chart_rows.dropna(subset=GRAIN)
        loaded |= txn.replace_all(
            {
                "calendar": dim_date(rows_with_keys),
                "markets": rows_with_keys.select("market").distinct(),
                "constraint_violations": constraints.constraint_violations(
                    chart_rows, loaded["tracks"], loaded["artists"], loaded["albums"]
                ),
                "key_checks": _check_keys(loaded),
            }
        )
        constraints.require_no_violations(loaded["key_checks"], "n_violations")
        foreign_key_checks = txn.replace("link_checks", _check_foreign_keys(loaded))
        constraints.require_no_violations(
            foreign_key_checks, "n_orphans", "n_repeated_keys"
        )
    return txn


def count_loaded_rows(normalized: StoreSnapshot) -> DataFrame:
    """Count the stored and quarantined rows of each normalized table."""
    quarantined_entries = F.when(
        F.col("table_name") == "entries", normalized.row_count("quarantine")
    )
    n_quarantined = quarantined_entries.otherwise(0).cast("long")
    return normalized.row_counts(NORMALIZED_TABLES).withColumn(
        "n_quarantined", n_quarantined
    )


def _check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in required columns and duplicates in keys that no foreign key references."""
    null_checks = [
        constraints.count_violations(
            tables[name], constraints.not_null_rules(name, *columns)
        )
        for name, columns in _REQUIRED_COLUMNS.items()
    ]
    entries = tables["entries"]
    candidates = Stretches.of_stays().repeats(entries).likely(entries)
    n_rows = profiling.row_count(entries).scalar()
    duplicate_checks = {
        "entries_key_repeated": profiling.count_duplicates(
            candidates, GRAIN
        ).withColumn("n_rows", n_rows),
        "credits_key_repeated": profiling.count_duplicates(
            tables["credits"], ["track_id", "artist_id"]
        ),
    }
    duplicate_counts = union_with_label("rule_name", duplicate_checks).select(
        "rule_name", "n_rows", "n_duplicates"
    )
    return union_tables(
        [*null_checks, duplicate_counts.toDF("rule_name", "n_checked", "n_violations")]
    )


def _check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    entries = tables["entries"]
    credits = tables["credits"]
    tracks = tables["tracks"]
    return profiling.check_foreign_keys(
        {
            "entry_track": ForeignKey(entries, tracks, "track_id"),
            "entry_market": ForeignKey(entries, tables["markets"], "market"),
            "entry_date": ForeignKey(entries, tables["calendar"], "snapshot_date"),
            "track_album": ForeignKey(tracks, tables["albums"], "album_id"),
            "credit_track": ForeignKey(credits, tracks, "track_id"),
            "credit_artist": ForeignKey(credits, tables["artists"], "artist_id"),
        }
    )
