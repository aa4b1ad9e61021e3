"""Clean the raw feed into five staged CSV tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.concurrency import run_concurrently
from chartmill.functions.ids import album_id
from chartmill.functions.numbers import percent, sum_or_zero
from chartmill.model import ALBUM_COLUMNS, GRAIN, MEASURES, MOVEMENT_COLUMNS
from chartmill.operators import cleaning
from chartmill.operators.cleaning import CleanFeed
from chartmill.operators.combining import (
    create_counts_df,
    create_literal_df,
    combine_summaries,
)
from chartmill.operators.constraints import CHECKED_ATTRIBUTES, feed_rules
from chartmill.operators.profiling import row_count
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import StoreSnapshot, Store

_ENTITIES = ("tracks", "artists", "albums")
_VIOLATIONS_SCHEMA = "rule_name string, n_checked long, n_violations long"


def stage_feed(inputs: Inputs, staging: Store) -> StoreSnapshot:
    """Clean the feed and publish `tracks`, `artists`, `credits`, `albums` and `chart_rows` as CSV.

    Also writes the `cleaning_summary` and `range_violations` reports. Out-of-range values are only
    counted here; the load stage decides how to handle them. `malformed_records` holds CSV feed
    records that could not be parsed because they had the wrong number of fields.
    """
    spark, rules = inputs.spark, feed_rules()
    clean = CleanFeed(
        inputs.feed,
        [*MOVEMENT_COLUMNS, *ALBUM_COLUMNS, *CHECKED_ATTRIBUTES],
        tallied=rules,
    )
    chart_rows = clean.rows.select(
        *GRAIN,
        "row_seq",
        *MEASURES,
        album_id().alias("album_id"),
        cleaning.has_unusual_duration().alias("duration_flag"),
    )
    violations = [(name, clean.tallies["rows"], clean.tallies[name]) for name in rules]

    def write_entities() -> None:
        tables = {
            "tracks": cleaning.extract_tracks(clean.first_rows),
            "artists": cleaning.extract_artists(clean.credits),
            "credits": clean.credits,
        }
        txn.replace_all(tables)

    def write_rows() -> None:
        tables = {
            "chart_rows": chart_rows,
            "albums": cleaning.extract_albums(clean.rows),
            "range_violations": create_literal_df(
                spark, violations, _VIOLATIONS_SCHEMA
            ),
            "malformed_records": inputs.malformed_records("chart_feed"),
        }
        txn.replace_all(tables)

    with staging.publish("csv") as txn:
        stage_counts, *_ = run_concurrently(
            spark, _count_rows_by_stage(clean).first, write_entities, write_rows
        )
        counts = {
            **stage_counts.asDict(),
            **{f"n_{name}": txn.row_count(name) for name in _ENTITIES},
        }
        txn.replace(
            "cleaning_summary", _summarize_counts(create_counts_df(spark, counts))
        )
    return txn


def cleaning_summary(clean: CleanFeed) -> DataFrame:
    """Reconcile raw and clean row counts in a single row. `clean` must include the album columns."""
    counts = combine_summaries(
        _count_rows_by_stage(clean),
        row_count(clean.track_ids, "n_tracks"),
        row_count(cleaning.extract_artists(clean.credits), "n_artists"),
        row_count(cleaning.extract_albums(clean.rows), "n_albums"),
    )
    return _summarize_counts(counts)


def _count_rows_by_stage(clean: CleanFeed) -> DataFrame:
    raw_counts = clean.feed.agg(
        F.count("*").alias("n_raw"),
        F.count_if(cleaning.is_complete()).alias("n_complete"),
    )
    clean_counts = (
        clean.rows.groupBy("market", "snapshot_date")
        .agg(F.count("*").alias("n"), F.count("album_name").alias("n_with_album"))
        .agg(
            sum_or_zero("n").alias("n_kept"),
            sum_or_zero(F.col("n") - F.col("n_with_album")).alias("n_album_defaulted"),
            F.count_distinct("market").alias("n_markets"),
            F.count_distinct("snapshot_date").alias("n_days"),
        )
    )
    return combine_summaries(raw_counts, clean_counts)


def _summarize_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "n_raw",
        (F.col("n_raw") - F.col("n_complete")).alias("n_incomplete"),
        (F.col("n_complete") - F.col("n_kept")).alias("n_superseded"),
        "n_kept",
        percent("n_kept", "n_raw").alias("kept_pct"),
        "n_album_defaulted",
        "n_tracks",
        "n_artists",
        "n_albums",
        "n_markets",
        "n_days",
    )
