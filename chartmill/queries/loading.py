"""Data loading queries: ingestion, cleaning, normalization and merging."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.operators import cleaning
from chartmill.operators.cleaning import CleanFeed
from chartmill.plans import incremental
from chartmill.plans.intake import ingest_deliveries
from chartmill.plans.loading import count_loaded_rows, load_normalized
from chartmill.plans.staging import stage_feed
from chartmill.queries.common import load_raw_feed, create_temp_store
from chartmill.sources.deliveries import broken_records, typed_records
from chartmill.sources.inputs import Inputs


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered CSV files into a typed table, quarantining malformed records."""
    return ingest_deliveries(Inputs(spark, folder), create_temp_store(spark))["records"]


def quarantined_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered records that do not match their file's header, for the sender to fix."""
    return broken_records(Inputs(spark, folder).delivered_files)


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed into five CSV staging tables and return the staged chart rows."""
    return stage_feed(Inputs(spark, folder), create_temp_store(spark))["chart_rows"]


def extract_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the track table from each track's first occurrence in the feed."""
    return cleaning.extract_tracks(CleanFeed(load_raw_feed(spark, folder)).first_rows)


def extract_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's artists with their stable IDs and credit order."""
    return CleanFeed(load_raw_feed(spark, folder)).credits


def load_normalized_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, load the seven normalized tables and return their row counts."""
    staged = stage_feed(Inputs(spark, folder), create_temp_store(spark))
    return count_loaded_rows(load_normalized(staged, create_temp_store(spark)))


def merge_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned rows, upsert the delivered files and return each row with its outcome."""
    inputs = Inputs(spark, folder)
    store = create_temp_store(spark)
    incremental.store_clean_rows(inputs.feed, store)
    merged = incremental.merge_deliveries(typed_records(inputs.delivered_files), store)
    return incremental.get_merge_outcomes(merged["clean_rows"])
