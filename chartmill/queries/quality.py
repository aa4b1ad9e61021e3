"""Data quality queries for the raw feed, the cleaned data and the warehouse build."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.model import ALBUM_COLUMNS
from chartmill.operators import cleaning, constraints, profiling, sketches
from chartmill.operators.cleaning import CleanFeed
from chartmill.plans import audits, intake, staging, warehouse
from chartmill.plans.derived import build_normalized_tables
from chartmill.queries.common import load_raw_feed, create_temp_store
from chartmill.sources.inputs import Inputs


def profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write all profiling reports for the raw feed and return missingness by column and cause."""
    return intake.profile_feed(load_raw_feed(spark, folder), create_temp_store(spark))[
        "missingness"
    ]


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw feed's date and country coverage and its share of collaborations."""
    return profiling.feed_coverage(load_raw_feed(spark, folder))


def grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates at the (track, market, day) grain in all raw rows and in complete rows."""
    return intake.grain_duplicates(load_raw_feed(spark, folder))


def audio_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return audio feature coverage by year and the last year with enough data to analyse."""
    return profiling.audio_coverage_by_year(load_raw_feed(spark, folder))


def measure_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moments, exact quartiles and out-of-range counts for raw ranks and popularity."""
    return intake.measure_distributions(load_raw_feed(spark, folder))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cardinalities and quantiles of the raw feed, per market and overall."""
    return sketches.approximate_profile(load_raw_feed(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned rows with an out-of-range measure, audio feature or duration."""
    checked_columns = ["daily_rank", "popularity", *constraints.CHECKED_ATTRIBUTES]
    cleaned_rows = cleaning.clean_rows(load_raw_feed(spark, folder), checked_columns)
    return constraints.count_violations(cleaned_rows, constraints.feed_rules())


def audit_daily_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every expected chart for missing ranks, duplicate ranks and inconsistent movements."""
    return audits.audit_daily_charts(
        load_raw_feed(spark, folder), create_temp_store(spark)
    )["chart_audit"]


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize raw rows by cleaning outcome and count remaining tracks, artists, albums, etc."""
    return staging.cleaning_summary(
        CleanFeed(load_raw_feed(spark, folder), keep=ALBUM_COLUMNS)
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cleaned row, track, artist and album that violates a table constraint."""
    cleaned_feed = CleanFeed(load_raw_feed(spark, folder), keep=ALBUM_COLUMNS)
    return constraints.constraint_violations(
        chart_rows=cleaned_feed.rows,
        tracks=cleaning.extract_tracks(cleaned_feed.first_rows),
        artists=cleaning.extract_artists(
            cleaning.extract_credits(cleaned_feed.first_rows)
        ),
        albums=cleaning.extract_albums(cleaned_feed.rows),
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in delivered records, chart rows and the artist lookup log."""
    return intake.orphan_keys(Inputs(spark, folder))


def layer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile completeness, cardinality and validity of ten columns before and after the build."""
    inputs = Inputs(spark, folder)
    normalized = build_normalized_tables(inputs)
    star_tables = warehouse.build_star_tables(
        normalized, inputs.market_meta, inputs.genre_rules
    )
    return warehouse.layer_profiles(normalized, star_tables)


def warehouse_quality_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in each profiled column's completeness across the warehouse build."""
    return profiling.compare_completeness(layer_profiles(spark, folder))
