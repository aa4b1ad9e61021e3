"""Track history as a slowly changing dimension (SCD Type 2), with one row per version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.model import ALBUM_COLUMNS
from chartmill.operators.cleaning import clean_rows
from chartmill.operators.joining import filter_by_keys
from chartmill.scratch import materialize_with_metrics

VERSIONED_COLUMNS = ("name", "artists", *ALBUM_COLUMNS, "duration_ms")


def build_track_versions(feed: DataFrame) -> DataFrame:
    """Build one row per track and version, valid from `valid_from` to `valid_to` (exclusive).

    A track's daily state comes from its latest clean row of that day across all markets. A new
    version starts whenever the state changes, even if it reverts to an earlier state. A gap in the
    dates alone does not start one. `n_rows` counts the clean rows dated within the version.

    Changes are detected by comparing each state's 64-bit hash with the previous one only. The
    attributes are then fetched from the feed row that starts each version, so the wide feed is
    never shuffled.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    state_hash = F.xxhash64(
        *VERSIONED_COLUMNS, *map(F.isnull, VERSIONED_COLUMNS)
    ).alias("state")
    daily_states = (
        clean_rows(feed, [state_hash])
        .groupBy("track_id", "snapshot_date")
        .agg(
            F.max("row_seq").alias("row_seq"),
            F.max_by("state", "row_seq").alias("state"),
            F.count("*").alias("n_rows"),
        )
    )
    date_window = Window.partitionBy("track_id").orderBy("snapshot_date")
    version_window = Window.partitionBy("track_id").orderBy("version_no")
    versions, metrics = materialize_with_metrics(
        daily_states.withColumn(
            "is_new", ~F.col("state").eqNullSafe(F.lag("state").over(date_window))
        )
        .withColumn("version_no", F.count_if("is_new").over(date_window).cast("int"))
        .groupBy("track_id", "version_no")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.min_by("row_seq", "snapshot_date").alias("row_seq"),
            F.sum("n_rows").alias("n_rows"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(version_window)),
        n_versions=F.count("*"),
    )
    attributes = filter_by_keys(
        feed.select("row_seq", *VERSIONED_COLUMNS),
        versions.select("row_seq"),
        metrics["n_versions"],
    )
    return versions.join(attributes, "row_seq").select(
        "track_id", "version_no", "valid_from", "valid_to", *VERSIONED_COLUMNS, "n_rows"
    )


def with_version(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the track's `version_no` as of each row's date, or null before its first version.

    Versions are looked up once per track and day. Joining on that composite key also spreads a
    popular track's rows across partitions.
    """
    join_keys = ["track_id", "snapshot_date"]
    version_starts = versions.selectExpr(
        "track_id", "valid_from AS snapshot_date", "version_no AS opened"
    )
    latest_version = F.max("opened").over(
        Window.partitionBy("track_id").orderBy("snapshot_date")
    )
    effective_versions = (
        rows.select(join_keys)
        .distinct()
        .unionByName(version_starts, allowMissingColumns=True)
        .withColumn("version_no", latest_version)
        .where(F.isnull("opened"))
        .drop("opened")
    )
    return rows.join(effective_versions, join_keys, "left")
