"""Detect new or modified inputs from file listings, without opening the files.

A file's `stamp` is a hash of its path, size and modification time. A job that saves the stamps of
processed files can skip those files on its next run. A file rewritten with the same size and its
original modification time is therefore treated as unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.joining import MAX_PUSHED_KEYS


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `stamp` and `arrival` (epoch ms) of a file, or of every file under a folder."""
    listing_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    fingerprint = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", _modification_time_ms()
    )
    return listing_df.select(
        fingerprint.alias("stamp"), _modification_time_ms().alias("arrival")
    )


def compute_listing_digest(listing_df: DataFrame) -> str:
    """Return a digest that changes when a file is added, removed or modified."""
    n_files, combined_hash = listing_df.agg(F.count("*"), F.bit_xor("stamp")).first()
    return f"{n_files}:{combined_hash}"


def build_modification_time_filter(listing_df: DataFrame) -> Column:
    """Build a predicate that prunes a scan to the listed files and possibly a few others.

    It filters on modification time, so files from the same millisecond are always read together.
    The earliest timestamps form an IN list; if it reaches `MAX_PUSHED_KEYS`, all later files match
    as well.
    """
    earliest_df = (
        listing_df.select("arrival")
        .distinct()
        .orderBy("arrival")
        .limit(MAX_PUSHED_KEYS)
    )
    timestamps = [row.arrival for row in earliest_df.collect()]
    is_listed = _modification_time_ms().isin(timestamps)
    return (
        is_listed | (_modification_time_ms() > timestamps[-1])
        if len(timestamps) == MAX_PUSHED_KEYS
        else is_listed
    )


def _modification_time_ms() -> Column:
    return F.unix_millis("_metadata.file_modification_time")
