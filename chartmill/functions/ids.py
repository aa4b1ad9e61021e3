"""Deterministic hash-based IDs that are stable across runs and need no shared counter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.model import UNKNOWN_ALBUM

ID_LENGTH = 22
MISSING_DATE_TEXT = "NaT"


def content_hash_id(text: Column | str) -> Column:
    """Return the MD5 hex digest of the full text, truncated to the length of a track ID."""
    return F.substring(F.md5(text), 1, ID_LENGTH)


def album_name() -> Column:
    """Return the album name of a feed row, or a placeholder if it is null."""
    return F.coalesce("album_name", F.lit(UNKNOWN_ALBUM))


def album_id() -> Column:
    """Return the album ID of a feed row, hashed from its natural key: name and release date."""
    release_date = F.coalesce(
        F.col("album_release_date").cast("string"), F.lit(MISSING_DATE_TEXT)
    )
    return content_hash_id(F.concat_ws("|", album_name(), release_date))


def hashed_key(natural_key: Column) -> Column:
    """Hash a natural key to 64 bits, preserving nulls. `SurrogateKeys` resolves collisions."""
    return F.when(natural_key.isNotNull(), F.xxhash64(natural_key))
