"""Pre-filter daily rows to potential duplicates or changes without shuffling the rest.

A *stretch* is a bucket of 64 consecutive days in one series, such as a track in a market. Its
aggregates are fixed-width, so tasks use partial hash aggregation and shuffle one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.dates import DAYS_PER_BLOCK, day_bit, day_block
from chartmill.model import TRACK_MARKET_KEY
from chartmill.operators.combining import union_with_label
from chartmill.operators.joining import HashFilter


class Stretches:
    """64-day buckets of rows keyed by `series_columns` and an integer `day`, all nullable."""

    def __init__(self, series_columns: Sequence[str], day: Column):
        self._day = F.coalesce(day, F.lit(0))
        self._stretch = F.xxhash64(*series_columns, day_block(self._day))

    @classmethod
    def of_stays(cls) -> "Stretches":
        """Create buckets for chart rows, keyed by track and market."""
        return cls(TRACK_MARKET_KEY, F.unix_date("snapshot_date"))

    def repeats(self, df: DataFrame) -> HashFilter:
        """Return a filter for rows that may have a duplicate key.

        A day that occurs twice cancels out of `bit_xor`. If such days do not explain a bucket's row
        count, some day occurs more than twice, so every day in the bucket is a candidate.
        """
        bit = day_bit(self._day)
        day_mask = F.col("days")
        n_rows = F.col("n_rows")
        bucket_stats = df.groupBy(self._stretch.alias("stretch")).agg(
            F.count("*").alias("n_rows"),
            F.bit_or(bit).alias("days"),
            F.bit_xor(bit).alias("odd"),
        )
        even_mask = day_mask.bitwiseXOR(F.col("odd"))
        candidates = F.when(
            n_rows == F.bit_count(day_mask) + F.bit_count(even_mask), even_mask
        ).otherwise(day_mask)
        day_offset = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_BLOCK - 1))).alias(
            "day"
        )
        candidate_hashes = (
            bucket_stats.where(n_rows > F.bit_count(day_mask))
            .select("stretch", candidates.alias("suspects"), day_offset)
            .where(F.bit_get("suspects", "day") == 1)
            .select(F.xxhash64("stretch", day_bit(F.col("day"))))
        )
        return HashFilter(candidate_hashes, F.xxhash64(self._stretch, bit))

    def differing(
        self, before: DataFrame, after: DataFrame, doubtful: DataFrame | None = None
    ) -> HashFilter:
        """Return a filter for the buckets that differ between two tables with the same columns.

        Buckets are compared by 128-bit checksums. A bucket that contains a duplicate day or one of
        the `doubtful` rows always passes the filter.
        """
        is_before = F.col("_side") == "before"

        def has_duplicate_day(side: Column) -> Column:
            return F.count_if(side) > F.bit_count(
                F.bit_or(F.when(side, day_bit(self._day)))
            )

        hash_mismatches = [
            F.bit_xor(_null_safe_hash(seed, after.columns)) != 0 for seed in range(2)
        ]
        differs = F.greatest(
            *hash_mismatches,
            has_duplicate_day(is_before),
            has_duplicate_day(~is_before)
        )
        combined = union_with_label("_side", {"before": before, "after": after})
        bucket_flags = combined.groupBy(self._stretch.alias("stretch")).agg(
            differs.alias("differs")
        )
        changed_buckets = bucket_flags.where("differs").select("stretch")
        if doubtful is not None:
            changed_buckets = changed_buckets.union(
                doubtful.select(self._stretch).distinct()
            )
        return HashFilter(changed_buckets, self._stretch)


def _null_safe_hash(seed: int, columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
