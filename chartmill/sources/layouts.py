"""Partitioning and bucketing of stored tables, to limit the I/O needed to access a few keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "bucket"
BUCKET_SETTING = "spark.chartmill.rowsPerBucket"
ROWS_PER_BUCKET = 2**24
# At this limit buckets grow in size instead, and row group skipping keeps lookups cheap.
MAX_BUCKETS = 4096

_GROUPS_PER_BUCKET = 64
_FEWEST_GROUP_ROWS = 2**9
_MOST_GROUP_ROWS = 2**18
_FILTER_BYTES_PER_ROW = 4
_TASKS_PER_BUCKET = 64


@dataclass(frozen=True)
class Layout:
    """A table layout with a folder per `partition_by` value and a subfolder per `key` hash bucket.

    A leaf folder, such as `month=202401/bucket=3`, is a *part*: the unit of replacement.
    `partition_by` must be a non-null integer column. In Parquet, `key` and the `searched_by`
    columns get Bloom filters, which let readers skip row groups that do not contain a value.
    """

    partition_by: str | None = None
    key: str | None = None
    sort_by: Sequence[str] = ()
    searched_by: Sequence[str] = ()
    n_buckets: int = 1
    rows_per_group: int = _MOST_GROUP_ROWS

    @classmethod
    def of(cls, layout: "Layout | str | None") -> "Layout":
        """Convert a partition column name or None to a Layout; return a Layout unchanged."""
        return layout if isinstance(layout, cls) else cls(layout)

    def sized_for(self, spark: SparkSession, n_rows: int) -> "Layout":
        """Return a copy with the bucket count and row group size tuned for about `n_rows` rows."""
        rows_per_bucket = int(spark.conf.get(BUCKET_SETTING, str(ROWS_PER_BUCKET)))
        n_buckets = min(1 + n_rows // rows_per_bucket, MAX_BUCKETS) if self.key else 1
        rows_per_group = 1 << (n_rows // (n_buckets * _GROUPS_PER_BUCKET)).bit_length()
        rows_per_group = min(max(rows_per_group, _FEWEST_GROUP_ROWS), _MOST_GROUP_ROWS)
        return replace(self, n_buckets=n_buckets, rows_per_group=rows_per_group)

    @property
    def folder_columns(self) -> list[str]:
        """The on-disk partition columns. The bucket column is omitted for a single bucket."""
        return [
            name
            for name in (self.partition_by, self.n_buckets > 1 and BUCKET_COLUMN)
            if name
        ]

    def bucket_of(self, key: str) -> Column:
        """Return the hash bucket ID for the `key` column."""
        return F.pmod(F.xxhash64(key), F.lit(self.n_buckets))

    def part(self) -> Column:
        """Return each row's part path; empty if the table is neither partitioned nor bucketed."""

        def build_path_segment(name: str) -> Column:
            value = self.bucket_of(self.key) if name == BUCKET_COLUMN else F.col(name)
            return F.concat(F.lit(f"{name}="), value)

        return F.concat_ws("/", *map(build_path_segment, self.folder_columns))

    def gathering(self, salt_hash: Column) -> Column:
        """Return a shuffle key, salted by `salt_hash`, that caps the number of tasks per bucket."""
        salt = F.pmod(salt_hash, F.lit(_TASKS_PER_BUCKET))
        return self.bucket_of(self.key) * _TASKS_PER_BUCKET + salt

    def bucketed(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column, if the layout needs one, without shuffling."""
        return (
            rows
            if self.n_buckets == 1
            else rows.withColumn(BUCKET_COLUMN, self.bucket_of(self.key))
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Bucket the rows and rebalance them by part. Spark splits skewed buckets across tasks."""
        if self.n_buckets == 1:
            return rows
        return self.bucketed(rows).hint("rebalance", *self.folder_columns)

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Configure a writer for rows prepared by `dealt` or `bucketed`."""
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.folder_columns, *self.sort_by)
        options = {}
        if self.key:
            bloom_columns = (self.key, *self.searched_by)
            options = {
                f"parquet.bloom.filter.enabled#{name}": True for name in bloom_columns
            }
            options["parquet.bloom.filter.max.bytes"] = (
                _FILTER_BYTES_PER_ROW * self.rows_per_group
            )
            options["parquet.block.row.count.limit"] = self.rows_per_group
        return rows.write.options(**options).partitionBy(self.folder_columns)
