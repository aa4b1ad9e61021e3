"""Read the feed as a stream and apply each micro-batch to a store exactly once.

Arbitrarily late data is accepted, so no watermark can bound the state. State is therefore kept in
the stored tables, partitioned by month, rather than on the executors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartmill.files import exists, escape_glob
from chartmill.scratch import short_lived_scratch
from chartmill.sources import schemas
from chartmill.sources.store import Draft, StoreSnapshot, Store

UpdateFn = Callable[[Draft, DataFrame], object]

RETAINED_SNAPSHOTS = 10

# By default, Spark ignores new files whose timestamps are more than a week old.
_MAX_FILE_AGE = "36500d"


def read_feed_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read the Parquet feed as a stream from a landing folder or a single file."""
    # Spark only streams a single file if given a glob pattern, so wrap the name in braces.
    parent, _, name = escape_glob(location).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schemas.CHART_FEED_SCHEMA).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def start_stream(
    stream_df: DataFrame,
    store: Store,
    update: UpdateFn,
    interval: str | None = None,
    kept_releases: int = RETAINED_SNAPSHOTS,
) -> StreamingQuery:
    """Start a query that updates the store every `interval` or, if unset, runs until caught up.

    Each commit records its batch ID, so a batch that Spark replays after a restart is skipped.
    Readers must finish within `kept_releases` batches; after that, the stream deletes the files
    that it wrote and has since replaced.
    """
    checkpoint_path = f"{store.root}/_stream"
    if "last_batch_id" in store.current().notes and not exists(
        store.spark, checkpoint_path
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} is gone, so rows would be counted twice"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.current().notes.get("last_batch_id", -1):
            with short_lived_scratch(), store.publish() as txn:
                update(txn, batch_df)
                txn.notes["last_batch_id"] = batch_id
            store.discard_own_releases(kept_releases)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def catch_up(stream_df: DataFrame, store: Store, update: UpdateFn) -> StoreSnapshot:
    """Process all data that has arrived since the last run and return the resulting snapshot."""
    start_stream(stream_df, store, update).awaitTermination()
    return store.current()
