"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chartmill.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under `spark.checkpoint.dir` for the lifetime of the application."""
    return create_temp_folder(spark).location


def create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    """Like `create_scratch_folder`, but return a handle so the caller can delete the folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = TemporaryFolder(spark, checkpoint_dir)
    if (scoped_folders := _scoped_temp_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to `folder` or a new scratch folder, and read the result back.

    Like `checkpoint()`, this truncates the lineage and avoids recomputation. It also enables
    column pruning for downstream readers and gives Spark the true table size for join planning.
    """
    spark = rows.sparkSession
    location = f"{folder or create_scratch_folder(spark)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics, such as the row count."""
    observed_rows, observation = observed(rows, **metrics)
    return materialize(observed_rows), observation.get


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` to `rows` and return both. Metrics are available after the write.

    The write tasks collect the metrics, so no extra scan is needed. Distinct aggregates are not
    supported. Write the returned DataFrame without further transformations: Spark only avoids
    double-counting retried tasks in the final stage of a job.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation
