"""Helpers for running vectorized code on executors in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartmill.files import create_file_atomically
from chartmill.llm.columns import columns_except
from chartmill.scratch import materialize, create_scratch_folder

# Vectorized code uses about 50x its input text size in memory, so this keeps usage near 50 MB.
SLICE_BYTES = 2**20
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 * 2**20
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_sessions: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if not already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc in _prepared_sessions:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    create_file_atomically(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _prepared_sessions.add(sc)


def with_computed(
    rows: DataFrame,
    text: Column,
    compute: Callable[..., Sequence],
    schema: str,
    *more: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to arrays of non-null text.

    Only `text` and any `more` columns are serialized to Python. The other columns stay in the JVM,
    where Spark prunes and filters them as usual.
    """
    prepare_workers(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = (
            [values[row_slice] for values in arrays]
            for row_slice in slice_by_bytes(arrays[0])
        )
        results = [to_arrow_table(compute(*chunk), arrow_schema) for chunk in chunks]
        release_arrow_memory()
        return pa.concat_tables(results).to_struct_array().combine_chunks()

    # Wrap the UDF in a generator so it runs only once, even if a downstream filter uses its result.
    computed = F.inline(F.array(compute_in_chunks(text, *more)))
    return rows.select(*columns_except(rows, output_schema.names), computed)


def map_records(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows as dicts through `transform`, which yields rows of `schema`.

    Output is flushed after each input batch, so a worker holds about one input and one output batch.
    """
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches_read = batches_flushed = 0

        def iter_records() -> Iterator[dict]:
            nonlocal batches_read
            for batch in batches:
                yield from batch.to_pylist()
                batches_read += 1

        results = []
        for result in transform(iter_records()):
            if results and batches_read > batches_flushed:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, batches_flushed = [], batches_read
            results.append(result)
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(transform_batches, schema)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each covering at most `max_bytes` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    return map(slice, boundaries, boundaries[1:])


def release_arrow_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused, and idle ones would retain it."""
    pa.default_memory_pool().release_unused()


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from lists, NumPy arrays or Arrow arrays given in schema order."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def materialize_and_clean_shuffles(
    rows: DataFrame, folder: str | None = None
) -> DataFrame:
    """Materialize the DataFrame and immediately delete its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(CLEANUP_SETTING)
    conf.set(CLEANUP_SETTING, "true")
    try:
        return materialize(rows, folder)
    finally:
        conf.set(CLEANUP_SETTING, previous_value)
