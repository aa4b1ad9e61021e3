"""Distributed list ranking: compute the position of each element in a linked list.

Each task contracts its runs of consecutive elements into single, longer elements, until the
remaining list fits in one task. Positions are then propagated back down, level by level, as offsets
into those runs.

The first level is partitioned by a caller-supplied locality key. Later levels treat each element as
an edge from its `id` to its `next` and partition it by the endpoint with the lower hash. A third of
the endpoints hash lower than both neighbours, which co-locates their two edges. The list therefore
shrinks geometrically regardless of its order, and the total work is linear.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill.llm.workers import prepare_workers
from chartmill.scratch import materialize, materialize_with_metrics

ELEMENTS_PER_TASK = 2**18
END_OF_LIST = -1

# A valid list of any length converges well before this limit, so reaching it means malformed input.
_MAX_LEVELS = 128
_RUN_SCHEMA = (
    StructType().add("head", "long").add("offset", "long").add("ends_run", "boolean")
)


def rank_list(
    elements: DataFrame,
    n_elements: int,
    locality_key: Column,
    elements_per_task: int = ELEMENTS_PER_TASK,
) -> DataFrame:
    """Add a zero-based `position` to the rows of a single linked list.

    Each row has a long `id` and a `next` pointer, which is `END_OF_LIST` for the last element.
    Rows with the same `locality_key` start in the same task, so its groups must be bounded in size.
    """
    spark = elements.sparkSession
    prepare_workers(spark)
    n_tasks = max(
        -(-n_elements // elements_per_task), spark.sparkContext.defaultParallelism
    )
    remaining = elements.withColumn("length", F.lit(1))
    partition_key = locality_key
    levels = []
    while True:
        runs, metrics = materialize_with_metrics(
            _contract_runs(remaining, partition_key, n_tasks),
            n_runs=F.count_if("ends_run"),
        )
        if metrics["n_runs"] <= 1:
            break
        if n_tasks == 1 or len(levels) == _MAX_LEVELS:
            raise ValueError(f"The elements form {metrics['n_runs']} lists, not one.")
        levels.append(runs)
        remaining = runs.where("ends_run").selectExpr(
            "head id", "next", "offset + length length"
        )
        partition_key = F.least(
            *[F.xxhash64(F.lit(len(levels)), endpoint) for endpoint in ("id", "next")]
        )
        n_tasks = -(-metrics["n_runs"] // elements_per_task)

    ranked = runs.withColumn("position", F.col("offset"))
    for level, runs in reversed(list(enumerate(levels))):
        run_starts = ranked.selectExpr("id AS head", "position AS start")
        ranked = runs.join(run_starts, "head").withColumn(
            "position", F.col("start") + F.col("offset")
        )
        if level:
            ranked = materialize(ranked.select("id", "position"))
    return ranked.select(*elements.columns, "position")


def _contract_runs(
    elements: DataFrame, partition_key: Column, n_tasks: int
) -> DataFrame:
    """Add the `head` of each element's task-local run and the element's `offset` from that head."""
    partitioned = elements.withColumn(
        "task", F.pmod(F.xxhash64(partition_key), F.lit(n_tasks))
    )
    return partitioned.groupBy("task").applyInArrow(
        _find_runs, StructType([*elements.schema, *_RUN_SCHEMA])
    )


def _find_runs(elements: pa.Table) -> pa.Table:
    """Find each element's run head and offset by pointer jumping along predecessor links."""
    ids = elements["id"].to_numpy()
    lengths = elements["length"].to_numpy()
    successors = pd.Index(ids).get_indexer(elements["next"].to_numpy())
    linked = np.flatnonzero(successors >= 0)
    predecessors = np.arange(len(ids))
    offsets = np.zeros(len(ids), np.int64)
    predecessors[successors[linked]], offsets[successors[linked]] = (
        linked,
        lengths[linked],
    )
    for _ in range(len(ids).bit_length()):
        offsets = offsets + offsets[predecessors]
        predecessors = predecessors[predecessors]
    run_columns = zip(_RUN_SCHEMA.names, (ids[predecessors], offsets, successors < 0))
    passthrough_columns = {
        name: elements[name] for name in elements.column_names if name != "task"
    }
    return pa.table({**passthrough_columns, **dict(run_columns)})
