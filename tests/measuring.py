"""Collect Spark task metrics from an event log scoped to a single computation."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class TaskMetrics(NamedTuple):
    """Totals across all tasks, plus the maximum shuffle and input records read by any one task."""

    records_read: int
    records_shuffled: int
    bytes_shuffled: int
    most_received: int
    most_read: int


def measure_task_metrics(
    spark: SparkSession, log_dir: Path, build_df: Callable[[], DataFrame]
) -> TaskMetrics:
    """Build and fully evaluate a DataFrame, returning the task metrics for both steps."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        build_df().write.format("noop").mode("overwrite").save()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    lines = (log_dir / log_name).read_text().splitlines()
    tasks = [
        json.loads(line)["Task Metrics"] for line in lines if '"Task Metrics"' in line
    ]
    return TaskMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        max(task["Input Metrics"]["Records Read"] for task in tasks),
    )
