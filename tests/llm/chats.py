"""Helpers for building small conversation tables. All turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of turns from the rows, in shuffled order."""
    records = [
        dict(zip(COLUMNS, row)) for row in random.Random(0).sample(rows, len(rows))
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(COLUMNS))
    ).coalesce(2)


def group_by_conversation(
    rows: list[tuple], tie_break=lambda role, text: (role, text)
) -> dict:
    """Return sorted (turn, role, text) per conversation. Null roles and texts become empty."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0], tie_break(*row[1:]))
        )
        for conv_id, turns in grouped.items()
    }
