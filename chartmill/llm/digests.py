"""Compute digests of texts that span multiple rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame

from chartmill.llm.workers import map_records

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def sha256_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_column: str,
    text: Column,
    separator: str,
) -> DataFrame:
    """Return the `sha256` of each key's texts, concatenated in order. Null texts are skipped.

    SHA-256 cannot be parallelized, so one task processes all rows for a key. Rows are streamed from
    Spark's external sort, and the concatenated text is never held in memory.
    """

    def hash_partition(records: Iterator[dict]) -> Iterator[dict]:
        for key_values, group in groupby(
            records, lambda record: [record[name] for name in key_columns]
        ):
            digest, prefix = hashlib.sha256(), b""
            for record in group:
                if record["content"] is not None:
                    digest.update(prefix + record["content"])
                    prefix = separator.encode()
            yield {**dict(zip(key_columns, key_values)), "sha256": digest.hexdigest()}

    parts = df.select(*key_columns, order_column, text.cast("binary").alias("content"))
    sorted_parts = parts.repartition(*key_columns).sortWithinPartitions(
        *key_columns, order_column
    )
    key_fields = [
        f"{name} {df.schema[name].dataType.simpleString()}" for name in key_columns
    ]
    return map_records(
        sorted_parts, hash_partition, ", ".join([*key_fields, "sha256 string"])
    )
