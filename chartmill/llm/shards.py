"""Corpus-wide lookups of each document's hashes, at a cost of a few bytes per hash.

A corpus has as many shingles or windows as it has words. Stored as Spark rows, each with a document
key, they would be ten times the size of the text. Instead, documents are partitioned into *shards*,
and each shard sends its distinct hashes as packed arrays, one per hash *bucket*. A bucket responds
to each shard with one packed array, and the responses are cogrouped with the shard's documents.

The shard and bucket counts scale with the corpus, so each shard or bucket stays at a few MB. Even a
hash that occurs in every document reaches its bucket only once per shard, and `exchange` keeps the
packed arrays large regardless of the number of shards.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartmill.llm.arrays import run_start_mask
from chartmill.llm.columns import document_key, sanitize_text
from chartmill.llm.exchange import Exchange, FieldArrays, Layout, get_senders, unpack
from chartmill.llm.workers import prepare_workers, release_arrow_memory, to_arrow_table
from chartmill.operators.combining import broadcast_if_small
from chartmill.scratch import materialize

SHARD_BYTES = 4 * 2**20
_KEY_BYTES = 64

_COUNTS_LAYOUT: Layout = {"tag": np.uint32, "count": np.uint8}
_UINT8_MAX = np.iinfo(np.uint8).max


class Shards:
    """Documents hash-partitioned by key into shards of about `shard_bytes`.

    Callbacks receive a shard as an Arrow table with one row per distinct `document` (a
    `document_key`), sorted by that key. Each row also has the `text` and its number of `copies`.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        shard_bytes: int = SHARD_BYTES,
    ):
        spark = documents.sparkSession
        prepare_workers(spark)
        key = document_key(id_column, text_column)
        texts = documents.select(
            key.alias("document"), sanitize_text(text_column).alias("text")
        )
        copies = F.count("*").alias("copies")
        sizes = texts.groupBy("document").agg(
            copies, F.max(F.octet_length("text") + _KEY_BYTES).alias("size")
        )
        # To avoid skew, pre-aggregate hot keys whose duplicate rows would exceed the shard size.
        is_hot_key = (F.col("copies") > 1) & (
            F.col("copies") * F.col("size") > shard_bytes
        )
        shuffle_bytes = F.when(is_hot_key, 1).otherwise(F.col("copies")) * F.col("size")
        n_bytes, n_hot_keys = sizes.agg(
            F.sum(shuffle_bytes), F.count_if(is_hot_key)
        ).first()
        rows = texts.withColumn("copies", F.lit(1).cast("long"))
        if n_hot_keys:
            hot_keys = materialize(sizes.where(is_hot_key).select("document"))
            hot_keys = broadcast_if_small(hot_keys, n_hot_keys * _KEY_BYTES)
            deduped = (
                texts.join(hot_keys, "document", "left_semi")
                .groupBy(texts.columns)
                .agg(copies)
            )
            rows = rows.join(hot_keys, "document", "left_anti").union(
                materialize(deduped)
            )
        self.count = max(
            1 + (n_bytes or 0) // shard_bytes, spark.sparkContext.defaultParallelism
        )
        self._rows = rows.withColumn(
            "shard", F.pmod(F.xxhash64("document"), F.lit(self.count))
        )

    def ask(
        self,
        build_requests: Callable[..., tuple[np.ndarray, FieldArrays]],
        request_layout: Layout,
        build_responses: Callable[[FieldArrays], tuple[np.ndarray, FieldArrays]],
        response_layout: Layout,
        prior_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Run one request-response round trip; pass the result to `apply` or to another `ask`.

        `build_requests` takes a shard, plus its `prior_responses` if any, and returns the bucket
        and fields of each request. `build_responses` takes a bucket's requests and returns the
        indices of those it responds to and the fields of each response.
        """
        outbound = Exchange.among(self.count, request_layout)
        inbound = Exchange.among(self.count, response_layout)

        def send(shard_id: int, *tables: pa.Table) -> pa.Table:
            return outbound.send(shard_id, *build_requests(*tables))

        def respond(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
            indices, fields = build_responses(unpack(packed, request_layout))
            return inbound.send(
                key[0].as_py(), get_senders(packed, request_layout)[indices], fields
            )

        requests = outbound.deliver(
            self._grouped(send, outbound.schema, prior_responses)
        )
        return inbound.deliver(
            requests.groupBy("receiver").applyInArrow(respond, inbound.schema)
        )

    def apply(
        self, compute: Callable[..., tuple], schema: str, responses: DataFrame
    ) -> DataFrame:
        """Apply `compute` to each shard and its packed responses to get the columns of `schema`."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._grouped(
            lambda _, *tables: to_arrow_table(compute(*tables), arrow_schema),
            schema,
            responses,
        )

    def count_hashes(self, get_hashes: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count 64-bit hashes across all shards; read the result with `get_log_frequencies`."""
        n_buckets = self.count

        def count_in_shard(shard: pa.Table) -> tuple[np.ndarray, FieldArrays]:
            slots, counts = np.unique(
                _hash_slots(get_hashes(shard), n_buckets), return_counts=True
            )
            return slots >> 32, {"tag": slots, "count": np.minimum(counts, _UINT8_MAX)}

        def merge_counts(requests: FieldArrays) -> tuple[np.ndarray, FieldArrays]:
            order = np.argsort(requests["tag"])
            groups = np.cumsum(run_start_mask(requests["tag"][order])) - 1
            totals = np.bincount(groups, requests["count"][order])[groups]
            repeated_indices = order[totals > 1]
            totals = totals[totals > 1]
            log_counts = np.minimum(8 * np.log2(totals), _UINT8_MAX)
            return repeated_indices, {
                "tag": requests["tag"][repeated_indices],
                "count": log_counts,
            }

        return self.ask(count_in_shard, _COUNTS_LAYOUT, merge_counts, _COUNTS_LAYOUT)

    def _grouped(
        self, compute: Callable, schema: str, responses: DataFrame | None
    ) -> DataFrame:
        def process_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            release_arrow_memory()
            return compute(key[0].as_py(), _deduplicate_and_sort(rows))

        def process_cogroup(
            key: tuple[pa.Scalar, ...], rows: pa.Table, packed: pa.Table
        ) -> pa.Table:
            release_arrow_memory()
            return compute(key[0].as_py(), _deduplicate_and_sort(rows), packed)

        # Every call shuffles the same plan, so Spark reuses the exchange and moves the text once.
        shards = self._rows.toDF(*self._rows.columns).groupBy("shard")
        if responses is None:
            return shards.applyInArrow(process_group, schema)
        return shards.cogroup(responses.groupBy("receiver")).applyInArrow(
            process_cogroup, schema
        )


def get_log_frequencies(
    hashes: np.ndarray, responses: pa.Table, n_buckets: int
) -> np.ndarray:
    """Return 8 * log2(corpus-wide count) for each of a shard's hashes, or 0 if it occurs once.

    Hashes are counted by bucket and lower 32 bits, so collisions inflate a few counts in ten
    thousand. Collisions never lower a count, and every shard gets the same value for a given hash.
    """
    fields = unpack(responses, _COUNTS_LAYOUT)
    slots = get_senders(responses, _COUNTS_LAYOUT) << 32 | fields["tag"]
    return np.append(fields["count"], 0)[
        pd.Index(slots).get_indexer(_hash_slots(hashes, n_buckets))
    ]


def bucket_of(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket of each hash, based only on its upper 32 bits."""
    return (hashes >> np.uint64(32)).astype(np.int64) % n_buckets


def _deduplicate_and_sort(rows: pa.Table) -> pa.Table:
    """Merge duplicate documents and sort by key, so that positions are stable across stages."""
    key_fields = [field.to_numpy() for field in rows["document"].flatten()]
    order = np.lexsort(key_fields[::-1])
    run_starts = np.flatnonzero(run_start_mask(*(field[order] for field in key_fields)))
    copies = np.add.reduceat(rows["copies"].to_numpy()[order], run_starts)
    return (
        rows.select(["document", "text"])
        .take(order[run_starts])
        .append_column("copies", [copies])
    )


def _hash_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return bucket_of(hashes, n_buckets) << 32 | hashes.astype(np.uint32)
