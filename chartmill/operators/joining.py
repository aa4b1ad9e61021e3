"""Join strategies for skewed keys and very wide tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.numbers import sum_or_zero
from chartmill.operators.combining import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    fits_broadcast,
)
from chartmill.scratch import materialize_with_metrics

# A hot key is spread over this many tasks at most.
N_SALT_BUCKETS = 1024

# A Bloom filter is a table of 64-bit words, capped at the largest allowed broadcast size.
MAX_FILTER_WORDS, _WORD_BYTES = 2**21, 32
_KEYS_PER_WORD, _BITS_PER_KEY = 3, 3

# Up to this many keys are inlined in the query plan and pushed down to the Parquet reader.
MAX_PUSHED_KEYS = 1000
_KEY_OVERHEAD_BYTES = 32


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, salting it to spread hot keys across tasks. `how` must be inner or a left join type.

    The salt is a hash of `spread_by`, such as the market for a track's facts. Each `lookup` row is
    replicated only to the salt buckets that occur for its key, so a rare key needs just one copy.
    """
    salted_rows = rows.withColumn(
        "_part", F.pmod(F.xxhash64(spread_by), F.lit(N_SALT_BUCKETS))
    )
    salted_lookup = salted_rows.select(key, "_part").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "_part"], how).drop("_part")


def join_by_frequency(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_bytes: Column,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join a `lookup` that has one row per key, with the key's frequency in `n_rows`.

    The most frequent keys are broadcast, up to `broadcast_bytes` as measured by `row_bytes`. Only
    rows with rarer keys are shuffled, which avoids skew from hot keys. If the lookup does not fit
    in the broadcast entirely, `rows` is read twice.
    """
    lookup, metrics = materialize_with_metrics(lookup, n_bytes=sum_or_zero(row_bytes))
    if metrics["n_bytes"] <= broadcast_bytes:
        return rows.join(F.broadcast(lookup.drop("n_rows")), key, "left")

    # Group keys by the bit length of their frequency, which gives at most 63 tiers.
    tier = F.length(F.bin("n_rows"))
    broadcast_tiers, n_bytes = [], 0
    for bit_length, tier_bytes in sorted(
        lookup.groupBy(tier).agg(sum_or_zero(row_bytes)).collect()
    )[::-1]:
        if (n_bytes := n_bytes + tier_bytes) <= broadcast_bytes:
            broadcast_tiers.append(bit_length)
    hot_lookup = F.broadcast(lookup.where(tier.isin(broadcast_tiers)).drop("n_rows"))
    cold_lookup = lookup.where(~tier.isin(broadcast_tiers)).drop("n_rows")
    cold_rows = rows.join(hot_lookup, key, "left_anti").join(
        cold_lookup.hint("merge"), key, "left"
    )
    return rows.join(hot_lookup, key).unionByName(cold_rows)


class KeyBloomFilter:
    """A broadcast Bloom filter over the single column of `keys`, for filtering rows without a shuffle.

    The false positive rate is about 0.4%. The filter stops growing at six million keys, so the rate
    rises to 15% at thirty million.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        (key,) = keys.columns
        n_words = min(1 + n_keys // _KEYS_PER_WORD, MAX_FILTER_WORDS)
        word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
        mask = _bloom_bit_mask(key)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = broadcast_if_small(words, n_words * _WORD_BYTES)
        self._is_set = (word_index == words["_word"]) & (
            words["_bits"].bitwiseAND(mask) == mask
        )

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match on the key column of the same name, including false positives."""
        return rows.join(self._words, self._is_set, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `likely` excludes."""
        return rows.join(self._words, self._is_set, "left_anti")


class HashFilter:
    """A `KeyBloomFilter` over `hashes`, probed with `hash_expr`. Supports any key, including composites.

    Rows with equal hashes are never separated, so exact matching on the `likely` rows misses nothing.
    The hashes are materialized and counted unless `n_hashes` is given.
    """

    def __init__(
        self, hashes: DataFrame, hash_expr: Column, n_hashes: int | None = None
    ):
        hashes = hashes.toDF("_hash")
        if n_hashes is None:
            hashes, metrics = materialize_with_metrics(hashes, n_hashes=F.count("*"))
            n_hashes = metrics["n_hashes"]
        self._of_row = hash_expr
        self._filter = KeyBloomFilter(hashes, n_hashes) if n_hashes else None

    @classmethod
    def of_keys(cls, rows: DataFrame, key: Sequence[str], n_rows: int) -> "HashFilter":
        """Build a filter from the key columns of already materialized rows."""
        return cls(rows.select(F.xxhash64(*key)), F.xxhash64(*key), n_rows)

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose hash matches the filter, including false positives."""
        if self._filter is None:
            return rows.limit(0)
        return self._filter.likely(rows.withColumn("_hash", self._of_row)).drop("_hash")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `likely` excludes."""
        if self._filter is None:
            return rows
        return self._filter.others(rows.withColumn("_hash", self._of_row)).drop("_hash")


def filter_by_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Semi-join on the single column of `keys`, using a Bloom filter to avoid shuffling unmatched rows."""
    return (
        KeyBloomFilter(keys, n_keys).likely(rows).join(keys, keys.columns, "left_semi")
    )


class KeySet:
    """The distinct non-null values of a single-column table, used to filter rows at scan time.

    A small set is pushed down as a predicate, so the Parquet reader can skip row groups by their
    dictionary or Bloom filter. A larger set is broadcast if its measured size allows; otherwise it
    pre-filters the rows before a shuffle join. `table` holds the values in the column `key`.
    """

    def __init__(self, keys: DataFrame):
        distinct_keys = keys.toDF("key").dropna().distinct()
        collected_keys = [
            row.key for row in distinct_keys.limit(MAX_PUSHED_KEYS + 1).collect()
        ]
        self.is_empty = not collected_keys
        self._listed = None
        if len(collected_keys) > MAX_PUSHED_KEYS:
            key_bytes = (
                F.octet_length(F.col("key").cast("string")) + _KEY_OVERHEAD_BYTES
            )
            self.table, self._sizes = materialize_with_metrics(
                distinct_keys, n_keys=F.count("*"), n_bytes=sum_or_zero(key_bytes)
            )
        else:
            self._listed = [F.lit(key) for key in collected_keys]
            inline_keys = keys.sparkSession.range(1, numPartitions=1)
            inline_keys = inline_keys.select(
                F.explode(F.array(*self._listed)).alias("key")
            )
            self.table = inline_keys.select(
                F.col("key").cast(distinct_keys.schema["key"].dataType)
            )

    def among(
        self, rows: DataFrame, column: str, spread_by: str | None = None
    ) -> DataFrame:
        """Return the rows whose `column` is in the set. `spread_by` salts hot keys in a shuffle join."""
        if self._listed is not None:
            return rows.where(F.col(column).isin(self._listed))
        keys = self.table.toDF(column)
        if fits_broadcast(self._sizes["n_bytes"]):
            matched = rows.join(F.broadcast(keys), column, "left_semi")
        elif spread_by is None:
            matched = filter_by_keys(rows, keys, self._sizes["n_keys"])
        else:
            candidates = KeyBloomFilter(keys, self._sizes["n_keys"]).likely(rows)
            matched = salted_join(candidates, keys, column, spread_by, "left_semi")
        return matched.select(rows.columns)


def _bloom_bit_mask(key: str) -> Column:
    bits = (
        f"shiftleft(1L, hash({seed}, `{key}`) & 63)" for seed in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(bits))
