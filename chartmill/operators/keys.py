"""Unique hash-based surrogate keys that need no sequence or lookup table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.ids import hashed_key
from chartmill.operators.combining import union_tables

# A hundred billion members produce about 270 collisions, so one pass resolves them all.
_COLLISIONS_PER_PASS = 10_000


class SurrogateKeys:
    """Surrogate keys hashed from natural keys, so facts and dimensions can compute them independently.

    On a hash collision, the first natural key in code-point order keeps its hash. `moved` maps each
    of the others to a numeric suffix that is appended before hashing.
    """

    def __init__(self, moved: Mapping[str, int] | None = None):
        self.moved = dict(moved or {})

    @classmethod
    def distinct_for(cls, *natural_keys: DataFrame) -> "SurrogateKeys":
        """Build collision-free keys for all values in the given tables, each with one string column."""
        members = union_tables(table.toDF("member") for table in natural_keys)
        keys = cls()
        while collisions := (
            members.groupBy(keys.of("member"))
            .agg(F.min("member").alias("first"), F.max("member").alias("last"))
            .where("first != last")
            .take(_COLLISIONS_PER_PASS)
        ):
            keys.moved.update(
                {pair.last: keys.moved.get(pair.last, 0) + 1 for pair in collisions}
            )
        return keys

    def of(self, natural_key: str) -> Column:
        """Return the surrogate key for a natural key column, or null if the natural key is null."""
        key_col = F.col(natural_key)
        if not self.moved:
            return hashed_key(key_col)
        suffixed_keys = [f"{key}#{suffix}" for key, suffix in self.moved.items()]
        remapped = F.try_element_at(
            F.map_from_arrays(F.lit(list(self.moved)), F.lit(suffixed_keys)), key_col
        )
        return hashed_key(F.coalesce(remapped, key_col))
