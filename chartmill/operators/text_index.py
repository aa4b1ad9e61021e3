"""An inverted trigram index for substring search over a large number of names.

Each position in a lower-cased name yields an n-gram: three characters, or two at the end. A name
containing the search text has all of its trigrams or, for a two-character search, an n-gram with
that prefix (`lead`). The index therefore has no false negatives, but candidates must be verified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.text import is_searchable
from chartmill.operators.joining import KeySet

# Any subset of the search n-grams is a valid filter; probing more would cost more than it saves.
MAX_PROBED_NGRAMS = 8

_PREFIX_LENGTH = 2


def build_postings(df: DataFrame, key_column: str, name_column: str) -> DataFrame:
    """Build the index: one row of `lead`, `gram` and key per distinct n-gram in each name."""
    ngrams = df.select(
        F.explode(_extract_ngrams(F.col(name_column))).alias("gram"), key_column
    )
    return ngrams.select(
        F.substring("gram", 1, _PREFIX_LENGTH).alias("lead"), "gram", key_column
    )


class IndexProbe:
    """An index lookup for one search string. Only postings with a prefix in `leads` are needed."""

    def __init__(self, spark: SparkSession, text: str):
        one_row = spark.range(1, numPartitions=1)
        # Tokenize the search text in Spark too, so it is lower-cased exactly as the names were.
        ngrams = (
            one_row.select(_extract_ngrams(F.lit(text))).first()[0]
            if is_searchable(text)
            else []
        )
        trigrams = [ngram for ngram in ngrams if len(ngram) > _PREFIX_LENGTH]
        self._triples = trigrams[:: 1 + len(trigrams) // MAX_PROBED_NGRAMS]
        prefixes = [F.lit(ngram[:_PREFIX_LENGTH]) for ngram in self._triples or ngrams]
        self.leads = KeySet(
            one_row.select(F.explode(F.array(*prefixes).cast("array<string>")))
        )

    def candidates(self, index: DataFrame, key_column: str) -> DataFrame:
        """Return the distinct keys of all matching names, possibly with false positives."""
        if not self._triples:
            return self.leads.among(index, "lead").select(key_column).distinct()
        match_counts = (
            index.where(F.col("gram").isin(self._triples)).groupBy(key_column).count()
        )
        return match_counts.where(F.col("count") == len(self._triples)).select(
            key_column
        )


def _extract_ngrams(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit("(?s)(?=(.{2,3}))."), 1)
    )
