"""Detect and remove test set contamination in training documents."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.arrays import Texts
from chartmill.llm.columns import (
    SPANS_TYPE,
    column,
    columns_except,
    sanitize_text,
    unique_column_name,
)
from chartmill.llm.item_matching import (
    HITS_TYPE,
    Matcher,
    compile_matchers,
    normalized_words,
)
from chartmill.llm.workers import with_computed
from chartmill.operators.combining import union_tables
from chartmill.operators.joining import KeyBloomFilter, salted_join
from chartmill.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
# Bytes of test item text per automaton. A task needs about 150 MB to build one of this size.
PART_BYTES = 2**20
# Per-worker memory budget for compiled automata, which are about 12 times the size of their text.
MATCHER_BYTES = 320 * 2**20

_SCHEMA = (
    "n_words long, item_ids array<string>, longest_match long, contaminated boolean,"
    f"n_hit long, hit_spans {SPANS_TYPE}, clean_text string"
)


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    max_hit_percent: int = MAX_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
    matcher_bytes: int = MATCHER_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram from a test item.

    Texts are compared word by word, with A-Z lowercased and ASCII punctuation ignored. An n-gram is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Adds the columns:

    - `n_words` and `n_hit`: the word count and the number of words covered by a matching n-gram;
    - `item_ids`: the distinct ids of the matched items, as sorted strings;
    - `longest_match`: the most consecutive words that a hit shares with a single item;
    - `hit_spans` and `clean_text`: the matched spans and the text without them (length threshold);
    - `contaminated`: true if hits cover at least `max_hit_percent` of the words (coverage threshold).

    Null text is treated as empty in both tables. Items with a null id still match but are omitted
    from `item_ids`. Duplicate items count once; duplicate documents each get their own result.

    Executors compile the items into suffix automata of about `part_bytes` of text each. The automata
    are broadcast, so documents are matched in a single scan without a shuffle. Extra scans are needed
    only if the automata exceed `matcher_bytes`, and then only documents with hits are joined.

    Texts are never truncated, and empty input returns no rows. Existing columns are preserved unless
    an added column has the same name, in which case they are overwritten.
    """
    items = items.select(
        column(item_id_column).cast("string").alias("id"),
        sanitize_text(item_text_column).alias("text"),
    )
    text = sanitize_text(text_column)
    prior_hits_column = unique_column_name(documents, "earlier_hits")
    hit_tables = []
    for matcher in compile_matchers(items, window_words, part_bytes, matcher_bytes):
        if not matcher.is_last:
            hit_tables.append(_find_hits_by_text(documents, text, matcher))
    documents = _join_hits(documents, text_column, hit_tables, prior_hits_column)

    def decontaminate_batch(texts: pa.Array, prior_hits: pa.Array) -> tuple:
        words = normalized_words(texts)
        hits = [doc_hits or [] for doc_hits in prior_hits.to_pylist()]
        for doc_index, new_hit in matcher.hits_in(words).items():
            hits[doc_index].append(new_hit)
        ranges = [
            (offset + start, offset + end)
            for doc_hits, offset in zip(hits, words.offsets.tolist())
            for hit in doc_hits
            for start, end in zip(hit["firsts"], hit["ends"])
        ]
        is_hit = words.covered(*np.array(ranges, dtype=np.int64).reshape(-1, 2).T)
        n_hit, spans, clean_texts = replace(words, texts=Texts.of(texts)).without(
            is_hit
        )
        item_ids = [
            sorted({item_id for hit in doc_hits for item_id in hit["item_ids"]})
            for doc_hits in hits
        ]
        longest_matches = [
            max((hit["longest"] for hit in doc_hits), default=0) for doc_hits in hits
        ]
        contaminated = (n_hit > 0) & (100 * n_hit >= max_hit_percent * words.counts)
        return (
            words.counts,
            item_ids,
            longest_matches,
            contaminated,
            n_hit,
            spans,
            clean_texts,
        )

    return with_computed(
        documents, text, decontaminate_batch, _SCHEMA, F.col(prior_hits_column)
    ).drop(prior_hits_column)


def _find_hits_by_text(
    documents: DataFrame, text: Column, matcher: Matcher
) -> DataFrame:
    """Return the `digest` and `hits` of each distinct text with at least one hit."""

    def match_batch(texts: pa.Array) -> tuple:
        hits_by_index = matcher.hits_in(normalized_words(texts))
        return ([hits_by_index.get(doc_index) for doc_index in range(len(texts))],)

    texts = documents.select(text.alias("text"))
    matched = with_computed(
        texts, F.col("text"), match_batch, f"hits {HITS_TYPE}"
    ).where("hits IS NOT NULL")
    hits_by_digest = materialize(
        matched.select(_digest(F.col("text")).alias("digest"), "hits").distinct()
    )
    matcher.release()
    return hits_by_digest


def _join_hits(
    documents: DataFrame,
    text_column: str,
    hit_tables: list[DataFrame],
    hits_column: str,
) -> DataFrame:
    """Add each text's materialized hits as an array column. Documents without hits skip the shuffle."""
    null_hits = F.lit(None).cast(f"array<{HITS_TYPE}>").alias(hits_column)
    if not hit_tables:
        return documents.select("*", null_hits)
    join_key = unique_column_name(documents, "digest")
    hits_by_digest, metrics = materialize_with_metrics(
        union_tables(hit_tables)
        .groupBy("digest")
        .agg(F.collect_list("hits"))
        .toDF(join_key, hits_column),
        n_texts=F.count("*"),
    )
    bloom_filter = KeyBloomFilter(hits_by_digest.select(join_key), metrics["n_texts"])
    keyed = documents.withColumn(join_key, _digest(sanitize_text(text_column)))
    # Salt on the remaining columns to spread rows with identical text across tasks.
    salt_source = F.struct(F.lit(0), *columns_except(documents, [text_column])).cast(
        "string"
    )
    row = F.struct(*map(column, documents.columns))
    candidates = bloom_filter.likely(keyed).select(
        join_key, row.alias("row"), F.hash(salt_source).alias("spread")
    )
    joined = salted_join(candidates, hits_by_digest, join_key, "spread", "left").select(
        "row.*", hits_column
    )
    return joined.union(
        bloom_filter.others(keyed).drop(join_key).select("*", null_hits)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
