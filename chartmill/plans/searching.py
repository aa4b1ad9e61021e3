"""Persisted n-gram indexes for substring search on track titles and artist names."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.combining import union_with_label
from chartmill.operators.deltas import SIGN_COLUMN
from chartmill.operators.joining import KeySet
from chartmill.operators.text_index import IndexProbe, build_postings
from chartmill.sources.layouts import Layout
from chartmill.sources.store import Draft, StoreSnapshot, Store
from chartmill.sources.upserts import replace_rows


class NameIndex(NamedTuple):
    """The postings table for a dimension's names, and the key column the postings reference."""

    table: str
    key: str


INDEXES = {
    "dim_track": NameIndex("title_index", "track_key"),
    "dim_artist": NameIndex("artist_index", "artist_key"),
}

# Lets a search prune buckets by `lead`, then row groups by `gram`.
_INDEX_LAYOUT = Layout(key="lead", sort_by=("lead", "gram"))
_TYPICAL_NGRAMS_PER_NAME = 16


def build_search_index(warehouse: Store) -> StoreSnapshot:
    """Add the `INDEXES` to a warehouse. Subsequent merges and full builds keep them up to date."""
    with warehouse.publish() as draft:
        write_name_indexes(draft)
    return draft


def write_name_indexes(draft: Draft) -> None:
    """Rebuild the `INDEXES` from the transaction's dimension tables."""
    tables, layouts = {}, {}
    for dimension, (table, key) in INDEXES.items():
        estimated_postings = draft.row_count(dimension) * _TYPICAL_NGRAMS_PER_NAME
        tables[table] = build_postings(draft[dimension], key, "name")
        layouts[table] = _INDEX_LAYOUT.sized_for(draft.spark, estimated_postings)
    draft.replace_all(tables, layouts)


def has_search_index(snapshot: StoreSnapshot) -> bool:
    """Return whether the snapshot contains all the `INDEXES`."""
    return all(index.table in snapshot for index in INDEXES.values())


def reindex(draft: Draft, dimension: str, changes: DataFrame) -> None:
    """Incrementally update a dimension's index from row changes produced by `compute_delta`."""
    table, key = INDEXES[dimension]
    old, new = (
        build_postings(changes.where(F.col(SIGN_COLUMN) == sign), key, "name")
        for sign in (-1, 1)
    )
    replace_rows(draft, table, old, new, ["gram", key])


def find_candidate_members(
    snapshot: StoreSnapshot, dimension: str, query: str
) -> DataFrame:
    """Return the dimension rows whose name may contain `query`, without a full table scan."""
    table, key = INDEXES[dimension]
    probe = IndexProbe(snapshot.spark, query)
    candidate_keys = probe.candidates(
        snapshot.rows_with(table, "lead", probe.leads), key
    )
    return snapshot.rows_with(dimension, key, KeySet(candidate_keys))


def count_ngram_frequencies(snapshot: StoreSnapshot) -> DataFrame:
    """Count names per `index_name` and `gram`, i.e. the postings a search for that n-gram reads."""
    indexes = {table: snapshot[table].select("gram") for table, _ in INDEXES.values()}
    by_ngram = union_with_label("index_name", indexes).groupBy("index_name", "gram")
    return by_ngram.agg(F.count("*").alias("n_names"))
