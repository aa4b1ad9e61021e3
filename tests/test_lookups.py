"""Tests for key lookups, bucketed upserts and name search through the search index."""

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store, Warehouse
from chartmill.analytics import titles
from chartmill.operators import combining, joining
from chartmill.operators.joining import KeyBloomFilter, KeySet
from chartmill.plans import searching
from chartmill.plans.derived import build_normalized_tables
from chartmill.plans.warehouse import build_warehouse
from chartmill.queries.common import create_star_store
from chartmill.sources.layouts import BUCKET_SETTING, Layout
from chartmill.sources.upserts import upsert
from tests.comparing import run_sql_definition
from tests.tables import make_feed_rows, make_input_df, values

EXTRA_TITLES = ["ΟΔΟΣ ΜΟΥ", "İstanbul", "ab", "aaaa", "abcab bca", "a b🌙c"]
SEARCH_TERMS = [
    "kA",
    "ab",
    "abca",
    "aaa",
    "aaaaa",
    "δος",
    "İs",
    "🌙🌙",
    "b🌙",
    "日本",
    "o\nl",
    "0%_",
]


@pytest.mark.parametrize(
    ("most_pushed", "most_bytes"), [(1000, 2**20), (2, 2**20), (2, 0)]
)
def test_key_set_selects_same_rows_across_size_limits(
    spark, monkeypatch, most_pushed, most_bytes
):
    monkeypatch.setattr(joining, "MAX_PUSHED_KEYS", most_pushed)
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", most_bytes)
    df = spark.range(60).selectExpr("id", "nullif(id % 20, 0) AS own")
    key_set = KeySet(spark.range(10).selectExpr("nullif(id % 5 * 6, 0)"))
    expected = [(n, n % 20) for n in range(60) if n % 20 in (6, 12, 18)]
    for spread_by in (None, "id"):
        assert sorted(key_set.among(df, "own", spread_by).collect()) == expected


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(50_000)
    bloom_filter = KeyBloomFilter(spark.range(0, 50_000, 50), 1_000)
    candidate_ids = {row.id for row in bloom_filter.likely(df).collect()}
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 1_500
    assert bloom_filter.others(df).count() == 50_000 - len(candidate_ids)


def test_upsert_rewrites_one_bucket_and_adds_buckets_as_table_grows(
    spark, configure, tmp_path
):
    configure({BUCKET_SETTING: "100"})
    store = Store(spark, tmp_path)

    def upsert_range(start: int, end: int):
        updates_df = spark.range(start, end).selectExpr(
            "id", "int(id % 2) AS month", "1L AS n"
        )
        with store.publish() as draft:
            upsert(
                *(draft, "counts", updates_df, ["id"], Layout("month", key="id")),
                lambda df: df.groupBy("id", "month").agg(F.sum("n").alias("n")),
            )
        return draft

    before = upsert_range(0, 250)
    after = upsert_range(7, 8)
    assert len(before.parts("counts")) == len(after.parts("counts")) == 6
    (rewritten,) = set(after.locations("counts")) - set(before.locations("counts"))
    assert "/month=1/bucket=" in rewritten

    rebucketed = upsert_range(200, 600)
    assert (rebucketed.layout("counts").n_buckets, rebucketed.row_count("counts")) == (
        7,
        600,
    )
    expected = {key: 1 + (key == 7 or 200 <= key < 250) for key in range(600)}
    assert values(store.current()["counts"], "id", "n") == expected
    matched_df = store.current().rows_with("counts", "id", KeySet(spark.range(7, 8)))
    assert matched_df.collect() == [(7, 1, 2)] and len(matched_df.inputFiles()) == 2


@pytest.fixture(scope="module")
def indexed(spark, awkward_folder) -> Warehouse:
    inputs = Inputs(spark, awkward_folder)
    extra = make_feed_rows(
        *[dict.fromkeys(("track_id", "name", "artists"), t) for t in EXTRA_TITLES]
    )
    extra = make_input_df(spark, "chart_feed", extra).withColumn(
        "row_seq", F.col("row_seq") + 10**6
    )
    inputs.feed = inputs.feed.unionByName(extra)
    return Warehouse(
        searching.build_search_index(create_star_store(inputs, with_genres=False))
    )


def test_search_index_returns_exactly_the_substring_matches(indexed):
    tracks = values(indexed.tracks("title"), "track_id", "title")
    for term in [*SEARCH_TERMS, "x" * 400, 'say "ka"', "absent"]:
        expected = {
            key: title for key, title in tracks.items() if term.lower() in title.lower()
        }
        assert (
            values(indexed.tracks_matching(term, "title"), "track_id", "title")
            == expected
        )
    names = [name for (name,) in indexed.artist_names.collect()]
    for term in ["KA", "émi", "uest 1"]:
        expected = sorted(name for name in names if term.lower() in name.lower())
        actual = sorted(name for (name,) in indexed.artists_matching(term).collect())
        assert actual == expected != []
    assert all(indexed.artists_matching(term).isEmpty() for term in ("", "a", " a "))


def test_full_build_rebuilds_existing_search_index(spark, empty_folder):
    inputs = Inputs(spark, empty_folder)
    inputs.feed = make_input_df(
        spark, "chart_feed", make_feed_rows({"name": "Old song"})
    )
    store = create_star_store(inputs, with_genres=False)
    searching.build_search_index(store)
    inputs.feed = make_input_df(spark, "chart_feed", make_feed_rows({"name": "New"}))
    tables = build_normalized_tables(inputs)
    release = build_warehouse(tables, inputs.market_meta, inputs.genre_rules, store)
    assert {row.gram for row in release["title_index"].collect()} == {"new", "ew"}
    assert Warehouse(release).tracks_matching("NEW", "title").collect() == [
        ("t1", "New")
    ]


def test_title_page_falls_back_to_first_market_and_can_span_all_years(
    indexed, awkward_folder
):
    page = titles.title_page(indexed, "50%_off", preferred_market="Atlantis").collect()
    history_by_market = {}
    history = (
        run_sql_definition(awkward_folder, "rank_history")
        .sort_by("snapshot_date")
        .to_pylist()
    )
    for day in history:
        if day["title"] == "50%_off":
            history_by_market.setdefault(day["market"], []).append(
                "{snapshot_date}:{best_rank}".format(**day)
            )
    assert (
        {row.market: row.local_history.split("|") for row in page}
        == history_by_market
        != {}
    )
    assert {row.global_history for row in page} == {
        "|".join(history_by_market.get("GL", []))
    }
    assert [row.position for row in page if row.is_shown] == [1]
    assert titles.title_page(indexed, "50%").isEmpty()
