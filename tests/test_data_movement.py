"""Jobs avoid unnecessary shuffles, even with automatic broadcast joins disabled."""

from datetime import date
from shutil import copytree
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store
from chartmill.model import MOVEMENT_COLUMNS
from chartmill.operators import cleaning, star_audit, star_diff
from chartmill.operators.combining import union_tables
from chartmill.operators.facts import (
    build_market_reach_intervals,
    stays,
    with_market_history,
    with_reach,
)
from chartmill.operators.star_rules import check_star_rules
from chartmill.plans import incremental, upkeep
from chartmill.plans.loading import load_normalized
from chartmill.plans.staging import stage_feed
from chartmill.sources.layouts import BUCKET_SETTING
from tests.comparing import assert_same_rows
from tests.measuring import measure_task_metrics
from tests.tables import generate_feed_df, make_feed_rows, make_input_df, values

N_ROWS = 30_000
SINGLE_ROW_FILTER = "track_id = 't7' AND market = 'm1' AND snapshot_date = '2024-01-09'"


@pytest.fixture
def measure(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKET_SETTING: "20000"})
    return lambda make_result: measure_task_metrics(spark, tmp_path, make_result)


@pytest.fixture(scope="module")
def feed(spark):
    """Generate a feed of 50 tracks, each charting in five markets for 120 days."""
    return generate_feed_df(
        spark,
        N_ROWS,
        track_id="'t' || row_seq % 50",
        album_name="'Album ' || row_seq % 50",
        country="'m' || row_seq div 50 % 5",
        snapshot_date="date_add(snapshot_date, int(row_seq div 250))",
        daily_movement="3",
    )


@pytest.fixture(scope="module")
def store(spark, feed, empty_folder, tmp_path_factory) -> Store:
    """Bootstrap a warehouse with its clean rows and facts stored in two buckets."""
    inputs = Inputs(spark, empty_folder)
    store = Store(spark, tmp_path_factory.mktemp("moving"))
    inputs.feed = feed
    spark.conf.set(BUCKET_SETTING, "20000")
    try:
        incremental.bootstrap_warehouse(inputs, store)
    finally:
        spark.conf.unset(BUCKET_SETTING)
    return store


@pytest.fixture(scope="module")
def star(store):
    return store.current()


def test_diff_does_not_shuffle_unchanged_facts(star, measure):
    swapped_columns = {
        "daily_movement": F.expr(f"if({SINGLE_ROW_FILTER}, null, daily_movement)"),
        "weekly_movement": F.expr(f"if({SINGLE_ROW_FILTER}, daily_movement, null)"),
    }
    after = {**star, "fact_chart": star["fact_chart"].withColumns(swapped_columns)}
    results = []

    def run_diff():
        results.append(star_diff.diff_star_schemas(star, after))
        return results[0]

    assert measure(run_diff).records_shuffled < N_ROWS / 2
    assert [(row.table_name, row.outcome) for row in results[0].collect()] == [
        ("fact_chart", "changed")
    ]


def test_fact_diff_compares_albums_by_natural_key(star):
    new_surrogate_keys = {"album_key": F.bitwise_not("album_key")}
    new_natural_key = {"album_id": F.expr("if(name = 'Album 7', 'other', album_id)")}
    after = {
        **star,
        "fact_chart": star["fact_chart"].withColumns(new_surrogate_keys),
        "dim_album": star["dim_album"].withColumns(
            new_surrogate_keys | new_natural_key
        ),
    }
    diff_df = star_diff.diff_star_schemas(star, after)
    assert diff_df.where("table_name = 'fact_chart'").count() == N_ROWS / 50


def test_reference_counting_avoids_full_shuffle(star, measure):
    clean_df = star["clean_rows"]
    reference_deltas = upkeep._diff_references(
        clean_df, clean_df.where(f"NOT ({SINGLE_ROW_FILTER})")
    )
    for delta_df in reference_deltas.values():
        assert [row[-1] for row in delta_df.collect()] == [-1]
    assert (
        measure(lambda: union_tables(reference_deltas.values())).records_shuffled
        < N_ROWS / 10
    )


def test_first_row_selection_avoids_sorting_all_rows(star, monkeypatch):
    keep_first_spy = Mock(wraps=incremental.keep_first)
    monkeypatch.setattr(incremental, "keep_first", keep_first_spy)
    first_rows_df = incremental.StoredCleanRows(star["clean_rows"]).first_rows
    assert values(first_rows_df, "track_id", "row_seq") == {
        f"t{n}": n for n in range(50)
    }
    assert (
        max(call.args[0].count() for call in keep_first_spy.call_args_list)
        < N_ROWS / 20
    )


def make_rank_correction(feed, rank: int):
    """Build a delivery that updates the rank in the feed's last row."""
    last_row_df = feed.where(F.col("row_seq") == N_ROWS - 1).withColumnRenamed(
        "row_seq", "record_no"
    )
    return last_row_df.withColumns(
        {"file_id": F.lit(rank).cast("long"), "daily_rank": F.lit(rank)}
    )


@pytest.fixture
def own_store(spark, store, tmp_path) -> Store:
    return Store(spark, copytree(store.root, tmp_path / "store"))


def test_fact_refresh_shuffles_only_affected_facts(feed, own_store, measure):
    correction_df = make_rank_correction(feed, 9)
    incremental.merge_deliveries(correction_df, own_store)
    with patch.object(incremental, "_upsert_records"):
        metrics = measure(
            lambda: incremental.refresh_facts(correction_df, own_store)["fact_changes"]
        )
    assert metrics.records_shuffled < N_ROWS / 10
    after = own_store.current()
    assert values(after["fact_changes"], "outcome", "daily_rank") == {"updated": 9}
    rank_counts_df = after["fact_chart"].groupBy("daily_rank").count()
    assert values(rank_counts_df, "daily_rank", "count") == {1: N_ROWS - 1, 9: 1}


def test_upsert_does_not_shuffle_unchanged_rows_in_partition(feed, own_store, measure):
    correction_df = make_rank_correction(feed, 9)
    metrics = measure(
        lambda: incremental.merge_deliveries(correction_df, own_store)["clean_rows"]
    )
    assert metrics.records_shuffled < N_ROWS / 100
    by_outcome = incremental.get_merge_outcomes(
        own_store.current()["clean_rows"]
    ).groupBy("outcome")
    assert values(by_outcome.count(), "outcome", "count") == {
        "kept": N_ROWS - 1,
        "updated": 1,
    }


def test_clean_rows_are_shuffled_once_on_write(spark, feed, measure, tmp_path):
    store = Store(spark, tmp_path / "rows")
    metrics = measure(lambda: incremental.store_clean_rows(feed, store)["clean_rows"])
    assert metrics.records_shuffled < 1.1 * N_ROWS


def test_in_place_deduplication_handles_any_number_of_duplicates(spark):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 3, 5), date(2024, 1, 1)]
    rows = [
        {"track_id": f"t{n_copies}{n_other_copies}", "snapshot_date": day}
        for n_copies in range(1, 6)
        for n_other_copies in range(4)
        for day in days[::2] * n_copies + days[1::2] * n_other_copies
    ]
    feed = make_input_df(spark, "chart_feed", make_feed_rows(*rows))
    assert_same_rows(cleaning.clean_rows_in_place(feed), cleaning.clean_rows(feed))


def test_feed_cleaning_shuffles_only_duplicate_rows(feed, measure):
    duplicates_df = feed.where("row_seq % 100 = 0").withColumn(
        "row_seq", F.col("row_seq") + N_ROWS
    )
    clean_feed = cleaning.CleanFeed(feed.union(duplicates_df), keep=["album_name"])
    assert measure(lambda: clean_feed.rows).records_shuffled < N_ROWS / 10
    assert clean_feed.tallies["rows"] == N_ROWS
    assert clean_feed.rows.where(F.col("row_seq") >= N_ROWS).count() == N_ROWS / 100


def test_fact_build_shuffles_once_and_preserves_measures_for_skewed_tracks(
    spark, feed, measure, monkeypatch, tmp_path
):
    monkeypatch.setattr("chartmill.operators.facts.ROWS_PER_LANE", 100, raising=False)
    staggered_df = feed.where("row_seq div 250 >= row_seq div 50 % 5 * (row_seq % 7)")
    staggered_df = staggered_df.withColumn(
        "daily_rank", F.expr("int(1 + row_seq % 47)")
    )
    clean_feed = cleaning.CleanFeed(staggered_df, keep=MOVEMENT_COLUMNS)
    expected_df = with_reach(
        with_market_history(clean_feed.entries),
        build_market_reach_intervals(stays(clean_feed.entries)),
    )
    store = Store(spark, tmp_path / "facts")
    metrics = measure(lambda: incremental.store_facts(clean_feed, store)["fact_chart"])
    assert metrics.records_shuffled < 1.3 * clean_feed.n_entries
    assert_same_rows(
        store.current()["fact_chart"].select(expected_df.columns), expected_df
    )


def test_duplicate_key_check_does_not_shuffle_unique_keys(star, measure):
    facts_df = star["fact_chart"]
    null_date_df = facts_df.where(SINGLE_ROW_FILTER).withColumn(
        "date_key", F.lit(None).cast("int")
    )
    invalid_star = {
        **star,
        "fact_chart": union_tables(
            [facts_df, facts_df.where(SINGLE_ROW_FILTER), null_date_df, null_date_df]
        ),
    }
    assert measure(lambda: check_star_rules(invalid_star)).records_shuffled < N_ROWS / 5
    counts = values(
        check_star_rules(invalid_star), "rule_name", "n_checked", "n_violations"
    )
    assert counts["fact_chart_key_repeated"] == (N_ROWS + 1, 2)


def test_load_validates_entry_keys_without_full_shuffle(
    spark, feed, measure, empty_folder, tmp_path
):
    inputs = Inputs(spark, empty_folder)
    store = Store(spark, tmp_path / "loaded")
    inputs.feed = feed
    staged = stage_feed(inputs, Store(spark, tmp_path / "staged"))
    metrics = measure(lambda: load_normalized(staged, store)["key_checks"])
    assert metrics.records_shuffled < N_ROWS / 5
    counts = values(
        store.current()["key_checks"], "rule_name", "n_checked", "n_violations"
    )
    assert counts["entries_key_repeated"] == (N_ROWS, 0)


def test_audit_shuffles_only_potential_duplicate_facts(star, measure):
    facts_df, results = star["fact_chart"], []
    invalid_star = {
        **star,
        "fact_chart": facts_df.union(facts_df.where(SINGLE_ROW_FILTER)),
    }

    def run_audit():
        results.append(star_audit.offending_rows(invalid_star))
        return results[0]

    assert measure(run_audit).records_shuffled < N_ROWS / 5
    violation_counts_df = (
        results[0].where("table_name = 'fact_chart'").groupBy("rule_name").count()
    )
    assert values(violation_counts_df, "rule_name", "count") == {"key": 2}
