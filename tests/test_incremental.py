"""Incremental loads match a full rebuild and process only the affected data."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store
from chartmill.operators import facts
from chartmill.plans import incremental
from chartmill.plans.derived import build_normalized_tables
from chartmill.plans.publishing import compute_control_totals
from chartmill.plans.warehouse import build_warehouse, build_star_tables
from chartmill.queries.warehouse import refresh_warehouse_incrementally
from chartmill.sources.deliveries import typed_records
from tests.tables import make_feed_rows, make_input_df, values


def start(spark, feed_df, folder) -> Store:
    inputs = Inputs(spark, folder)
    store = Store(spark, folder)
    inputs.feed = feed_df
    incremental.bootstrap_from_feed(inputs, store)
    return store


def make_delivery_df(spark, *overrides: dict):
    records_df = make_input_df(
        spark, "chart_feed", make_feed_rows(*overrides)
    ).withColumnRenamed("row_seq", "record_no")
    return records_df.withColumn("file_id", F.lit(1).cast("long"))


def test_processed_files_are_not_reparsed(spark, awkward_folder, tmp_path, monkeypatch):
    inputs = Inputs(spark, awkward_folder)
    store = start(spark, inputs.feed, tmp_path)
    files_df = inputs.delivered_files
    inputs.delivered_files = files_df.where("file_id != 4")
    incremental.refresh_warehouse(inputs, store)

    inputs.delivered_files, parse_spy = files_df, Mock(wraps=typed_records)
    monkeypatch.setattr(incremental, "typed_records", parse_spy)
    incremental.refresh_warehouse(inputs, store)
    assert [file.file_id for file in parse_spy.call_args.args[0].collect()] == [4]


def test_entries_for_track_without_artists_are_reported_as_skipped(spark, tmp_path):
    feed_rows = make_feed_rows(
        {}, {"track_id": "t2", "artists": " , "}, {"country": "US", "daily_rank": 0}
    )
    report_df = start(
        spark, make_input_df(spark, "chart_feed", feed_rows), tmp_path
    ).current()["fact_report"]
    assert report_df.first().asDict() == {"n_read": 2, "n_loaded": 1, "n_skipped": 1}


@pytest.fixture
def three_years(spark, tmp_path) -> Store:
    rows = [
        {"snapshot_date": date(year, 6, 1), "daily_rank": 9}
        for year in (2023, 2024, 2025)
    ]
    return start(
        spark, make_input_df(spark, "chart_feed", make_feed_rows(*rows)), tmp_path
    )


def test_correction_updates_later_years_without_rewriting_earlier_partitions(
    spark, three_years
):
    before = three_years.current()
    correction_df = make_delivery_df(
        spark, {"snapshot_date": date(2024, 6, 1), "daily_rank": 2}
    )
    after = incremental.refresh_facts(correction_df, three_years)
    changes = values(
        after["fact_changes"], "year", "outcome", "daily_rank", "peak_rank"
    )
    assert changes == {2024: ("updated", 2, 2), 2025: ("updated", 9, 2)}

    def get_unchanged_partitions(table: str) -> set[str]:
        shared_locations = set(before.locations(table)) & set(after.locations(table))
        return {location.rpartition("/")[2] for location in shared_locations}

    assert get_unchanged_partitions("fact_chart") == {"year=2023"}
    assert get_unchanged_partitions("clean_rows") == {"month=202306", "month=202506"}


def test_deleting_last_fact_drops_year_partition(spark, three_years):
    deletion_df = make_delivery_df(
        spark, {"snapshot_date": date(2025, 6, 1), "daily_rank": None}
    )
    after = incremental.refresh_facts(deletion_df, three_years)
    assert values(after["fact_changes"], "date_key", "outcome") == {20250601: "deleted"}
    assert after.partitions("fact_chart") == [2023, 2024]


def test_correcting_first_track_row_relinks_facts_to_album_of_next_row(spark, tmp_path):
    feed_rows = make_feed_rows(
        {}, {"snapshot_date": date(2024, 1, 2), "album_name": "Second"}
    )
    store = start(spark, make_input_df(spark, "chart_feed", feed_rows), tmp_path)
    old_album_key = store.current()["fact_chart"].first().album_key
    after = incremental.refresh_facts(make_delivery_df(spark, {}), store)
    assert [row.outcome for row in after["fact_changes"].collect()] == ["relinked"] * 2
    assert old_album_key not in {row.album_key for row in after["fact_chart"].collect()}


def test_full_rebuild_drops_stale_clean_rows(spark, three_years, empty_folder):
    inputs = Inputs(spark, empty_folder)
    build_warehouse(
        build_normalized_tables(inputs),
        inputs.market_meta,
        inputs.genre_rules,
        three_years,
    )
    assert "clean_rows" not in three_years.current()


def test_failure_between_upsert_and_fact_build_loses_no_data(
    spark, three_years, monkeypatch
):
    delivery_df = make_delivery_df(spark, {"snapshot_date": date(2025, 6, 2)})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(facts, "build_facts", Mock(side_effect=OSError("stopped")))
        incremental.refresh_facts(delivery_df, three_years)
    assert three_years.current()["clean_rows"].count() == 3

    after = incremental.refresh_facts(delivery_df, three_years)
    assert after["clean_rows"].count() == after["fact_chart"].count() == 4
