"""Test that incremental refreshes match a full build and that lookups avoid full table scans."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store, Warehouse
from chartmill.analytics import artists, titles
from chartmill.concurrency import run_concurrently
from chartmill.functions.ids import hashed_key
from chartmill.operators import keys
from chartmill.plans import incremental, searching, upkeep
from chartmill.plans.incremental import (
    StoredCleanRows,
    refresh_warehouse,
    bootstrap_warehouse,
)
from chartmill.sources.deliveries import typed_records
from chartmill.sources.layouts import BUCKET_SETTING
from tests.awkward import GENRE_RULES
from tests.comparing import assert_same_rows
from tests.measuring import measure_task_metrics
from tests.tables import (
    generate_feed_df,
    make_feed_rows,
    make_input_df,
    values,
    write_tables,
)

HEADER = "track_id,name,artists,country,snapshot_date,daily_rank,album_name"
N_FACTS = 240_000
HISTORY_TABLES = {"clean_rows", "fact_changes", "applied_files"}


def make_feed_files_df(spark, *records: str):
    """Build a feed_files DataFrame with one CSV file per record."""
    file_rows = [
        (i, "chart.csv", f"{HEADER}\n{record}") for i, record in enumerate(records)
    ]
    return make_input_df(spark, "feed_files", file_rows)


@pytest.fixture
def rebuilds(monkeypatch) -> Mock:
    rebuild_spy = Mock(wraps=upkeep.rebuild_dimensions)
    monkeypatch.setattr(incremental, "rebuild_dimensions", rebuild_spy)
    return rebuild_spy


def assert_same_tables(spark, actual, expected) -> None:
    names = sorted(set(expected) - HISTORY_TABLES)
    assert set(names) > {
        *upkeep.STATE_TABLE_LAYOUTS,
        "dim_track",
        "layer_profiles",
        "rule_checks",
    }
    results = (
        run_concurrently(spark, *[dfs[name].toArrow for name in names])
        for dfs in (actual, expected)
    )
    for actual_table, expected_table in zip(*results):
        assert_same_rows(actual_table, expected_table)


def test_refresh_removes_orphans_and_propagates_genres_to_tracks_outside_batch(
    spark, rebuilds, monkeypatch, tmp_path
):
    input_dir = write_tables(
        tmp_path / "inputs",
        chart_feed=make_feed_rows(
            {"track_id": "moved", "artists": "Ada", "album_name": "Only"},
            {"track_id": "quiet", "name": "Quiet", "artists": "Bo"},
        ),
        tag_catalogue=[(1, "moved", None, None, "metal")],
        genre_rules=GENRE_RULES,
    )
    monkeypatch.setattr(
        keys, "hashed_key", lambda key_col: hashed_key(F.lower(key_col))
    )
    inputs = Inputs(spark, input_dir)
    store = Store(spark, tmp_path / "store")
    bootstrap_warehouse(inputs, store)

    records = ["moved,Alpha,Bo,IT,2024-01-01,1,Later"]
    inputs.delivered_files = make_feed_files_df(spark, *records)
    snapshot = refresh_warehouse(inputs, store)
    assert values(snapshot["dim_track"], "track_id", "genre") == {
        "moved": "Metal",
        "quiet": "Metal",
    }
    assert values(snapshot["dim_artist"], "name", "genre_raw") == {"Bo": "Metal"}
    assert values(snapshot["dim_genre"], "genre_name", "n_tracks", "n_artists") == {
        "Metal": (2, 1)
    }
    albums = values(snapshot["dim_album"], "name", "release_date")
    assert albums == {"First": date(1999, 12, 31), "Later": None}
    assert snapshot.row_count("bridge_artist") == rebuilds.call_count == 1

    # The patched hash is case-insensitive, so "QUIET" collides with the stored track "quiet".
    inputs.delivered_files = make_feed_files_df(
        spark, *records, "QUIET,Loud,Bo,IT,2024-01-02,1,Later"
    )
    snapshot = refresh_warehouse(inputs, store)
    assert rebuilds.call_count == 2 and snapshot.notes["moved_keys"] == {"quiet": 1}
    joined_df = snapshot["fact_chart"].join(
        snapshot["dim_track"], ["track_key", "track_id"]
    )
    assert joined_df.select("track_key").distinct().count() == 3


def test_side_inputs_digest_ignores_partitioning_and_detects_changed_row(
    spark, awkward_folder
):
    inputs = Inputs(spark, awkward_folder)
    original_digest = upkeep.side_inputs_digest(inputs)
    inputs.catalogue = inputs.catalogue.repartition(3)
    assert upkeep.side_inputs_digest(inputs) == original_digest
    inputs.market_meta = inputs.market_meta.replace("Silent", "Mute")
    assert upkeep.side_inputs_digest(inputs) != original_digest


@pytest.fixture(scope="module")
def stored(spark, empty_folder, tmp_path_factory) -> tuple[Inputs, Store]:
    """Build a warehouse and search index for 2,000 tracks, each in 4 markets for 30 days."""
    inputs = Inputs(spark, empty_folder)
    store = Store(spark, tmp_path_factory.mktemp("large"))
    inputs.feed = generate_feed_df(
        spark,
        N_FACTS,
        track_id="'t' || row_seq % 2000",
        name="md5(string(row_seq % 2000))",
        artists="'Artist ' || row_seq % 2000",
        country="string(row_seq % 50 * 4 + row_seq div 60000)",
        snapshot_date="date_add(snapshot_date, int(row_seq div 2000 % 30))",
    )
    spark.conf.set(BUCKET_SETTING, "10000")
    try:
        bootstrap_warehouse(inputs, store)
        searching.build_search_index(store)
    finally:
        spark.conf.unset(BUCKET_SETTING)
    return inputs, store


def test_title_page_avoids_full_fact_scan(spark, stored, tmp_path):
    charts = Warehouse(stored[1].current())
    title = charts.tracks("title").where("track_id = 't77'").first().title
    metrics = measure_task_metrics(
        spark, tmp_path, lambda: titles.title_page(charts, title)
    )
    assert metrics.records_read < N_FACTS / 25


def test_search_avoids_full_scan_of_names_and_facts(spark, stored, tmp_path):
    charts = Warehouse(stored[1].current())
    search_term = (
        charts.tracks("title").where("track_id = 't77'").first().title[5:11].upper()
    )
    assert titles.search_titles(charts, search_term).first().artist_names == "Artist 77"
    metrics = measure_task_metrics(
        spark, tmp_path, lambda: titles.search_titles(charts, search_term)
    )
    assert metrics.records_read < N_FACTS / 20 and metrics.records_shuffled < 200
    metrics = measure_task_metrics(
        spark, tmp_path, lambda: artists.search_artists(charts, "nobody")
    )
    assert metrics.records_read < 100
