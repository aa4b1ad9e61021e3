"""Test that streaming tables are independent of batch boundaries, arrival order and restarts."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartmill import Store, files
from chartmill.sources import layouts
from chartmill.streaming import updates
from chartmill.streaming.feed import catch_up, start_stream, read_feed_stream
from tests.comparing import assert_matches_sql
from tests.tables import make_arrow_table, make_feed_rows, values


class StreamHarness:
    """A streaming source folder for feed files and the store used as its sink."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.store = Store(spark, folder / "store")
        self.feed = folder / "feed [1]"
        self.feed.mkdir()

    def drop(self, table):
        pq.write_table(table, self.feed / f"{len(list(self.feed.iterdir()))}.parquet")

    def drop_rows(self, *overrides: dict):
        self.drop(make_arrow_table("chart_feed", make_feed_rows(*overrides)))

    def catch_up(self, update_fn):
        stream_df = read_feed_stream(self.spark, str(self.feed), files_per_batch=1)
        return catch_up(stream_df, self.store, update_fn)


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("table", updates.UPDATES)
def test_results_are_independent_of_batching_and_restarts(
    arrivals, awkward_folder, table
):
    feed = pq.read_table(f"{awkward_folder}/chart_feed.parquet")
    late_rows = feed.slice(900).sort_by([("snapshot_date", "descending")])
    arrivals.drop(feed.slice(0, 0))
    arrivals.catch_up(updates.UPDATES[table])
    for batch in (
        feed.slice(0, 900),
        late_rows.slice(0, 200),
        late_rows.slice(200),
        feed.slice(0, 0),
    ):
        arrivals.drop(batch)
    tables = arrivals.catch_up(updates.UPDATES[table])
    assert tables.notes["last_batch_id"] == 4
    assert_matches_sql(tables[table].drop("month"), awkward_folder, f"stream_{table}")


@pytest.mark.parametrize(
    "table", ["weekly_points", "daily_overlap", "track_reach", "chart_runs"]
)
def test_rebucketing_does_not_change_results(
    arrivals, configure, monkeypatch, awkward_folder, table
):
    configure({layouts.BUCKET_SETTING: "50"})
    monkeypatch.setattr(layouts, "MAX_BUCKETS", 2)
    feed = pq.read_table(f"{awkward_folder}/chart_feed.parquet")
    for batch in (feed.slice(0, 20), feed.slice(25), feed.slice(20, 5)):
        arrivals.drop(batch)
    tables = arrivals.catch_up(updates.UPDATES[table])
    assert max(tables.layout(name).n_buckets for name in tables) == 2
    assert_matches_sql(tables[table].drop("month"), awkward_folder, f"stream_{table}")


@pytest.mark.parametrize("was_published", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    arrivals, monkeypatch, was_published
):
    arrivals.drop_rows({}, {})
    original_create_text = files.create_text

    def fail_publish(*args):
        if was_published:
            original_create_text(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_text", fail_publish)
        arrivals.catch_up(updates.clean_entries)
    assert (
        arrivals.catch_up(updates.clean_entries)["clean_entries"].first().n_versions
        == 2
    )


def test_store_with_missing_checkpoint_rejects_reprocessing(arrivals):
    with arrivals.store.publish() as draft:
        draft.notes["last_batch_id"] = 3
    with pytest.raises(FileNotFoundError, match="counted twice"):
        arrivals.catch_up(updates.clean_entries)


def test_file_with_old_mtime_is_still_processed(arrivals):
    arrivals.drop_rows({})
    arrivals.catch_up(updates.clean_entries)
    arrivals.drop_rows({"row_seq": 2})
    os.utime(arrivals.feed / "1.parquet", (1, 1))
    assert (
        arrivals.catch_up(updates.clean_entries)["clean_entries"].first().n_versions
        == 2
    )


def test_correction_retracts_points_but_stale_row_is_ignored(arrivals):
    def ingest_and_get_points(row: dict) -> list[int]:
        arrivals.drop_rows(row)
        weekly_df = arrivals.catch_up(updates.weekly_points)["weekly_points"]
        return [week.points for week in weekly_df.collect()]

    assert ingest_and_get_points({"row_seq": 5, "daily_rank": 1}) == [50]
    assert ingest_and_get_points({"row_seq": 4, "daily_rank": 9}) == [50]
    assert ingest_and_get_points({"row_seq": 6, "daily_rank": 99}) == []


def test_late_row_merges_runs_across_month_boundary(arrivals):
    days = (date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 2))
    arrivals.drop_rows(*[{"snapshot_date": day, "daily_rank": 7} for day in days])
    assert arrivals.catch_up(updates.chart_runs)["chart_runs"].count() == 2

    arrivals.drop_rows({"snapshot_date": date(2024, 2, 1), "daily_rank": 3})
    runs_df = arrivals.catch_up(updates.chart_runs)["chart_runs"]
    runs_by_start = values(runs_df, "start_date", "end_date", "n_days", "best_rank")
    assert runs_by_start == {days[0]: (days[2], 4, 3)}


@pytest.mark.parametrize("table", ["chart_runs", "track_reach"])
def test_late_row_rewrites_only_affected_month_partition(arrivals, table):
    monthly_rows = [
        {"track_id": f"t{n}", "snapshot_date": date(2024, n, 9)} for n in (1, 2, 3)
    ]
    arrivals.drop_rows(*monthly_rows)
    before = arrivals.catch_up(updates.UPDATES[table])
    arrivals.drop_rows({"track_id": "t1", "snapshot_date": date(2024, 1, 8)})
    after = arrivals.catch_up(updates.UPDATES[table])
    rewritten = set(after.locations(table)) - set(before.locations(table))
    assert [location.rpartition("/")[2] for location in rewritten] == ["month=202401"]
    assert after[table].count() == 3


def test_late_global_row_updates_overlap_only_for_affected_markets(arrivals, configure):
    def ingest_and_count_rewrites(row: dict) -> list[int]:
        before = arrivals.catch_up(updates.daily_overlap)
        arrivals.drop_rows(row)
        after = arrivals.catch_up(updates.daily_overlap)
        names = ("sightings", "daily_overlap")
        assert all(len(after.parts(name)) > 1 for name in names)
        return [
            len(set(after.locations(name)) - set(before.locations(name)))
            for name in names
        ]

    configure({layouts.BUCKET_SETTING: "10"})
    arrivals.drop_rows(
        *[{"track_id": f"t{n}", "country": f"M{n // 2}"} for n in range(40)]
    )
    assert ingest_and_count_rewrites({"track_id": "t7", "country": None}) == [1, 1]
    assert ingest_and_count_rewrites({"track_id": "t7", "country": "GL"}) == [0, 0]
    overlap_df = arrivals.store.current()["daily_overlap"]
    expected = {f"M{n}": (2, 0, 0.0) for n in range(20)} | {"M3": (2, 1, 50.0)}
    assert (
        values(overlap_df, "market", "total_tracks", "shared_tracks", "overlap_pct")
        == expected
    )


def test_stream_retains_only_files_referenced_by_recent_releases(arrivals, tmp_path):
    arrivals.drop_rows({"snapshot_date": date(2023, 6, 1)})
    for row_seq in range(7):
        arrivals.drop_rows({"row_seq": row_seq})
    stream_df = read_feed_stream(arrivals.spark, str(arrivals.feed), files_per_batch=1)
    start_stream(
        stream_df, arrivals.store, updates.clean_entries, kept_releases=2
    ).awaitTermination()
    assert len(list((tmp_path / "store").glob("release=*"))) == 3
    entries_df = arrivals.store.current()["clean_entries"]
    assert values(entries_df, "month", "n_versions") == {202305: 1, 202401: 7}
