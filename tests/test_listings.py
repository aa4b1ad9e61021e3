"""Merges use file listings to read only new or changed files. All deliveries are synthetic."""

import os
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from chartmill import Inputs, Store
from chartmill.plans import incremental
from chartmill.sources import listings
from chartmill.sources.listings import (
    build_modification_time_filter,
    list_files,
    compute_listing_digest,
)
from tests.measuring import measure_task_metrics
from tests.tables import make_arrow_table, make_feed_rows, values, write_tables

HEADER = "track_id,name,artists,country,snapshot_date,daily_rank\n"


def deliver(folder: Path, file_no: int, second: int, rank: int = 1) -> None:
    """Write a one-row chart file, as CSV or Parquet, with its modification time set to `second`."""
    folder.mkdir(exist_ok=True)
    content = f"{HEADER}t{file_no},Song,Ada,IT,2024-01-02,{rank}\n"
    path = folder / f"{file_no}{folder.suffix or '.csv'}"
    if folder.suffix:
        pq.write_table(
            make_arrow_table("feed_files", [(file_no, f"{file_no}.csv", content)]), path
        )
    else:
        path.write_text(content)
    os.utime(path, (second, second))


@pytest.mark.parametrize("form", ["feed_files", "feed_files.parquet"])
@pytest.mark.parametrize(
    ("most_named", "opened"), [(9, [2, 5, 6, 7]), (2, [2, 3, 5, 6, 7])]
)
def test_new_files_are_read_regardless_of_modification_time(
    spark, tmp_path, monkeypatch, form, most_named, opened
):
    monkeypatch.setattr(listings, "MAX_PUSHED_KEYS", most_named)
    for file_no, mtime in {1: 10, 2: 20, 3: 30}.items():
        deliver(tmp_path / form, file_no, mtime)
    known_files_df = list_files(spark, str(tmp_path / form))
    for file_no, mtime in {5: 5, 6: 20, 7: 40}.items():
        deliver(tmp_path / form, file_no, mtime)

    inputs = Inputs(spark, tmp_path)
    new_files_df = inputs.list_files("delivered_files").join(
        known_files_df, "stamp", "left_anti"
    )
    read_file_ids = values(
        inputs.read_deliveries(build_modification_time_filter(new_files_df)),
        "file_name",
        "file_id",
    )
    all_file_ids = values(inputs.delivered_files, "file_name", "file_id")
    assert read_file_ids == {
        f"{file_no}.csv": all_file_ids[f"{file_no}.csv"] for file_no in opened
    }
    assert inputs.list_files("delivered_files") is None


def test_listing_digest_changes_when_any_listed_file_changes(spark, tmp_path):
    def compute_digest() -> str:
        return compute_listing_digest(
            Inputs(spark, tmp_path).list_files("catalogue", "lookup_log")
        )

    assert Inputs(spark, tmp_path).list_files("catalogue") is None
    (tmp_path / "tag_catalogue.csv").write_text("id\n")
    digests = [compute_digest()]
    for name in ("tag_catalogue.csv.json", "lookup_log.csv", "tag_catalogue.csv"):
        (tmp_path / name).write_text("{   }")
        digests.append(compute_digest())
    (tmp_path / "chart_feed.csv").write_text("unrelated")
    assert len(set(digests)) == 4 and compute_digest() == digests[-1]


def test_merge_reads_only_changed_inputs(spark, tmp_path, monkeypatch):
    def run_merge():
        return incremental.refresh_warehouse(Inputs(spark, folder), store)

    folder = tmp_path / "inputs"
    store = Store(spark, tmp_path / "store")
    catalogue = [(n, f"other{n}") for n in range(500)]
    write_tables(folder, chart_feed=make_feed_rows({}), tag_catalogue=catalogue)
    (folder / "feed_files.parquet").unlink()
    deliver(folder / "feed_files", 2, second=10)
    incremental.bootstrap_from_feed(Inputs(spark, folder), store)
    before = run_merge()

    # The file's size and modification time are unchanged, so the edit is only applied if it is read.
    deliver(folder / "feed_files", 2, second=10, rank=4)
    noop_metrics = measure_task_metrics(
        spark, tmp_path, lambda: spark.range(run_merge().number - before.number)
    )
    assert (
        noop_metrics.records_read < len(catalogue) / 10
        and store.current().number == before.number
    )

    digest_spy = Mock(wraps=incremental.side_inputs_digest)
    monkeypatch.setattr(incremental, "side_inputs_digest", digest_spy)
    deliver(folder / "feed_files", 2, second=11, rank=4)
    market_meta = make_arrow_table("market_meta", [("IT", "Italy", "Europe")])
    pq.write_table(market_meta, folder / "market_meta.parquet")
    after = run_merge()
    assert values(after["fact_chart"], "track_id", "daily_rank") == {"t1": 1, "t2": 4}
    assert values(after["dim_market"], "market", "country_name") == {"IT": "Italy"}
    assert run_merge().number == after.number and digest_spy.call_count == 1
