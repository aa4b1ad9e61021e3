"""Tests for the daily chart and warehouse audits, using hand-computed expected results."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store
from chartmill.operators import combining
from chartmill.plans import audits, publishing
from chartmill.plans.derived import build_normalized_tables
from chartmill.plans.warehouse import build_star_tables
from tests.tables import make_feed_rows, make_input_df, values, write_tables


def make_row_for_day(day: int, **overrides) -> dict:
    return {"snapshot_date": date(2024, 1, day), **overrides}


def make_full_chart(day: int) -> list[dict]:
    return [
        make_row_for_day(day, track_id=f"t{rank}", daily_rank=rank)
        for rank in range(1, 51)
    ]


def run_chart_audit(spark, store: Store, rows: list[dict]) -> dict:
    reports = audits.audit_daily_charts(
        make_input_df(spark, "chart_feed", make_feed_rows(*rows)), store
    )
    return {
        (row[0], row[1].day): tuple(row[2:]) for row in reports["chart_audit"].collect()
    }


def test_classifies_charts_as_complete_faulty_or_missing(spark, tmp_path):
    rows = [
        *make_full_chart(1),
        make_row_for_day(2, track_id="t1", daily_rank=3, daily_movement=-2),
        make_row_for_day(2, track_id="t2", daily_rank=3, daily_movement=1),
        make_row_for_day(2, track_id="t3", daily_rank=3),
        make_row_for_day(2, track_id="new", daily_rank=4, daily_movement=9),
        make_row_for_day(3, country=None),
        make_row_for_day(7, track_id="t1", daily_rank=2, popularity=101),
        make_row_for_day(8, track_id="t1", daily_rank=1, weekly_movement=0),
        make_row_for_day(8, track_id="t2", daily_rank=5, weekly_movement=3),
        make_row_for_day(9, country=None, name=None),
    ]
    assert run_chart_audit(spark, Store(spark, tmp_path), rows) == {
        ("IT", 1): ("complete", 50, 0, 0, 0, 0),
        ("IT", 2): ("faulty", 4, 48, 1, 2, 0),
        ("IT", 3): ("missing", 0, 50, 0, 0, 0),
        ("IT", 7): ("missing", 0, 50, 0, 0, 0),
        ("IT", 8): ("faulty", 2, 48, 0, 0, 1),
        ("GL", 3): ("faulty", 1, 49, 0, 0, 0),
    }


def test_backfilled_chart_is_removed_from_requests(spark, tmp_path):
    store = Store(spark, tmp_path)
    incomplete_rows = [make_row_for_day(1), make_row_for_day(2)]
    for rows, requested_days in [
        (incomplete_rows, {1, 2}),
        (incomplete_rows + make_full_chart(1), {2}),
    ]:
        run_chart_audit(spark, store, rows)
        requests = values(
            store.current()["charts_to_request"], "snapshot_date", "status"
        )
        assert {day.day for day in requests} == requested_days


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("audited")
    feed = make_feed_rows(
        {},
        {"track_id": "t2", "artists": "Bo", "daily_rank": 2},
        make_row_for_day(2, daily_rank=3),
    )
    catalogue = [(1, "t1", "Ada", "pop", None)]
    rules = [(1, "direct", "pop", "Pop")]
    input_dir = write_tables(
        folder, chart_feed=feed, tag_catalogue=catalogue, genre_rules=rules
    )
    inputs = Inputs(spark, input_dir)
    star_tables = build_star_tables(
        build_normalized_tables(inputs), inputs.market_meta, inputs.genre_rules
    )
    return publishing.export_parquet(star_tables, str(folder / "export"))


@pytest.mark.parametrize("broadcast_limit", [combining.BROADCAST_LIMIT_BYTES, 0])
def test_counts_each_violating_row_once_per_rule(
    spark, star, tmp_path, monkeypatch, broadcast_limit
):
    def override_columns(table: str, **column_exprs: str):
        return star[table].withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )

    facts_df = override_columns(
        "fact_chart",
        album_key="if(daily_rank = 2, 7, album_key)",
        track_key="if(daily_rank = 2, null, track_key)",
        performance_score="if(daily_rank = 3, 1, performance_score)",
    )
    invalid_tables = {
        "fact_chart": facts_df.union(facts_df.where("daily_rank = 1")),
        "dim_date": override_columns(
            "dim_date", month="if(day(snapshot_date) = 1, null, month)"
        ),
        "dim_market": override_columns(
            "dim_market", language="repeat('é', 50)", market="'IT-07'"
        ),
        "dim_genre": star["dim_genre"].union(
            override_columns("dim_genre", genre_key="7L")
        ),
        "dim_track": override_columns(
            "dim_track", mood_band="if(track_id = 't1', 'Grim', null)"
        ),
        "dim_artist": override_columns(
            "dim_artist", genre_key="genre_key + 1", name="repeat('x', 256)"
        ),
        "dim_album": override_columns("dim_album", album_id="string(null)"),
        "bridge_artist": override_columns(
            "bridge_artist", weight_factor="0", artist_key="7L"
        ),
    }
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    reports = audits.audit_warehouse(invalid_tables, Store(spark, tmp_path))
    counts = {
        tuple(row[:2]): tuple(row[2:]) for row in reports["warehouse_audit"].collect()
    }
    assert len(counts) == 21
    assert {
        rule: rule_counts for rule, rule_counts in counts.items() if rule_counts[1]
    } == {
        ("fact_chart", "key"): (4, 3),
        ("fact_chart", "link"): (4, 1),
        ("fact_chart", "domain"): (4, 1),
        ("dim_date", "domain"): (2, 1),
        ("dim_genre", "key"): (2, 2),
        ("dim_track", "domain"): (2, 1),
        ("dim_artist", "link"): (2, 1),
        ("dim_artist", "length"): (2, 2),
        ("dim_album", "key"): (1, 1),
        ("bridge_artist", "link"): (2, 2),
        ("bridge_artist", "domain"): (2, 2),
    }
    (track,) = reports["offending_rows"].where("table_name = 'dim_track'").collect()
    assert json.loads(track.row).keys() == set(star["dim_track"].columns)
    assert json.loads(track.row)["mood_band"] == "Grim"


def test_audit_rejects_warehouse_as_output_store(spark, star, tmp_path):
    store = Store(spark, tmp_path)
    with store.publish() as transaction:
        transaction.replace("fact_chart", star["fact_chart"])
    with pytest.raises(ValueError, match="holds a warehouse"):
        audits.audit_warehouse(star, store)
    assert store.current().number == 1
