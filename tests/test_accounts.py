"""Tests for the catalogue audit and for reconciliation between two warehouses."""

import json

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store, Warehouse
from chartmill.plans import audits
from chartmill.plans.warehouse import STAR_TABLES
from chartmill.queries.common import create_star_store
from tests.awkward import GENRE_RULES
from tests.tables import make_feed_rows, values, write_tables

SURROGATE_KEYS = (
    *("country_key", "track_key", "album_key"),
    *("artist_key", "artist_group_key", "genre_key"),
)


def test_catalogue_audit_counts_reconcile(spark, tmp_path):
    lines = [
        "\ufefftrack_id,artist,genre,tags",
        "t1,Ada,,",
        't1,Ada,,"pop,\nmetal"',
        ",Bo,rap,",
        "t2,Cy,too,many,fields",
        "T1,Di,New Age,zzz",
    ]
    (tmp_path / "tag_catalogue.csv").write_text("\n".join(lines), encoding="utf-8")
    inputs = Inputs(spark, tmp_path)
    rules_dir = write_tables(tmp_path / "rules", genre_rules=GENRE_RULES)
    inputs.genre_rules = Inputs(spark, rules_dir).genre_rules
    report = audits.audit_catalogue(inputs, Store(spark, tmp_path / "account"))
    assert sorted(report["dropped_records"].collect()) == [
        (2, "t1", "Ada", "repeated_id", "Pop", 1, None),
        (3, None, "Bo", "no_id", "Hip-Hop", None, None),
    ]
    assert values(report["malformed_records"], "record_no", "record") == {4: lines[4]}
    assert report["catalogue_counts"].first().asDict() == {
        **{
            "n_read": 5,
            "n_kept": 2,
            "n_no_id": 1,
            "n_repeated_id": 1,
            "n_malformed": 1,
        },
        **{"n_track_id": 3, "n_genre": 2, "n_tags": 2},
    }


@pytest.fixture(scope="module")
def small_star(spark, tmp_path_factory) -> Store:
    feed = make_feed_rows(
        {"artists": "Ada, Bo"},
        {"country": "US", "popularity": None},
        {"track_id": "t2", "artists": "Cy", "album_name": "Second"},
    )
    folder = write_tables(tmp_path_factory.mktemp("small"), chart_feed=feed)
    return create_star_store(Inputs(spark, folder), with_genres=False)


def test_reconciliation_compares_values_and_ignores_surrogate_keys(
    spark, small_star, tmp_path
):
    star = small_star.current()
    modified = {
        name: df.withColumns(
            {key: -F.col(key) for key in SURROGATE_KEYS if key in df.columns}
        )
        for name, df in star.items()
    }
    modified["dim_market"] = modified["dim_market"].withColumn("position", F.lit(9))
    modified["dim_artist"] = modified["dim_artist"].replace("Cy", "Sy")
    modified["fact_chart"] = modified["fact_chart"].where(
        "track_id = 't2' OR market = 'US'"
    )
    report = audits.reconcile_warehouses(
        Warehouse(star), Warehouse(modified), Store(spark, tmp_path)
    )

    counts = {row[0]: row[1:] for row in report["reconciliation"].collect()}
    assert counts == {
        **{name: (0, 0, 0, star.row_count(name)) for name in STAR_TABLES},
        "dim_artist": (0, 0, 1, 2),
        "bridge_artist": (1, 1, 0, 2),
        "fact_chart": (0, 1, 1, 1),
    }
    fact_diffs = report["differences"].where("table_name = 'fact_chart'")
    fact_diffs = values(fact_diffs, "outcome", "natural_key", "before", "after")
    key, before, after = map(json.loads, fact_diffs["changed"])
    assert key == {"track_id": "t2", "market": "IT", "snapshot_date": "2024-01-01"}
    assert after == {**before, "members": "Sy"} and fact_diffs["removed"][2] is None


def test_reconciliation_rejects_warehouse_as_output_store(small_star):
    warehouse = Warehouse(small_star.current())
    with pytest.raises(ValueError, match="holds a warehouse"):
        audits.reconcile_warehouses(warehouse, warehouse, small_star)
