"""Test queries against hand-computed results for a ten-row feed."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from chartmill.queries import browsing, charts, overlap, quality, warehouse
from tests.tables import make_feed_rows, values, write_tables

COLUMNS = (
    "track_id",
    "name",
    "artists",
    "country",
    "snapshot_date",
    "daily_rank",
    "popularity",
)
FEED = [
    ("t1", "Alpha", "Ada, Bo", None, date(2024, 1, 1), 1, 90),
    ("t1", "Alpha", "Ada, Bo", "IT", date(2024, 1, 1), 9, 90),
    ("t1", "Alpha", "Ada, Bo", "IT", date(2024, 1, 1), 5, 90),
    ("t1", "Alpha", "Ada, Bo", "IT", date(2024, 1, 3), 2, 92),
    ("t1", "Alpha", "Ada, Bo", "US", date(2024, 1, 2), 7, 91),
    ("t1", "Alpha", "Ada, Bo", "IT", date(2024, 12, 30), 40, 70),
    ("t2", "Beta", "Bo, Ada", "IT", date(2024, 1, 1), 1, 60),
    ("t3", "Beta", "Cy", "IT", date(2024, 1, 2), 10, 40),
    ("t4", "Gamma", "Ada, Bo, Cy", "US", date(2025, 1, 2), 3, 50),
    ("t5", None, "Di", "US", date(2024, 1, 1), 4, 10),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = make_feed_rows(*[dict(zip(COLUMNS, row)) for row in FEED])
    return write_tables(tmp_path_factory.mktemp("example"), chart_feed=rows)


def test_cleaning_drops_incomplete_and_superseded_rows(spark, folder):
    summary = quality.cleaning_summary(spark, folder).first()
    assert (summary.n_raw, summary.n_incomplete, summary.n_superseded) == (10, 1, 1)
    assert (summary.n_kept, summary.n_tracks, summary.n_artists) == (8, 4, 3)


def test_running_measures_accumulate_in_date_order_without_resetting(spark, folder):
    facts_df = warehouse.build_fact_table(spark, folder).where("track_id = 't1'")
    measures = [
        "days_on_chart",
        "peak_rank",
        "n_countries_charted",
        "performance_score",
    ]
    assert sorted(facts_df.select("date_key", "market", *measures).collect()) == [
        (20240101, "GL", 1, 1, 2, 50),
        (20240101, "IT", 1, 5, 2, 46),
        (20240102, "US", 1, 7, 3, 44),
        (20240103, "IT", 2, 2, 3, 49),
        (20241230, "IT", 3, 2, 3, 11),
    ]


def test_tracks_with_same_artists_share_group_key(spark, folder):
    bridge_df = warehouse.build_artist_bridge(spark, folder)
    groups_df = bridge_df.drop("artist_name").distinct()
    assert bridge_df.count() == 6
    assert sorted(
        values(groups_df, "artist_group_key", *groups_df.columns[1:]).values()
    ) == [
        ("Ada, Bo", Decimal("0.5"), 2),
        ("Ada, Bo, Cy", Decimal("0.3333"), 1),
        ("Cy", Decimal("1"), 1),
    ]


def test_overlap_matches_tracks_by_id(spark, folder):
    overlap_df = overlap.market_overlap(spark, folder)
    assert values(overlap_df, "market", "overlap_pct", "position") == {
        "IT": (33.3, 1),
        "US": (50.0, 2),
    }


def test_pooled_trend_diverges(spark, folder):
    trends_df = overlap.overlap_trend_verdict(spark, folder)
    pooled = values(
        trends_df, "market", "first_pct", "last_pct", "delta_points", "verdict"
    )["ALL"]
    assert pooled == (33.3, 0.0, -33.3, "divergence")


def test_week_one_includes_late_december_and_groups_tracks_by_title(spark, folder):
    week_df = charts.weekly_chart(spark, folder).where(
        "market = 'IT' AND year = 2024 AND week = 1"
    )
    assert values(week_df, "title", "points", "days_on_chart") == {
        "Alpha": (106, 3),
        "Beta": (91, 2),
    }


def test_local_exclusives_group_tracks_by_title(spark, folder):
    exclusives_df = overlap.local_exclusives(spark, folder)
    longest_charting = values(exclusives_df, "market", "title", "presence")
    assert longest_charting == {"IT": ("Beta", 2), "US": ("Gamma", 1)}


def test_signatures_hash_the_control_totals(spark, folder):
    signature = warehouse.warehouse_signature(spark, folder).first()
    assert signature.load_signature == hashlib.md5(b"8|69|339").hexdigest()
    assert signature.status_signature == hashlib.md5(b"8|69|583").hexdigest()


@pytest.mark.parametrize(
    ("text", "titles"),
    [
        ("AM", ["Gamma"]),
        ("eT", ["Beta"]),
        ("a", []),
        (" a\t", []),
        ("a%", []),
        ("_a", []),
    ],
)
def test_search_is_literal_and_requires_two_characters(spark, folder, text, titles):
    assert [
        row.title for row in browsing.search_titles(spark, folder, text).collect()
    ] == titles


@pytest.mark.parametrize(("local_weight", "leader"), [(100, "Beta"), (0, "Alpha")])
def test_weights_determine_top_ranked_title(spark, folder, local_weight, leader):
    chart_df = charts.weighted_chart(spark, folder, local_weight, 100 - local_weight)
    assert chart_df.where("market = 'IT' AND position = 1").first().title == leader


@pytest.mark.parametrize("weights", [(60, 60), (150, -50), (49.5, 50.5)])
def test_weights_must_be_non_negative_integers_summing_to_100(spark, folder, weights):
    with pytest.raises(ValueError, match="adding up to 100"):
        charts.weighted_chart(spark, folder, *weights)
