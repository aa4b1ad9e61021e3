"""Tests for JSON market briefs and their cached narratives."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartmill import FeedCharts, Inputs, Store
from chartmill.analytics import rankings
from chartmill.plans.serving import narrate_markets
from chartmill.queries.charts import market_brief, market_narratives
from tests.awkward import MARKETS
from tests.comparing import assert_same_rows, run_sql_definition
from tests.tables import make_feed_rows, write_tables

FEED = make_feed_rows(
    {"valence": Decimal("0.1"), "energy": Decimal("0.81")},
    {
        "track_id": "t2",
        "name": 'Be"ta',
        "artists": "Cy, Bo",
        "daily_rank": 2,
        "valence": Decimal("1.1"),
    },
    {"country": None},
    {"snapshot_date": date(2024, 1, 8)},
)


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "inputs", chart_feed=FEED, market_meta=MARKETS)


def test_brief_contains_rounded_means_and_titles_with_artists(spark, folder):
    row = market_brief(spark, folder).where("market = 'IT' AND week = 1").first()
    assert (row.is_upbeat, row.is_energetic, row.third_title) == (False, True, None)
    assert json.loads(row.brief) == {
        "market": "IT",
        "year": 2024,
        "week": 1,
        "avg_valence": 0.6,
        "avg_energy": 0.66,
        "top_titles": ["Alpha by Ada", 'Be"ta by Bo, Cy'],
    }


def test_narrative_includes_brief_metrics(spark, folder):
    narratives = market_narratives(spark, folder).collect()
    narratives = {
        (row.market, row.week, row.compared_with): row.narrative for row in narratives
    }
    assert narratives.keys() == {
        ("IT", 1, None),
        ("IT", 1, "GL"),
        ("IT", 2, None),
        ("GL", 1, None),
    }
    assert narratives["IT", 1, None] == (
        "In week 1 of 2024 the chart of Twinland held 2 titles, led by Alpha by Ada, ahead of "
        'Be"ta by Bo, Cy. Its mood was reflective (valence 0.60) and its sound energetic '
        "(energy 0.66)."
    )
    assert narratives["IT", 1, "GL"] == narratives["IT", 1, None] + (
        " Against the chart of Global, led by Alpha by Ada, it was brighter by 0.50 and quieter "
        "by 0.15; they share 1 of their top three."
    )


@pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
def test_every_brief_has_a_narrative(spark, request, tables):
    folder = request.getfixturevalue(tables)
    single_market_rows = (
        market_narratives(spark, folder).where("compared_with IS NULL").collect()
    )
    narratives = {
        (row.market, row.year, row.week): row.narrative for row in single_market_rows
    }
    briefs = run_sql_definition(folder, "brief_figures").to_pylist()
    assert len(single_market_rows) == len(briefs)
    for brief in briefs:
        narrative = narratives[brief["market"], brief["year"], brief["week"]]
        assert f"held {brief['n_titles']} title" in narrative
        assert f"led by {brief['first_title']} by " in narrative


def test_narratives_are_cached_until_facts_change(spark, folder, tmp_path):
    store = Store(spark, tmp_path / "texts")

    def get_narratives(
        input_dir: str, stub_text: str, against: str = "GL"
    ) -> list[str]:
        charts = FeedCharts(Inputs(spark, input_dir))
        narratives_df = narrate_markets(
            charts, store, against, narrator=lambda *_: F.lit(stub_text)
        )
        return sorted(row.narrative for row in narratives_df.collect())

    assert get_narratives(folder, "first") == ["first"] * 4
    assert get_narratives(folder, "second") == ["first"] * 4
    assert get_narratives(folder, "third", against="IT") == ["first"] * 3 + ["third"]
    changed_dir = write_tables(
        tmp_path / "changed", chart_feed=FEED[:3], market_meta=MARKETS
    )
    assert get_narratives(changed_dir, "fourth") == ["fourth"] * 3


def test_cache_hit_skips_chart_computation_and_writes(
    spark, folder, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "texts")
    first_df = market_narratives(spark, folder, store_path)
    monkeypatch.delattr(rankings, "weekly_chart")
    assert_same_rows(market_narratives(spark, folder, store_path), first_df)
    assert Store(spark, store_path).current().number == 1


def test_missing_audio_features_are_reported_and_excluded_from_mood(spark, tmp_path):
    no_audio_row = {
        "track_id": "t2",
        "name": "Beta",
        "valence": None,
        "energy": None,
        "daily_rank": 2,
    }
    feed = make_feed_rows(
        {"valence": Decimal("0.9")}, no_audio_row, {**no_audio_row, "country": None}
    )
    narratives = market_narratives(
        spark, write_tables(tmp_path, chart_feed=feed)
    ).collect()
    narratives = {(row.market, row.compared_with): row.narrative for row in narratives}
    assert narratives["GL", None].endswith(
        "Beta by Ada. Audio features are missing for this week."
    )
    assert "upbeat (valence 0.90)" in narratives["IT", None]
    assert narratives["IT", None].endswith(
        "Audio features are missing for 1 of the titles."
    )
    assert "its sound cannot be compared" in narratives["IT", "GL"]
