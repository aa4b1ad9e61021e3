"""Test market and per-genre comparisons with a reference market, using hand-computed results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartmill import FeedCharts, Inputs, Store
from chartmill.analytics.head_to_head import compare_markets
from chartmill.plans.serving import narrate_genre_scenes
from tests.tables import make_feed_rows, values, write_tables

HIT_TRACK = {"track_id": "t1", "valence": Decimal("0.9"), "energy": Decimal("0.3")}
NO_AUDIO_TRACK = {
    "track_id": "t2",
    "name": '100% "B"',
    "daily_rank": 2,
    "valence": None,
    "energy": None,
}
SAME_TITLE_TRACK = {"track_id": "t3", "daily_rank": 3}
FEED = make_feed_rows(
    HIT_TRACK,
    NO_AUDIO_TRACK,
    SAME_TITLE_TRACK,
    {**HIT_TRACK, "country": None},
    {**NO_AUDIO_TRACK, "country": "US"},
    {**HIT_TRACK, "country": "FR"},
)
RULES = [
    (1, "direct", "pop", "Pop"),
    (2, "direct", "k", "K-Pop"),
    (3, "macro", "k-pop", "Asian Pop"),
    (4, "macro", "pop", "Pop"),
]


def make_feed_charts(
    spark, folder, feed_rows=FEED, genres=("pop", "pop", "k")
) -> FeedCharts:
    catalogue = [(n, f"t{n}", "Ada", genre, None) for n, genre in enumerate(genres, 1)]
    input_folder = write_tables(
        folder, chart_feed=feed_rows, tag_catalogue=catalogue, genre_rules=RULES
    )
    return FeedCharts(Inputs(spark, input_folder))


@pytest.fixture(scope="module")
def charts(spark, tmp_path_factory) -> FeedCharts:
    return make_feed_charts(spark, tmp_path_factory.mktemp("rivals"))


def collect_market_values(comparison_df) -> dict:
    return values(comparison_df, "market", *comparison_df.columns[2:])


def test_market_comparison_is_symmetric(charts):
    italy_stats = (3, 1, 33.3, '100% "B"|Alpha')
    usa_stats = (1, 0, 0.0, '100% "B"')
    assert collect_market_values(compare_markets(charts, "US")) == {
        "IT": (*italy_stats, *usa_stats, 1, 1),
        "FR": (1, 1, 100.0, "", *usa_stats, 0, 0),
    }
    assert collect_market_values(compare_markets(charts.where(market="US"), "IT")) == {
        "US": (*usa_stats, *italy_stats, 1, 1)
    }


def test_reference_market_without_facts_has_empty_metrics(charts):
    comparison_df = compare_markets(charts, "QQ", markets=["FR", "GL", "XX"])
    assert collect_market_values(comparison_df) == {
        "FR": (1, 1, 100.0, "", 0, 0, None, "", 0, 0)
    }


def test_genre_narratives_report_metrics_and_missing_data(spark, charts, tmp_path):
    rows = narrate_genre_scenes(charts, Store(spark, tmp_path)).collect()
    assert {(row.market, row.macro_genre): tuple(row[5:-1]) for row in rows} == {
        ("IT", "Pop"): (2, 0.45, 0.15, "Alpha", '100% "B"', None, 1, 0.9, 0.3, 1),
        ("IT", "Asian Pop"): (1, 0.5, 0.5, "Alpha", None, None, 0, 0.0, 0.0, 0),
        ("US", "Pop"): (1, 0.0, 0.0, '100% "B"', None, None, 1, 0.9, 0.3, 0),
        ("FR", "Pop"): (1, 0.9, 0.3, "Alpha", None, None, 1, 0.9, 0.3, 1),
    }
    narratives = {(row.market, row.macro_genre): row.narrative for row in rows}
    audio_summary = (
        "Its mood was upbeat (valence 0.90) and its sound calm (energy 0.30)."
    )
    assert narratives["IT", "Pop"] == (
        'Pop in week 1 of 2024, IT against GL. The chart of IT held 2 titles, led by "Alpha", then '
        f'"100% "B"". {audio_summary} That leaves out 1 without audio features. The chart of GL held '
        f'1 title, led by "Alpha". {audio_summary} Titles in common: 1.'
    )
    assert (
        "Audio features are missing for most of its titles." in narratives["US", "Pop"]
    )
    assert narratives["IT", "Asian Pop"].endswith(
        "The chart of GL is missing for this genre and week."
    )


def test_single_genre_comparison_allows_reference_market_outside_filter(
    spark, charts, tmp_path
):
    narratives_df = narrate_genre_scenes(
        charts.where(market="IT"), Store(spark, tmp_path), "US", "Pop"
    )
    columns = ("market", "compared_with", "other_n_titles", "common_titles")
    assert values(narratives_df, "macro_genre", *columns) == {"Pop": ("IT", "US", 1, 1)}


def test_narratives_are_cached_until_metrics_or_facts_change(spark, charts, tmp_path):
    store = Store(spark, tmp_path / "texts")

    def collect_narratives(source: FeedCharts, stub_text: str) -> list[str]:
        narratives_df = narrate_genre_scenes(
            source, store, narrator=lambda _: F.lit(stub_text)
        )
        return sorted(row.narrative for row in narratives_df.collect())

    assert (
        collect_narratives(charts, "first")
        == collect_narratives(charts, "second")
        == ["first"] * 4
    )
    assert store.current().number == 1
    relabelled_charts = make_feed_charts(
        spark, tmp_path / "relabelled", genres=["pop"] * 3
    )
    assert collect_narratives(relabelled_charts, "third") == ["first", "first", "third"]
    assert (
        collect_narratives(
            make_feed_charts(spark, tmp_path / "shorter", FEED[:-1]), "fourth"
        )
        == ["fourth"] * 3
    )
