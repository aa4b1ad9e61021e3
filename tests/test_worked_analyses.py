"""Test analyses against hand-computed results for eight rows with shared titles, ties and nulls."""

from datetime import date
from decimal import Decimal

import pytest

from chartmill import FeedCharts, Inputs
from chartmill.analytics.best_titles import income_group_best_titles
from chartmill.analytics.sound import profiles_by_region
from chartmill.queries.definitions import get_all_queries
from tests.tables import make_feed_rows, write_tables

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
JULY = date(2024, 7, 1)
HIGH, LOW = Decimal("0.8"), Decimal("0.2")
RAP, POP = "Hip-Hop/Rap", "Pop/R&B"

TRACKS = {
    "a": {"name": "Same", "artists": "Bo, Ada", "valence": HIGH, "energy": LOW},
    "b": {"name": "Same", "artists": "Cy", "valence": LOW, "energy": HIGH},
    "c": {"name": "Quiet", "artists": "Di"},
    "d": {"name": "Zed", "artists": "Eve"},
    "e": {"name": "Never ranked", "artists": "Fay", "duration_ms": 300_000},
}
TRACKS["a"] |= {"duration_ms": 100_000}
TRACKS["b"] |= dict.fromkeys(("is_explicit", "album_name", "album_release_date"))
TRACKS["c"] |= dict.fromkeys(("valence", "energy", "danceability", "duration_ms"))

CHART_COLUMNS = ("track_id", "country", "snapshot_date", "daily_rank", "popularity")
CHART_ROWS = [
    ("a", None, MONDAY, 1, 90),
    ("a", "IT", MONDAY, 5, 80),
    ("a", "IT", TUESDAY, 3, 75),
    ("b", "IT", MONDAY, 20, None),
    ("c", "IT", TUESDAY, 3, 74),
    ("d", "XX", MONDAY, 2, 74),
    ("a", "IT", JULY, 30, 80),
    ("e", "IT", MONDAY, 99, 10),
]
DELIVERY_CSV = (
    "track_id,country,snapshot_date\na,IT,2024-01-01\nz,,2030-01-01\n,FR,2024-01-01\n"
)

# Maps each query name to the subset of columns to compare, followed by all expected rows.
EXPECTED = {
    "weekly_cube": [
        "week market continent track_id total_presence min_peak_rank avg_rank avg_popularity",
        (1, "GL", "Global", "a", 1, 1, 1, 90),
        (1, "IT", "Europe", "a", 2, 3, 4, 77.5),
        (1, "IT", "Europe", "b", 1, 20, 20, None),
        (1, "IT", "Europe", "c", 1, 3, 3, 74),
        (1, "XX", "Unknown", "d", 1, 2, 2, 74),
        (27, "IT", "Europe", "a", 1, 3, 30, 80),
    ],
    "weekly_cube_slice": [
        "country_name track_id total_presence avg_rank avg_valence",
        ("Global", "a", 1, 1, 0.8),
        ("Italy", "a", 2, 4, 0.8),
        ("Italy", "b", 1, 20, 0.2),
        ("Italy", "c", 1, 3, None),
        ("XX", "d", 1, 2, 0.5),
    ],
    "weekly_market_stats": [
        "week country_name n_facts avg_rank avg_valence",
        (1, "Global", 1, 1, 0.8),
        (1, "Italy", 4, 7.75, 0.6),
        (1, "XX", 1, 2, 0.5),
        (27, "Italy", 1, 30, 0.8),
    ],
    "worldwide_chart": [
        "position title points peak_rank n_markets avg_popularity",
        (1, "Same", 196, 1, 2, 81.3),
        (2, "Zed", 49, 2, 1, 74),
        (3, "Quiet", 48, 3, 1, 74),
    ],
    "weekly_genre_chart": [
        "market week macro_genre position title points days_on_chart avg_popularity",
        ("GL", 1, RAP, 1, "Same", 50, 1, 90),
        ("IT", 1, RAP, 1, "Same", 125, 2, 77.5),
        ("IT", 1, POP, 1, "Quiet", 48, 1, 74),
        ("IT", 27, RAP, 1, "Same", 21, 1, 80),
    ],
    "yearly_genre_chart": [
        "market macro_genre position title points peak_rank days_on_chart avg_popularity",
        ("GL", RAP, 1, "Same", 50, 1, 1, 90),
        ("IT", RAP, 1, "Same", 146, 3, 3, 78.3),
        ("IT", POP, 1, "Quiet", 48, 3, 1, 74),
    ],
    "worldwide_genre_chart": [
        "macro_genre position title points n_markets",
        (RAP, 1, "Same", 196, 2),
        (POP, 1, "Quiet", 48, 1),
    ],
    "popular_tracks": [
        "position title energy popularity is_hit",
        (1, "Same", 0.2, 90, True),
        (2, "Same", 0.2, 80, True),
        (3, "Same", 0.2, 75, True),
        (4, "Quiet", None, 74, False),
        (5, "Zed", 0.5, 74, False),
    ],
    "market_best_titles": [
        "market position title artist_names best_rank valence",
        ("GL", 1, "Same", "Ada, Bo", 1, 0.8),
        ("IT", 1, "Quiet", "Di", 3, None),
        ("IT", 2, "Same", "Ada, Bo", 3, 0.8),
        ("IT", 3, "Same", "Cy", 20, 0.2),
        ("XX", 1, "Zed", "Eve", 2, 0.5),
    ],
    "week_best_titles": [
        "market week position title artist_names best_rank",
        ("GL", 1, 1, "Same", "Ada, Bo", 1),
        ("IT", 1, 1, "Quiet", "Di", 3),
        ("IT", 1, 2, "Same", "Ada, Bo, Cy", 3),
        ("IT", 27, 1, "Same", "Ada, Bo", 30),
        ("XX", 1, 1, "Zed", "Eve", 2),
    ],
    "genre_week_best_titles": [
        "market week position title macro_genre artist_names best_rank",
        ("GL", 1, 1, "Same", RAP, "Ada, Bo", 1),
        ("IT", 1, 1, "Same", RAP, "Ada, Bo, Cy", 3),
        ("IT", 27, 1, "Same", RAP, "Ada, Bo", 30),
    ],
    "income_group_best_titles": [
        "income_group week position title artist_names best_rank",
        ("High", 1, 1, "Same", "Ada, Bo, Cy", 1),
        ("High", 1, 2, "Quiet", "Di", 3),
        ("High", 27, 1, "Same", "Ada, Bo", 30),
    ],
    "genre_share_by_continent": [
        "continent macro_genre n_facts share_pct",
        ("Europe", RAP, 4, 80),
        ("Europe", POP, 1, 20),
    ],
    "genre_share_matrix": [
        "continent hip_hop_rap pop_rnb classical",
        ("Europe", 80, 20, None),
    ],
    "audio_profile_by_region": [
        "dimension member position avg_valence avg_energy",
        ("continent", "Global", 1, 0.8, 0.2),
        ("continent", "Europe", 2, 0.65, 0.35),
        ("continent", "Unknown", 3, 0.5, 0.5),
        ("language", "English", 1, 0.8, 0.2),
        ("language", "Italian", 2, 0.65, 0.35),
        ("income_group", "High", 1, 0.68, 0.32),
    ],
    "market_vs_global_audio": [
        "market metric market_value global_value",
        ("IT", "valence", 0.65, 0.8),
        ("IT", "energy", 0.35, 0.2),
        ("IT", "danceability", 0.5, 0.5),
        ("IT", "explicit", 0.2, 0),
        ("XX", "valence", 0.5, 0.8),
        ("XX", "energy", 0.5, 0.2),
        ("XX", "danceability", 0.5, 0.5),
        ("XX", "explicit", 0, 0),
    ],
    "hits_vs_all_tracks": [
        "population n_members avg_valence explicit_share",
        ("all_tracks", 5, 0.5, 0.2),
        ("top_10", 5, 0.725, 0),
    ],
    "duration_by_tier": [
        "tier n_members avg_seconds",
        ("all_tracks", 5, 200),
        ("rank_11_30", 2, 150),
        ("rank_1_10", 5, 125),
    ],
    "track_detail": [
        "track_id album_name release_year is_explicit mood_band "
        "best_rank max_days_on_chart n_markets",
        ("a", "First", 1999, False, "High", 1, 3, 2),
        ("b", "[Unknown Album]", None, True, "Low", 20, 1, 1),
        ("c", "First", 1999, False, None, 3, 1, 1),
        ("d", "First", 1999, False, "Medium", 2, 1, 1),
    ],
    "artist_weighted_points": [
        "artist_name n_facts n_tracks full_points weighted_points",
        ("Ada", 4, 1, 165, 82.5),
        ("Bo", 4, 1, 165, 82.5),
        ("Cy", 1, 1, 31, 31),
        ("Di", 1, 1, 48, 48),
        ("Eve", 1, 1, 49, 49),
    ],
    "divergence_drilldown": [
        "continent continent_overlap_pct market overlap_pct position macro_genre artist_names",
        ("Europe", 33, "IT", 33.3, 1, POP, "Di"),
        ("Europe", 33, "IT", 33.3, 2, RAP, "Cy"),
        ("Unknown", 0, "XX", 0, 1, "Other", "Eve"),
    ],
    "overlap_extremes": [
        "side position country_name overlap_pct",
        ("local", 1, "XX", 0),
        ("local", 2, "Italy", 33.3),
        ("global", 1, "Italy", 33.3),
        ("global", 2, "XX", 0),
    ],
    "orphan_keys": [
        "relation n_rows n_orphans n_missing_keys",
        ("delivery_track", 3, 2, 1),
        ("delivery_market", 3, 1, 1),
        ("delivery_date", 3, 1, 1),
        ("entry_metadata", 8, 1, 1),
        ("log_artist", 0, 0, 0),
    ],
    "stream_daily_overlap": [
        "market snapshot_date total_tracks shared_tracks overlap_pct",
        ("IT", MONDAY, 2, 1, 50),
        ("IT", TUESDAY, 2, 0, 0),
        ("IT", JULY, 1, 0, 0),
        ("XX", MONDAY, 1, 0, 0),
    ],
    "stream_track_reach": [
        "track_id n_markets n_market_days peak_rank last_date first_market global_debut",
        ("a", 2, 4, 1, JULY, "GL", MONDAY),
        ("b", 1, 1, 20, MONDAY, "IT", None),
        ("c", 1, 1, 3, TUESDAY, "IT", None),
        ("d", 1, 1, 2, MONDAY, "XX", None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows = [{**dict(zip(CHART_COLUMNS, row)), **TRACKS[row[0]]} for row in CHART_ROWS]
    return write_tables(
        tmp_path_factory.mktemp("analyses"),
        chart_feed=make_feed_rows(*rows),
        feed_files=[(1, "one.csv", DELIVERY_CSV)],
        tag_catalogue=[
            (1, "a", None, "rap"),
            (2, "b", None, " RAP"),
            (3, "c", None, "pop"),
        ],
        market_meta=[
            ("GL", "Global", "Global", None, "English", "High"),
            ("IT", "Italy", "Europe", None, "Italian", "High"),
        ],
        genre_rules=[
            (1, "direct", "rap", "Hip-Hop"),
            (2, "direct", "pop", "Pop"),
            (3, "macro", "hip-hop", RAP),
            (4, "macro", "pop", POP),
        ],
    )


def normalize_rows(rows) -> list[tuple]:
    fractional_types = (float, Decimal)
    return [
        tuple(round(float(v), 9) if isinstance(v, fractional_types) else v for v in row)
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    columns, *expected = EXPECTED[name]
    rows = normalize_rows(
        get_all_queries()[name](spark, folder).select(columns.split()).collect()
    )
    assert len(rows) == len(expected) and set(rows) == set(expected)


def test_points_cube_sums_points_and_counts_distinct_tracks(spark, folder):
    cells = {
        row[:4]: row[4:]
        for row in get_all_queries()["points_cube"](spark, folder).collect()
    }
    assert cells["ALL", "ALL", "ALL", "ALL"] == (6, 243, 4)
    assert cells["ALL", "Winter", "ALL", "ALL"] == (5, 222, 4)
    assert cells["ALL", "Summer", "ALL", "ALL"] == (1, 21, 1)
    assert cells["Europe", "ALL", "High", "1990s"] == (3, 115, 1)
    assert cells["Europe", "Winter", "Low", "Unknown"] == (1, 31, 1)
    assert cells["ALL", "ALL", "Unknown", "ALL"] == (1, 48, 1)
    assert cells["Unknown", "ALL", "ALL", "ALL"] == (1, 49, 1)


def test_global_chart_can_be_excluded_from_language_and_income_groups(spark, folder):
    charts = FeedCharts(Inputs(spark, folder))
    profiles_df = profiles_by_region(charts, include_global=False).select(
        "member", "avg_valence"
    )
    expected_valences = {"Europe": 0.65, "Unknown": 0.5, "Italian": 0.65, "High": 0.65}
    assert dict(normalize_rows(profiles_df.collect())) == expected_valences
    best_titles_df = income_group_best_titles(charts, include_global=False).where(
        "week = 1"
    )
    ranked_rows = best_titles_df.select("position", "title", "best_rank").collect()
    assert sorted(ranked_rows) == [(1, "Quiet", 3), (2, "Same", 3)]
