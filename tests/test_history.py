"""Test track version history (SCD Type 2) against hand-computed results."""

from datetime import date

from chartmill import Store
from chartmill.operators.history import with_version
from chartmill.plans.warehouse import store_track_history
from tests.tables import make_feed_rows, make_input_df, values


def january_date(day: int) -> date:
    return date(2024, 1, day)


FEED = make_feed_rows(
    {"snapshot_date": january_date(2)},
    {"snapshot_date": january_date(9), "name": "Corrected below"},
    {"snapshot_date": january_date(9)},
    {"snapshot_date": january_date(20)},
    {"snapshot_date": january_date(10)},
    {
        "snapshot_date": january_date(10),
        "country": None,
        "name": "Remix",
        "daily_rank": 99,
    },
    {"snapshot_date": january_date(21), "album_name": None},
    {"snapshot_date": january_date(22), "artists": None},
)


def test_changes_and_reverts_create_versions_but_date_gaps_do_not(spark, tmp_path):
    history_df = store_track_history(
        make_input_df(spark, "chart_feed", FEED), Store(spark, tmp_path)
    )
    columns = ("valid_from", "valid_to", "name", "album_name", "n_rows")
    assert values(history_df, "version_no", *columns) == {
        1: (january_date(2), january_date(10), "Alpha", "First", 2),
        2: (january_date(10), january_date(20), "Remix", "First", 2),
        3: (january_date(20), january_date(21), "Alpha", "First", 1),
        4: (january_date(21), None, "Alpha", None, 1),
    }
    as_of_rows = make_feed_rows(
        *({"snapshot_date": january_date(day)} for day in (1, 2, 9, 10, 10, 31))
    )
    versioned_df = with_version(
        make_input_df(spark, "chart_feed", as_of_rows), history_df
    )
    assert values(versioned_df, "row_seq", "version_no") == {
        1: None,
        2: 1,
        3: 1,
        4: 2,
        5: 2,
        6: 4,
    }


def test_swapping_value_and_null_between_columns_creates_new_version(spark, tmp_path):
    feed_rows = make_feed_rows(
        {"album_release_date": date(1970, 1, 6), "duration_ms": None},
        {
            "album_release_date": None,
            "duration_ms": 5,
            "snapshot_date": january_date(2),
        },
    )
    store = Store(spark, tmp_path)
    store_track_history(make_input_df(spark, "chart_feed", FEED), store)
    store_track_history(make_input_df(spark, "chart_feed", feed_rows), store)
    assert values(store.current()["track_history"], "version_no", "duration_ms") == {
        1: None,
        2: 5,
    }
