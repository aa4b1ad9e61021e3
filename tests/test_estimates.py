"""Sketch-based estimates stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartmill import Inputs
from chartmill.operators import sketches
from chartmill.queries.overlap import approx_overlap_rollup
from chartmill.queries.quality import approx_feed_profile
from tests.comparing import run_sql_definition, run_sql
from tests.tables import values

FOLDER_FIXTURES = ["sample_folder", "awkward_folder", "empty_folder"]
DISTINCT_COUNT_COLUMNS = {
    "n_tracks": "track_id",
    "n_titles": "name",
    "n_artist_texts": "artists",
}
QUANTILES = {
    "popularity_p50": ("popularity", 0.5),
    "duration_p50": ("duration_ms", 0.5),
    "duration_p90": ("duration_ms", 0.9),
}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize("tables", FOLDER_FIXTURES)
def test_approx_feed_profile_is_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows_by_market = defaultdict(list, ALL=[])
    for row in run_sql(folder, "FROM chart_feed").to_pylist():
        rows_by_market["ALL"].append(row)
        rows_by_market["GL" if row["country"] is None else row["country"]].append(row)

    profile = approx_feed_profile(spark, folder).collect()
    assert sorted(estimate.market for estimate in profile) == sorted(rows_by_market)
    for estimate in profile:
        rows = rows_by_market[estimate.market]
        assert estimate.n_rows == len(rows)
        for metric, column in DISTINCT_COUNT_COLUMNS.items():
            assert estimate[metric] == approx_count(
                len({row[column] for row in rows} - {None})
            )
        for metric, (column, quantile) in QUANTILES.items():
            sorted_values = sorted(
                row[column] for row in rows if row[column] is not None
            )
            if sorted_values:
                assert estimate[metric] in sorted_values
                assert (
                    bisect_left(sorted_values, estimate[metric]) / len(sorted_values)
                    <= quantile + 0.02
                )
                assert (
                    bisect_right(sorted_values, estimate[metric]) / len(sorted_values)
                    >= quantile - 0.02
                )
            else:
                assert estimate[metric] is None


@pytest.mark.parametrize("tables", FOLDER_FIXTURES)
def test_approx_overlap_rollup_is_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimates = {
        tuple(row[:3]): row for row in approx_overlap_rollup(spark, folder).collect()
    }
    exact_rows = run_sql_definition(folder, "exact_overlap_rollup").to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["level"], expected["member"], expected["year"]]
        assert estimate.n_entries == expected["n_entries"]
        assert estimate.total_tracks == approx_count(expected["total_tracks"])
        assert estimate.overlap_pct == pytest.approx(expected["overlap_pct"], abs=4)


def test_sketches_stay_compact_and_accurate_for_small_and_large_markets(
    spark, empty_folder
):
    def make_entries_df(market: str, start: int, end: int):
        columns = [
            "string(id) AS track_id",
            f"'{market}' AS market",
            "date'2024' AS snapshot_date",
        ]
        return spark.range(start, end).selectExpr(columns)

    entries_df = make_entries_df("GL", 0, 300_000).union(
        make_entries_df("US", 200_000, 600_000)
    )
    summaries_df = sketches.build_overlap_summaries(
        entries_df.union(make_entries_df("IT", 299_990, 300_030))
    )
    assert summaries_df.agg(F.max(F.length("tracks"))).first()[0] < 17_000

    rollup_df = sketches.roll_up_overlap(
        summaries_df, Inputs(spark, empty_folder).market_meta
    )
    estimates = values(rollup_df, "member", "total_tracks", "overlap_pct")
    assert estimates["IT"] == (40, 25.0)
    assert estimates["ALL"] == (approx_count(400_000), pytest.approx(25, abs=4))
