"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from chartmill import FeedCharts, Inputs, Store, Warehouse
from chartmill.analytics import cubes, rankings
from chartmill.cli import ANALYSES
from chartmill.operators import cleaning, combining, profiling
from chartmill.plans import publishing, serving
from chartmill.plans.derived import build_normalized_tables
from chartmill.plans.warehouse import PROFILED_COLUMNS, build_star_tables
from chartmill.sources.deliveries import typed_records
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import make_feed_rows, make_input_df, values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REQUIRED_ARGUMENTS = {
    "genre_week_best_titles": ["Pop"],
    "search_titles": ["ka"],
    "search_artists": ["ka"],
    "title_page": ["Alpha"],
    "compare_markets": ["NA"],
    "listed_overlap": [["GL", "NA"]],
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def warehouse(spark, sample_folder, tmp_path_factory):
    inputs = Inputs(spark, sample_folder)
    star_tables = build_star_tables(
        build_normalized_tables(inputs), inputs.market_meta, inputs.genre_rules
    )
    return Warehouse(
        publishing.export_parquet(star_tables, str(tmp_path_factory.mktemp("star")))
    )


def test_cleaning_prunes_columns_and_shuffles_once(spark, sample_folder, plan_of):
    plan = plan_of(
        cleaning.clean_rows(Inputs(spark, sample_folder).feed, ["daily_rank"])
    )
    assert plan.count("Exchange") == 1
    assert "IsNotNull(track_id)" in plan and "valence" not in plan


@pytest.mark.parametrize(
    ("column", "early_step"),
    [("daily_rank", "partial_max_by"), ("album_name", "1, Partial")],
)
def test_cleaning_deduplicates_before_shuffle(spark, plan_of, column, early_step):
    row_seq = F.explode(F.sequence(F.lit(1), F.lit(5000)))
    feed_df = make_input_df(spark, "chart_feed", make_feed_rows({})).withColumn(
        "row_seq", row_seq
    )
    cleaned_df = cleaning.clean_rows(feed_df, [column])
    assert early_step in plan_of(cleaned_df).partition("Exchange")[2]
    assert [row.row_seq for row in cleaned_df.collect()] == [5000]


def test_filtering_delivered_records_does_not_repeat_parsing(
    spark, sample_folder, plan_of
):
    records_df = typed_records(Inputs(spark, sample_folder).delivered_files)
    base_plan = plan_of(records_df)
    filtered_plan = plan_of(cleaning.filter_complete_rows(records_df))
    assert filtered_plan.count("regexp_extract_all") == base_plan.count(
        "regexp_extract_all"
    )


@pytest.mark.parametrize("analysis", ANALYSES)
def test_analyses_avoid_cross_joins_and_row_wise_python_udfs(
    warehouse, plan_of, analysis
):
    plan = plan_of(analysis(warehouse, *REQUIRED_ARGUMENTS.get(analysis.__name__, [])))
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan)


def test_scope_filters_are_pushed_down_to_fact_scan(warehouse, plan_of):
    plan = plan_of(
        rankings.weighted_chart(warehouse.where(year=2024, week=1, market="GL"))
    )
    assert re.search(r"PartitionFilters: \[.*\(year#\d+ = 2024\)", plan)
    assert "EqualTo(week,1)" in plan
    assert "EqualTo(market,GL)" in plan and "daily_movement" not in plan


def test_title_filter_is_pushed_down_to_fact_scan_as_track_ids(warehouse, plan_of):
    title = warehouse.tracks("title").first().title
    plan = plan_of(warehouse.where(title=title).facts)
    assert (
        re.search(r"PushedFilters: .*(In|EqualTo)\(track_id", plan)
        and "Join" not in plan
    )


def test_distinct_counts_avoid_row_expansion(warehouse, plan_of):
    plan = plan_of(
        profiling.profile_columns(warehouse.all_facts, PROFILED_COLUMNS["entry"])
    )
    assert "Expand" not in plan and "SortAggregate" not in plan
    assert "Generate" not in plan.rpartition("Exchange")[2]


def test_bitmap_distinct_counts_are_exact_across_long_range(spark):
    numbers = [None, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 1, 64]
    df = spark.createDataFrame([(n, str(n)) for n in numbers], "n long, text string")
    profile_df = profiling.profile_columns(df, {"n": (0, 64), "text": None})
    counts_df = profiling.value_counts(df, df.columns)
    assert_same_rows(
        profiling.profile_from_value_counts(counts_df, {"n": (0, 64), "text": None}),
        profile_df,
    )
    actual = values(profile_df, "column_name", "n_rows", "n_non_null", "cardinality")
    assert actual == {"n": (12, 11, 9), "text": (12, 12, 10)}


def test_cube_slice_prunes_by_year_and_week(spark, warehouse, plan_of, tmp_path):
    cube = serving.store_weekly_cube(warehouse, Store(spark, tmp_path))
    plan = plan_of(cubes.cube_slice(cube, 2024, 1))
    assert re.search(r"PartitionFilters: \[.*\(year#\d+ = 2024\)", plan)
    assert "EqualTo(week,1)" in plan


def test_facts_are_not_broadcast_in_track_join(warehouse, plan_of):
    assert "SortMergeJoin [track_key" in plan_of(
        publishing.described_facts(warehouse.tables)
    )


def test_top_n_limits_are_applied_before_shuffle(warehouse, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(rankings.yearly_chart(warehouse))
    )
    assert "TakeOrderedAndProject(limit=400" in plan_of(
        rankings.popular_tracks(warehouse)
    )


def test_fallbacks_above_size_limits_produce_same_chart(
    spark, awkward_folder, plan_of, configure, monkeypatch
):
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    chart_df = rankings.weekly_chart(FeedCharts(Inputs(spark, awkward_folder)))
    assert "_part" in plan_of(chart_df)
    assert_matches_sql(chart_df, awkward_folder, "weekly_chart")
