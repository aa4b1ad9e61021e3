"""Test scaling with hot keys and large groups, with auto-broadcast and AQE skew handling off."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from chartmill import FeedCharts, Inputs, Warehouse
from chartmill.analytics import artists, titles
from chartmill.operators import genres
from chartmill.operators.cleaning import CleanFeed
from chartmill.operators.joining import join_by_frequency
from chartmill.operators.similarity import nearest_sets
from chartmill.plans import publishing
from chartmill.plans.derived import build_normalized_tables
from chartmill.plans.warehouse import build_star_tables
from chartmill.scratch import materialize
from tests.measuring import measure_task_metrics
from tests.tables import generate_feed_df, make_feed_rows, make_input_df

N_HOT_KEY_ROWS = 2000


@pytest.fixture
def measure(spark, configure, tmp_path):
    def collect_metrics(make_result):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.enabled": "false",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "40",
            }
        )
        return measure_task_metrics(spark, tmp_path, make_result)

    return collect_metrics


@pytest.fixture(scope="module")
def one_hit(spark, empty_folder, tmp_path_factory) -> Warehouse:
    """Build a skewed warehouse in which one track accounts for a third of the fact rows."""
    inputs = Inputs(spark, empty_folder)
    inputs.feed = generate_feed_df(
        spark,
        3 * N_HOT_KEY_ROWS,
        track_id=f"if(row_seq < {N_HOT_KEY_ROWS}, 'hit', string(row_seq % 400))",
        name=f"if(row_seq < {N_HOT_KEY_ROWS}, 'Hit', string(row_seq % 400))",
        country="string(row_seq % 200)",
        snapshot_date="date_add(snapshot_date, int(row_seq / 200))",
    )
    star_tables = build_star_tables(
        build_normalized_tables(inputs), inputs.market_meta, inputs.genre_rules
    )
    return Warehouse(
        publishing.export_parquet(star_tables, str(tmp_path_factory.mktemp("one_hit")))
    )


@pytest.mark.parametrize(
    "analysis",
    [
        titles.rank_history,
        lambda charts: titles.search_titles(charts, "hit"),
        lambda charts: charts.where(title="Hit").facts,
        lambda charts: publishing.described_facts(charts.tables),
    ],
)
def test_no_task_receives_all_facts_of_hot_track(one_hit, measure, analysis):
    assert measure(partial(analysis, one_hit)).most_received < N_HOT_KEY_ROWS / 2


def test_bucketed_facts_are_not_shuffled_in_dimension_joins(
    spark, one_hit, measure, tmp_path
):
    export = publishing.export_parquet(
        one_hit.tables, str(tmp_path / "it's here"), n_buckets=16
    )
    facts_df = export["fact_chart"]
    rows_per_file = [
        n for _, n in facts_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert len(rows_per_file) == 16 and max(rows_per_file) < N_HOT_KEY_ROWS / 2

    joined_df = publishing.described_facts(export)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2
    assert (
        len(re.findall(r"Exchange hashpartitioning\(track_key\S+ country_key", plan))
        == 1
    )
    assert (
        measure(partial(publishing.described_facts, export)).most_received
        < N_HOT_KEY_ROWS / 2
    )


def test_no_task_receives_all_credits_of_hot_artist(spark, measure):
    n_hot_rows = 10 * N_HOT_KEY_ROWS
    artist_expr = f"if(row_seq < {n_hot_rows}, 'star', string(row_seq))"
    feed_df = generate_feed_df(
        spark, 3 * n_hot_rows, track_id="string(row_seq)", artists=artist_expr
    )
    credits_df = CleanFeed(feed_df).credits
    genres_df = materialize(
        credits_df.select("artist_id", F.lit("Pop").alias("genre")).distinct()
    )
    fill_genres = partial(
        genres.fill_tracks_from_artists,
        feed_df.select("track_id"),
        credits_df,
        genres_df,
    )
    assert measure(fill_genres).most_received < n_hot_rows / 2


def test_first_rows_are_fetched_once_without_shuffling_feed(spark, measure):
    feed_df = generate_feed_df(
        spark, 50_000, track_id="string(row_seq % 500)", country="string(row_seq)"
    )
    clean_feed = CleanFeed(feed_df)
    assert clean_feed.track_ids.count() == 500
    assert measure(lambda: clean_feed.first_rows).records_shuffled < 2000
    assert measure(lambda: clean_feed.first_values("valence")).records_read == 500


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"), [(10**6, 0), (500, 2100)]
)
def test_join_by_frequency_shuffles_only_rare_keys(
    spark, measure, broadcast_bytes, most_shuffled
):
    key_expr = "CASE WHEN id < 9000 THEN id % 3 WHEN id < 9990 THEN id END AS key"
    df = spark.range(10_000, numPartitions=2).selectExpr(key_expr, "id")
    counts_df = df.where("key < 9900").groupBy("key").agg(F.count("*").alias("n_rows"))
    lookup_df = materialize(counts_df.withColumn("twice", 2 * F.col("key")))
    run_join = partial(
        join_by_frequency, df, lookup_df, "key", F.lit(100), broadcast_bytes
    )
    expected_df = df.join(lookup_df.drop("n_rows"), "key", "left")
    assert sorted(run_join().collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert measure(run_join).records_shuffled <= most_shuffled


def test_nearest_sets_shuffle_scales_linearly_when_sets_share_hot_item(spark, measure):
    def count_shuffled_records(n_sets: int) -> int:
        members_df = spark.range(n_sets).selectExpr(
            "hex(id) owner", "explode(array(-1, id)) thing"
        )
        find_nearest = partial(
            nearest_sets, members_df, "owner", "thing", 5, sets_per_tile=50
        )
        return measure(find_nearest).records_shuffled

    assert count_shuffled_records(1000) < 2.2 * count_shuffled_records(500) < 40_000


def test_pruned_equivalent_sets_still_get_correct_neighbours(spark):
    shared = [[], ["x"], ["x", "y"], ["y", "z"]]
    sets = {
        f"s{n}": {*shared[n % 4], *[f"{n}/{i}" for i in range(n % 3)]}
        for n in range(90)
    }
    sets = {name: items for name, items in sets.items() if items} | {
        "all": {"x", "y", "z"}
    }
    expected = []
    for name, left in sets.items():
        candidates = {
            other: right
            for other, right in sets.items()
            if other != name and left & right
        }
        ranked = sorted(
            (-len(left & right) / len(left | right), key)
            for key, right in candidates.items()
        )
        expected += [
            (name, n, other, -score) for n, (score, other) in enumerate(ranked[:3], 1)
        ]
    rows = [(name, item) for name, items in sets.items() for item in items]
    members_df = spark.createDataFrame(rows, "owner string, thing string")
    actual = nearest_sets(members_df, "owner", "thing", 3, sets_per_tile=20).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_collaboration_groups_shuffle_scales_linearly_with_artists(
    spark, measure, empty_folder
):
    def count_shuffled_records(n_shared: int) -> int:
        names = [f"a{number}" for number in range(3 * n_shared)]
        solo_artists = names[n_shared : 2 * n_shared]
        credits = [
            ", ".join(names[: 2 * n_shared]),
            ", ".join(names[n_shared:]),
            *solo_artists,
        ]
        rows = make_feed_rows(
            *[
                {"track_id": str(n), "artists": credit}
                for n, credit in enumerate(credits)
            ]
        )
        inputs = Inputs(spark, empty_folder)
        inputs.feed = make_input_df(spark, "chart_feed", rows)
        return measure(
            partial(artists.collaboration_groups, FeedCharts(inputs))
        ).records_shuffled

    assert count_shuffled_records(1000) < 2.3 * count_shuffled_records(500)
