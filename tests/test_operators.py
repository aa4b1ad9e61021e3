"""Test operators that split large groups against brute-force results, using tiny chunk sizes."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartmill.operators import combining, ranking
from chartmill.operators.graph import connected_components
from chartmill.operators.similarity import nearest_sets
from chartmill.queries.browsing import artist_collaboration_groups
from tests.comparing import assert_same_rows, run_sql_definition
from tests.tables import values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_pairs_df(spark, pairs, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*pairs))), columns))


def reference_components(groups) -> set[frozenset]:
    component_by_node = {}
    for group in groups:
        component = frozenset(group).union(
            *[component_by_node.get(node, ()) for node in group]
        )
        component_by_node.update(dict.fromkeys(component, component))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_chunk", [40, 1_000_000])
def test_connected_components_of_chains_hubs_and_random_edges(
    spark, configure, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = Random(1)
    edges = [
        *[(f"chain{n:03}", f"chain{n + 1:03}") for n in range(400)],
        *[("hub", f"spoke{n}") for n in range(300)],
        *[(f"n{rng.randrange(500)}", f"n{rng.randrange(500)}") for _ in range(250)],
        ("loop", "loop"),
        ("", "🌙"),
    ]
    components_df = connected_components(
        make_pairs_df(spark, edges, "node", "other"), edges_per_chunk
    )
    nodes_by_component = defaultdict(set)
    for node, component in values(components_df, "node", "component").items():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_collaboration_groups_match_connected_components_of_credits(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    components = reference_components(
        run_sql_definition(folder, "line_ups")["members"].to_pylist()
    )
    expected = {
        artist: (min(group), len(group)) for group in components for artist in group
    }
    groups_df = artist_collaboration_groups(spark, folder)
    assert values(groups_df, "artist_name", "group_name", "group_size") == expected


@pytest.mark.parametrize(
    ("sets_per_tile", "rows_per_tile"), [(1000, 10**6), (7, 10**6), (7, 900)]
)
def test_nearest_sets_are_exact_for_any_tile_size(spark, sets_per_tile, rows_per_tile):
    rng = Random(2)
    sizes = [3, 50, 2500] * 10
    sets = {
        f"s{n}": {0, *rng.sample(range(9000), size)} for n, size in enumerate(sizes)
    }
    sets |= {"alone": {-1}, "twin": {-2, -3}, "other twin": {-2, -3}}
    sets |= {f"tied {name}": {-4} for name in "zyxwvuéA🌙～"}
    expected = set()
    for name, left in sets.items():
        scores = [
            (-len(left & right) / len(left | right), other)
            for other, right in sets.items()
        ]
        nearest = sorted(score for score in scores if score[0] and score[1] != name)[:3]
        expected |= {
            (name, n, other, -score) for n, (score, other) in enumerate(nearest, 1)
        }

    members = [(name, item) for name, items in sets.items() for item in items] * 2
    members = make_pairs_df(spark, members, "owner", "thing")
    actual_df = nearest_sets(members, "owner", "thing", 3, sets_per_tile, rows_per_tile)
    assert set(map(tuple, actual_df.collect())) == expected


def test_distributed_row_number_matches_window_row_number(spark, configure):
    configure(NO_COALESCE_CONF)
    columns = ["id", "if(id % 2 = 0, 0, id % 70) AS owner", "id % 3 AS tie"]
    df = spark.range(5000).selectExpr(columns)
    order_by = [F.desc("tie"), "id"]
    expected_df = ranking.with_row_number(df, ["owner"], order_by)
    actual_df = ranking.with_distributed_row_number(df, ["owner"], order_by)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_keep_last_preserves_nulls_in_latest_row(spark, value_type):
    df = spark.sql(
        "VALUES ('a', 2, NULL), ('a', 1, 7), (NULL, 3, 8) AS t(key, seq, value)"
    )
    df = df.withColumn("value", df.value.cast(value_type))
    latest_df = ranking.keep_last(df, ["key"], "seq")
    assert values(latest_df.selectExpr("key", "int(value) AS n"), "key", "n") == {
        "a": None,
        None: 8,
    }


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    df = spark.range(1)
    limit = combining.BROADCAST_LIMIT_BYTES
    assert combining.broadcast_if_small(df, limit) is not df
    assert combining.broadcast_if_small(df, limit + 1) is df
