"""Tests for the prefix trie and list ranking against brute force, using synthetic turns."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartmill.llm import prefix_trie as tries
from chartmill.llm.list_ranking import END_OF_LIST, rank_list
from chartmill.llm.prefix_trie import build_prefix_trie
from chartmill.llm.queries import build_trie_report
from tests.llm.chats import group_by_conversation, make_turns_df
from tests.llm.corpora import EDGE_CASE_TEXTS, sha256, with_conflicting_columns
from tests.measuring import measure_task_metrics


def brute_force_trie_nodes(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = set()

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            if len(paths[conv_id]) > depth:
                children[paths[conv_id][depth]].append(conv_id)
        child_stats = [
            visit(ids, depth + 1, conv_ids[0], turn[1])
            for turn, ids in children.items()
        ]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved = sum(saved for _, saved in child_stats) + (len(conv_ids) - 1) * len(
            text.encode()
        )
        ends_hash = sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if len(paths[conv_id]) == depth
            )
        )
        nodes.add(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                n_leaves,
                saved,
                ends_hash,
            )
        )
        return n_leaves, saved

    visit(sorted(paths), 0, None, "")
    return nodes


def make_branching_turns(seed: int, n_conversations: int) -> list[tuple]:
    rng, paths = random.Random(seed), [[]]
    for _ in range(n_conversations):
        base = rng.choice(paths)
        choices = [
            ("user", "a"),
            ("user", "né"),
            ("assistant", "a"),
            ("usera", ""),
            (None, None),
        ]
        suffix = rng.choices(choices, k=rng.choice([0, 1, 2, 9]))
        paths.append(
            base[: rng.choice([len(base), rng.randrange(len(base) + 1)])] + suffix
        )
    ids = rng.sample(range(-(10**6), 10**6), len(paths))
    return [
        (key, 3 * n, *turn)
        for key, path in zip(ids, paths)
        for n, turn in enumerate(path)
    ]


@pytest.mark.parametrize(
    ("block", "per_task", "stretch_bits"), [(128, 2**18, 16), (3, 100, 1)]
)
def test_branching_trie_matches_brute_force(
    spark, monkeypatch, block, per_task, stretch_bits
):
    monkeypatch.setattr(tries, "_STRETCH_BITS", stretch_bits)
    rows = make_branching_turns(4, 200)
    rows += [
        (key, n, "user", text)
        for key in (9, 10, 100)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(11, turn, "user", text) for turn in (None, 5, 5) for text in ("a", "b")]
    rows += [(key, 0, "user", "long " * 2_000_000) for key in (12, 13)]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, [*rows, (None, 0, "user", "a")]), "depth", "name", "id"
    )
    conv_ids_df = spark.range(8, 10).toDF("conv_id")
    trie = build_prefix_trie(
        turns_df, conv_ids_df, turns_per_block=block, arcs_per_task=per_task
    )

    ordered = group_by_conversation(
        rows, tie_break=lambda role, text: sha256(sha256(role) + text)
    )
    paths = {
        8: [],
        **{key: [turn[1:] for turn in turns] for key, turns in ordered.items()},
    }
    expected = brute_force_trie_nodes(paths)
    report = build_trie_report(trie).collect()
    assert len(report) == len(expected) and set(map(tuple, report)) == expected


def test_euler_tour_nests_subtrees_and_uses_custom_token_counts(spark):
    texts = {1: "ab", 2: "ac", 3: "d", 4: "a"}
    rows = [
        (key, n, "user", text)
        for key, path in texts.items()
        for n, text in enumerate(path)
    ]
    trie = build_prefix_trie(
        make_turns_df(spark, rows).withColumn("n", F.lit(10)), tokens_column="n"
    )
    nodes_df = trie.nodes.select(
        "tour_enter", "tour_exit", "conv_id", "depth", "saved_tokens"
    )
    assert sorted(map(tuple, nodes_df.collect())) == [
        (0, 9, 1, 0, 20),
        (1, 6, 1, 1, 20),
        (2, 3, 1, 2, 0),
        (4, 5, 2, 2, 0),
        (7, 8, 3, 1, 0),
    ]
    end_nodes_df = trie.ends.join(trie.nodes, "name").select(
        "member", "conv_id", "depth"
    )
    assert sorted(map(tuple, end_nodes_df.collect())) == [
        (1, 1, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 1, 1),
    ]


def test_rank_list_handles_random_order_across_multiple_levels(spark):
    order = random.Random(5).sample(range(10**9), 3_000)
    elements_df = spark.createDataFrame(
        zip(order, [*order[1:], END_OF_LIST]), "id long, next long"
    )
    ranked_df = rank_list(elements_df, len(order), F.col("id"), elements_per_task=300)
    assert dict(ranked_df.select("position", "id").collect()) == dict(enumerate(order))


def test_rank_list_rejects_multiple_lists(spark):
    elements_df = spark.createDataFrame(
        [(1, END_OF_LIST), (2, END_OF_LIST)], "id long, next long"
    )
    with pytest.raises(ValueError, match="2 lists"):
        rank_list(elements_df, 2, F.col("id"))


def test_deep_paths_and_wide_nodes_do_not_cause_task_skew(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(tries, "_STRETCH_BITS", 8)
    turns_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    root_rows = []

    def build_nodes():
        nodes_df = build_prefix_trie(turns_df, arcs_per_task=1_000).nodes
        root_df = nodes_df.where("depth = 0").select(
            "n_children", "n_leaves", "tour_exit"
        )
        root_rows.extend(root_df.collect())
        return nodes_df

    assert measure_task_metrics(spark, tmp_path, build_nodes).most_received < 15_000
    assert list(map(tuple, root_rows)) == [(20_001, 20_001, 80_001)]
