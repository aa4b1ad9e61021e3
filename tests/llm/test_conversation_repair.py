"""Test conversation repair against a brute-force search over all edits. All turns are synthetic."""

import heapq
import random
import re
import tracemalloc
from itertools import product

import pytest

from chartmill.llm import turn_edits
from chartmill.llm.conversation_repair import repair_conversations
from chartmill.llm.queries import build_repair_report
from chartmill.llm.turn_edits import CLOSED, OPENING, EditCosts
from chartmill.llm.viterbi import Transition, SurvivorPaths, find_min_cost_path
from tests.llm.chats import group_by_conversation, make_turns_df
from tests.llm.corpora import EDGE_CASE_TEXTS, records, sha256, with_conflicting_columns
from tests.measuring import measure_task_metrics

ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "admin",
    "User",
    "",
    None,
]


def reference_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [previous[1:] for previous in turns[:index]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_edits(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, list[str]]:
    """Search edit scripts in (cost, audit) order until one yields a well-formed conversation."""
    faults = reference_faults(turns)
    heap = [(0, "", 0, "", [])]
    visited = set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(heap)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        edits = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                heap, (cost + costs.delete, audit + "D", position + 1, initials, lines)
            )
            _, original_role, text = turns[position]
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated if faults[position] else 0
                edits += [("K", penalty, original_role, text)]
                edits += [
                    ("R", costs.rerole + penalty, role, text)
                    for role in ("user", "assistant")
                ]
        for edit, edit_cost, role, text in edits:
            next_state = (
                position + (edit != "I"),
                initials + (role[:1] or "?"),
                [*lines, f"{role}:{text}"],
            )
            heapq.heappush(heap, (cost + edit_cost, audit + edit, *next_state))


def brute_force_report(turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = reference_faults(turns)
    role_pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, lines = find_min_cost_edits(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        audit,
        sha256("\n".join(lines)),
    )


def make_malformed_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)

    def make_text() -> str | None:
        text = f"Turn {rng.randrange(40)}" + rng.choice([".", "! \n", "?", "", ".\xa0"])
        return rng.choice([text] * 6 + [None, " \t\x0b", "Again."])

    return [
        (conv_id, rng.choice([n, n, n, n, 2 * n, None]), rng.choice(ROLES), make_text())
        for conv_id, length in enumerate(lengths)
        for n in range(length)
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(9, 5, 1, 7), EditCosts(0, 0, 3, 0)],
)
def test_short_conversations_get_min_cost_repair_with_ties_broken_by_audit(costs):
    kinds = [
        *product(["system", "user", "assistant"], [".", ""]),
        ("tool", "."),
        ("user", None),
    ]
    for pattern in (
        pattern for length in range(1, 5) for pattern in product(kinds, repeat=length)
    ):
        turns = [
            (n, role, "" if end is None else f"{n}{end}")
            for n, (role, end) in enumerate(pattern)
        ]
        rows = [
            dict(zip(("turn", "role", "text", "seen_before"), (*t, False)))
            for t in turns
        ]
        result = turn_edits.repair_turns(rows, None, OPENING, CLOSED, costs)
        lines = [f"{turn['role']}:{turn['text']}" for turn in result["turns"]]
        assert (result["cost"], result["audit"], lines) == find_min_cost_edits(
            turns, costs
        )


@pytest.mark.parametrize("piece_bytes", [1, 1_500, 2**22])
def test_whole_and_split_conversations_match_brute_force(spark, piece_bytes):
    rows = make_malformed_turns(3, [*range(1, 12)] * 6 + [60, 90])
    rows += [(100, n, "user", f"Tied to the end, {n}.") for n in range(41)]
    rows += [(101, n, ROLES[n % 2], text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(102, None, None, None)] * 9 + [
        (None, n % 4, "user", f"{n}!") for n in range(9)
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "piece", "cost", "conversation", "position"
    )
    report = build_repair_report(
        repair_conversations(turns_df, piece_bytes=piece_bytes)
    )
    expected = {
        key: brute_force_report(turns)
        for key, turns in group_by_conversation(rows).items()
    }
    assert {row[0]: row[1:] for row in report.collect()} == expected


def test_repaired_turns_record_their_edit_operation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hi."),
        (1, 2, "assistant", "Hi."),
    ]
    (piece,) = records(repair_conversations(make_turns_df(spark, rows)))
    assert (piece["audit"], piece["cost"], piece["gaps"]) == ("KIKD", 5, 1)
    assert [tuple(turn.values()) for turn in piece["turns"]] == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (2, "assistant", "Hi.", "K"),
    ]


def test_handles_very_long_turn_and_empty_conversation(spark):
    text = "long " * 4_000_000 + "."
    pieces = repair_conversations(make_turns_df(spark, [(1, 0, "user", text)]))
    report = build_repair_report(pieces, expected=spark.range(1, 3).toDF("conv_id"))
    assert sorted(map(tuple, report.collect())) == [
        (1, 0, 0, 0, 0, 0, 2, "KI", sha256(f"user:{text}\nassistant:")),
        (2, 0, 0, 0, 0, 0, 0, "", sha256("")),
    ]


def test_finalized_transitions_are_emitted_early_and_freed():
    step = {
        state: [Transition("cheap", 0, 0), Transition("dear", 1, 1)] for state in (0, 1)
    }
    survivors = SurvivorPaths(0)
    tracemalloc.start()
    n_emitted = sum(len(survivors.advance(step)) for _ in range(20_000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_emitted == 19_999 and peak_bytes < 50_000


def test_ties_between_long_paths_are_broken_lexicographically():
    fork = {"start": [Transition("a", "left", 0), Transition("b", "right", 0)]}
    parallel = {
        "right": [Transition("a", "right", 1)],
        "left": [Transition("z", "left", 1)],
    }
    merge = {"right": [Transition("a", "end", 0)], "left": [Transition("z", "end", 0)]}
    assert (
        "".join(find_min_cost_path("start", [fork, *[parallel] * 5_000, merge]))
        == "a" + "z" * 5_001
    )


def test_large_conversation_is_distributed_across_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns_df = spark.range(40_000).selectExpr(
        "1L conv_id",
        "id turn",
        "'user' role",
        "if(id % 2 = 0, 'Same.', id || '.') text",
    )
    metrics = measure_task_metrics(
        spark,
        tmp_path,
        lambda: build_repair_report(
            repair_conversations(turns_df, piece_bytes=100_000)
        ),
    )
    assert metrics.most_received < 20_000
