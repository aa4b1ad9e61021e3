"""Detect structural errors in conversations and repair them with minimum-cost edits."""

from collections.abc import Iterator
from itertools import chain, groupby, tee
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import column, sanitize_text
from chartmill.llm.turn_edits import (
    CLOSED,
    FAULTS,
    OPENING,
    EditCosts,
    closing,
    compute_transition_costs,
    repair_turns,
)
from chartmill.llm.viterbi import Transition, Step, find_min_cost_path
from chartmill.llm.workers import map_records
from chartmill.operators.combining import broadcast_if_small
from chartmill.operators.ranking import with_distributed_row_number, with_running_total
from chartmill.scratch import materialize, materialize_with_metrics

PIECE_BYTES = 4 * 2**20
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

# Worker memory used per turn, excluding its role and text.
_TURN_OVERHEAD_BYTES = 256
_TURNS_PER_RANGE = 2**12

_NEIGHBOUR_TYPE = "struct<turn:long,role:string>"
_REPAIR_SCHEMA = (
    "".join(f"{name} long, " for name in COUNT_COLUMNS)
    + "audit string, turns array<struct<turn:long,role:string,text:string,edit:string>>"
)


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    costs: EditCosts = EditCosts(),
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return the `COUNT_COLUMNS`, `audit` and repaired `turns` for each `conv_id` and `piece`.

    Each turn is counted under its first matching fault: `blank` if its text is only ASCII
    whitespace, `duplicate` if the same role and text appear earlier in the conversation, or
    `truncated` if it does not end in one of `.!?`. `gaps` counts missing turn numbers, and `illegal`
    counts role transitions other than system-user, user-assistant and assistant-user. Roles are
    identified by their first letter.

    The repair deletes blank and duplicate turns, then keeps, deletes, relabels or inserts turns to
    make the conversation well-formed (see `turn_edits`) at minimum `cost`. `audit` encodes the edits
    in order; cost ties are broken by the smallest audit in ASCII order. Inserted turns have empty
    text and a null turn number.

    Each conversation produces one row (piece 0) unless it exceeds `piece_bytes`, in which case it is
    split across tasks and `is_split` is true. Summing its counts and concatenating its audits and
    turns in `piece` order gives exactly the unsplit result. A turn's text is never split.

    Turns are ordered by number (nulls first), then by role and text, so a repeated row counts as a
    duplicate. Null roles and texts are treated as empty. Rows without an integer id form a single
    conversation. Empty input returns no rows, and other columns are ignored regardless of name.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "No edit may have a negative cost, and an insert must cost something."
        )
    rows = turns.select(
        F.struct(column(id_column).cast("long").alias("id")).alias("conversation"),
        column(turn_column).cast("long").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    sizes = rows.groupBy("conversation").agg(
        F.sum(_estimate_turn_bytes()).alias("size")
    )
    oversized, metrics = materialize_with_metrics(
        sizes.where(F.col("size") > piece_bytes).select("conversation"), n=F.count("*")
    )
    if not metrics["n"]:
        return _repair_pieces(_group_as_single_piece(rows), costs, is_split=False)
    oversized = broadcast_if_small(oversized, metrics["n"] * _TURN_OVERHEAD_BYTES)
    unsplit = _group_as_single_piece(rows.join(oversized, "conversation", "left_anti"))
    pieces = materialize(
        _split_into_pieces(
            rows.join(oversized, "conversation", "left_semi"), piece_bytes
        )
    )
    with_boundaries = pieces.join(
        _resolve_piece_boundaries(pieces, costs), ["conversation", "piece"]
    )
    return _repair_pieces(unsplit, costs, is_split=False).union(
        _repair_pieces(with_boundaries, costs, is_split=True)
    )


def _estimate_turn_bytes() -> Column:
    return (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )


def _collect_sorted_turns(seen_before: Column) -> Column:
    row = F.struct("turn", "role", "text", seen_before.alias("seen_before"))
    return F.sort_array(F.collect_list(row)).alias("rows")


def _group_as_single_piece(rows: DataFrame) -> DataFrame:
    """Group each conversation into one piece with entry state `OPENING` and goal state `CLOSED`."""
    boundary_columns = {
        "piece": F.lit(0).cast("long"),
        "previous": F.lit(None).cast(_NEIGHBOUR_TYPE),
        "entry": F.lit(OPENING),
        "goal": F.lit(CLOSED),
    }
    return (
        rows.groupBy("conversation")
        .agg(_collect_sorted_turns(F.lit(False)))
        .withColumns(boundary_columns)
    )


def _split_into_pieces(rows: DataFrame, piece_bytes: int) -> DataFrame:
    """Split oversized conversations into consecutive pieces and flag all duplicate turns."""
    join_keys = ["conversation", "position"]
    rows = with_distributed_row_number(
        rows, ["conversation"], ["turn", "role", "text"], "long"
    )
    rows = materialize(
        rows.withColumn("stretch", F.expr(f"position div {_TURNS_PER_RANGE}"))
    )
    first_occurrences = (
        rows.groupBy("conversation", F.sha2("role", 256), F.sha2("text", 256))
        .agg(F.min("position").alias("position"))
        .select(*join_keys, F.lit(True).alias("is_first"))
    )
    byte_offset = F.col("running_total") - _estimate_turn_bytes()
    piece_index = F.call_function("div", byte_offset, F.lit(piece_bytes))
    return (
        with_running_total(
            rows, ["conversation"], "stretch", ["position"], _estimate_turn_bytes()
        )
        .join(first_occurrences, join_keys, "left")
        .groupBy("conversation", piece_index.alias("piece"))
        .agg(_collect_sorted_turns(F.isnull("is_first")))
    )


def _resolve_piece_boundaries(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each piece's preceding turn and its entry and goal states in the optimal repair.

    Each piece is reduced to the minimum transition cost between each pair of states, so it becomes
    a single step of the same Viterbi search. Only these small summaries are shuffled to the one task
    that handles the conversation.
    """

    def summarize_pieces(records: Iterator[dict]) -> Iterator[dict]:
        for piece in records:
            yield {
                **piece,
                "ways": compute_transition_costs(piece["rows"], costs),
                "last": piece["rows"][-1],
            }

    def build_step(piece: dict) -> Step:
        step = {}
        for edge in piece["ways"]:
            step.setdefault(edge["entry"], []).append(
                Transition(edge["exit"], edge["exit"], edge["cost"])
            )
        return step

    def resolve_boundaries(records: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(records, itemgetter("conversation")):
            lookahead, pending = tee(group)
            steps = chain(map(build_step, lookahead), [closing(costs)])
            boundary = {"last": None, "goal": OPENING}
            for piece, goal in zip(
                pending, find_min_cost_path(OPENING, steps, costs.margin)
            ):
                if boundary["last"] is not None:
                    yield boundary
                boundary = {
                    **piece,
                    "previous": boundary["last"],
                    "entry": boundary["goal"],
                    "goal": goal,
                }
            yield {**boundary, "goal": CLOSED}

    key_schema = "conversation struct<id:long>, piece long"
    summary_schema = f"{key_schema}, ways array<struct<entry:int,exit:int,cost:long>>, last {_NEIGHBOUR_TYPE}"
    summaries = map_records(pieces, summarize_pieces, summary_schema).repartition(
        "conversation"
    )
    return map_records(
        summaries.sortWithinPartitions("conversation", "piece"),
        resolve_boundaries,
        f"{key_schema}, previous {_NEIGHBOUR_TYPE}, entry int, goal int",
    )


def _repair_pieces(pieces: DataFrame, costs: EditCosts, is_split: bool) -> DataFrame:
    def repair_partition(records: Iterator[dict]) -> Iterator[dict]:
        for piece in records:
            result = repair_turns(
                piece["rows"], piece["previous"], piece["entry"], piece["goal"], costs
            )
            yield {
                "conv_id": piece["conversation"]["id"],
                "piece": piece["piece"],
                **result,
            }

    repaired = map_records(
        pieces, repair_partition, f"conv_id long, piece long, {_REPAIR_SCHEMA}"
    )
    return repaired.withColumn("is_split", F.lit(is_split))
