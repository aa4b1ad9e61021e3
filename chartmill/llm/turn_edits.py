"""The grammar of a well-formed conversation, and minimum-cost edits to repair a sequence of turns.

Role initials must match `(s?(ua)+)?`: an optional system turn followed by user/assistant pairs.
Edit operations are also encoded by their initials: Delete, Insert, Keep or Rerole.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

from chartmill.llm.viterbi import Transition, Step, SurvivorPaths, find_min_cost_path

WHITESPACE = " \t\n\v\f\r"
TERMINAL_PUNCTUATION = (".", "!", "?")
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

# Each state tracks the last role seen. `CLOSED` is the final state of a well-formed conversation.
STATES = OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
CLOSED = 4

_MAX_COUNT = 2**63 - 1


class EditCosts(NamedTuple):
    """The cost of each edit (Keep is free) and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    @property
    def margin(self) -> int:
        """The pruning margin: with two inserts and one system turn deleted, any state accepts the
        continuations of any other."""
        return 2 * self.insert + self.delete


def detect_faults(rows: Iterable[dict]) -> Iterator[str | None]:
    """Yield each row's first fault or None. `seen_before` flags duplicates of rows not in `rows`."""
    seen = set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        stripped_text = row["text"].rstrip(WHITESPACE)
        if not stripped_text:
            yield BLANK
        elif row["seen_before"] or dedup_key in seen:
            yield DUPLICATE
        else:
            yield None if stripped_text.endswith(TERMINAL_PUNCTUATION) else TRUNCATED
        seen.add(dedup_key)


def compute_transition_costs(
    rows: list[dict], costs: EditCosts
) -> list[tuple[int, int, int]]:
    """Return (entry state, exit state, cost) for the best paths over `rows`, in tie-break order."""
    steps = list(_build_steps(rows, detect_faults(rows), costs))
    path_costs = []
    for entry_state in STATES:
        survivors = SurvivorPaths(entry_state, costs.margin)
        for step in steps:
            survivors.advance(step)
        path_costs += [
            (entry_state, state, cost) for state, cost in survivors.costs.items()
        ]
    return path_costs


def repair_turns(
    rows: list[dict],
    previous_row: dict | None,
    entry_state: int,
    exit_state: int,
    costs: EditCosts,
) -> dict:
    """Return fault counts and the minimum-cost repair of `rows` from `entry_state` to `exit_state`.

    `previous_row` is the row preceding `rows`, or None if they start the conversation.
    """
    faults = list(detect_faults(rows))
    final_step = (
        closing(costs)
        if exit_state == CLOSED
        else {exit_state: [Transition(("", 0), exit_state, 0)]}
    )
    best_path = find_min_cost_path(
        entry_state,
        chain(_build_steps(rows, faults, costs), [final_step]),
        costs.margin,
    )
    state = entry_state
    audit = []
    total_cost = 0
    turns = []
    for row, (edits, cost) in zip(chain(rows, [None]), best_path):
        audit.append(edits)
        total_cost += cost
        for edit in edits.replace("D", ""):
            role = row["role"] if edit == "K" else _expected_role(state)
            turn, text = (None, "") if edit == "I" else (row["turn"], row["text"])
            turns.append({"turn": turn, "role": role, "text": text, "edit": edit})
            state = _next_state(state, role[0])

    adjacent_pairs = list(zip([previous_row, *rows], rows))[previous_row is None :]
    gaps = (
        b["turn"] - a["turn"] - 1 for a, b in adjacent_pairs if a["turn"] is not None
    )
    role_transitions = ((a["role"][:1], b["role"][:1]) for a, b in adjacent_pairs)
    return {
        "gaps": min(sum(gap for gap in gaps if gap > 0), _MAX_COUNT),
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(pair not in VALID_ROLE_TRANSITIONS for pair in role_transitions),
        "cost": total_cost,
        "audit": "".join(audit),
        "turns": turns,
    }


@cache
def closing(costs: EditCosts) -> Step:
    """Build the final step, which inserts any turns needed to complete the conversation."""
    n_missing = {OPENING: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return {
        state: [_move("I" * n, CLOSED, n * costs.insert)]
        for state, n in n_missing.items()
    }


def _build_steps(
    rows: list[dict], faults: Iterable[str | None], costs: EditCosts
) -> Iterator[Step]:
    for row, fault in zip(rows, faults):
        initial = row["role"][:1]
        yield _build_step(initial if initial in ("s", "u", "a") else "", fault, costs)


@cache
def _build_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build one row's transitions from each state: up to two inserts, then an edit of the row.

    Each edit string ends at its only non-I letter, so the strings are prefix-free and breaking ties
    in ASCII order gives the lexicographically smallest audit. A third insert is never optimal.
    """
    penalty = costs.truncated if fault == TRUNCATED else 0

    def generate_transitions(state: int) -> Iterator[Transition]:
        for inserts in ("", "I", "II"):
            insert_cost = len(inserts) * costs.insert
            expected_state = _next_state(state, _expected_role(state)[0])
            yield _move(inserts + "D", state, insert_cost + costs.delete)
            if fault not in (BLANK, DUPLICATE):
                if (keep_state := _next_state(state, initial)) is not None:
                    yield _move(inserts + "K", keep_state, insert_cost + penalty)
                yield _move(
                    inserts + "R", expected_state, insert_cost + costs.rerole + penalty
                )
            state = expected_state

    return {state: sorted(generate_transitions(state)) for state in STATES}


def _move(edits: str, state: int, cost: int) -> Transition:
    return Transition((edits, cost), state, cost)


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _next_state(state: int, initial: str) -> int | None:
    """Return the state after a turn with this role initial, or None if the role is not allowed."""
    if state == AFTER_USER:
        return AFTER_ASSISTANT if initial == "a" else None
    if initial == "u":
        return AFTER_USER
    return AFTER_SYSTEM if (state, initial) == (OPENING, "s") else None
