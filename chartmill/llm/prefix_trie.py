"""Build a trie of conversation prefixes and compute the prefix-cache savings for each subtree.

Subtree totals use the Euler tour technique (Tarjan and Vishkin, 1985). Every node has an entry arc
and an exit arc, and each arc points to its successor. List ranking assigns each arc a position. A
subtree spans the positions between its root's two arcs, so its total is a difference of prefix
sums. No step depends on the depth of the trie or collects a node's children or members.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.columns import column, sanitize_text
from chartmill.llm.list_ranking import ELEMENTS_PER_TASK, END_OF_LIST, rank_list
from chartmill.operators.ranking import with_distributed_row_number
from chartmill.scratch import materialize, materialize_with_metrics

TURNS_PER_BLOCK = 128

# The parent join and the arc prefix sums are partitioned into ranges of 2**_STRETCH_BITS rows.
_STRETCH_BITS = 16
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """Trie `nodes`, keyed by digest (`name`), and `ends`, mapping each `member` to its last node."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    tokens_column: str | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
    arcs_per_task: int = ELEMENTS_PER_TASK,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of `depth` turns, compared by role and text.

    The root has depth 0. A node's members are the conversations that start with its prefix. Each
    node has `conv_id`, its smallest member id; `parent_conv_id`, null for the root; `n_convs`;
    `n_children`; and the Euler tour positions `tour_enter` and `tour_exit`, which enclose its
    descendants. Two totals cover its subtree, including the node itself: `n_leaves` counts the
    leaves, and `saved_tokens` sums the tokens in each node's last turn times `n_convs - 1`. If
    `tokens_column` is not set, the UTF-8 byte length is used as the token count.

    `conversations` may supply additional ids; a conversation with no turns ends at the root. Turns
    are ordered by turn number, nulls first, with ties broken by a digest of role and text.
    Duplicate rows count as separate turns. Null roles and texts are treated as empty, null token
    counts as 0, and rows without an integer id are dropped. If there are no conversations, there is
    no root. Other columns are ignored regardless of their names.

    Texts are never truncated or shuffled; only their SHA-256 digests are shuffled.
    """
    conv_id = column(id_column).cast("long").alias("conv_id")
    text = sanitize_text(text_column)
    n_tokens = (
        F.octet_length(text)
        if tokens_column is None
        else F.zeroifnull(column(tokens_column))
    )
    hashed_turns = turns.select(
        conv_id,
        F.lit(True).alias("is_turn"),
        column(turn_column).cast("long").alias("turn"),
        _digest(F.sha2(sanitize_text(role_column), 256), text).alias("digest"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    # Prepend the same empty sentinel row to every conversation to form the root.
    ids = turns.select(conv_id)
    ids = (
        ids if conversations is None else ids.union(conversations.select(conv_id))
    ).distinct()
    root_rows = ids.select("*", F.lit(False), F.lit(None), F.lit(b""), F.lit(0))
    rows = materialize(hashed_turns.union(root_rows).where(F.isnotnull("conv_id")))
    numbered_rows = with_distributed_row_number(
        rows, ["conv_id"], ["is_turn", "turn", "digest"], "long"
    )
    steps = numbered_rows.selectExpr(
        "conv_id", "position - 1 AS depth", "digest", "n_tokens"
    )

    prefixes = _with_prefix_digests(steps, turns_per_block)
    nodes, metrics = materialize_with_metrics(
        _link_nodes(_number_nodes(prefixes)), n=F.count("*")
    )
    # Most of the tour traverses turns unique to one conversation, so co-locate those arcs.
    locality_key = F.struct(F.shiftright("conv_id", 9), F.shiftright("depth", 6))
    tour = rank_list(
        _build_euler_tour_arcs(nodes), 2 * metrics["n"], locality_key, arcs_per_task
    )
    nodes_with_totals = nodes.join(_subtree_totals(tour), "number").select(
        "name",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
        "tour_enter",
        "tour_exit",
    )
    by_member = prefixes.groupBy(F.col("conv_id").alias("member"))
    return PrefixTrie(
        nodes_with_totals, by_member.agg(F.max_by("name", "depth").alias("name"))
    )


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _with_prefix_digests(steps: DataFrame, block_size: int) -> DataFrame:
    """Add `name`, the digest of the prefix ending at each step, and `parent`, the previous digest.

    Digests are chained within blocks of steps. Long conversations are handled recursively, with
    each block treated as a step whose prefix digest ends that block's chain and seeds the next.
    No task therefore has to hold an entire conversation.
    """
    blocks, metrics = materialize_with_metrics(
        steps.groupBy("conv_id", F.expr(f"depth div {block_size}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("depth", "digest", "n_tokens"))).alias(
                "steps"
            )
        ),
        last_block=F.max("block"),
    )
    digests = _chain_digests(F.lit(b""))
    if metrics["last_block"]:
        is_full = F.size("steps") == block_size
        block_steps = blocks.where(is_full | (F.col("block") > 0))
        block_steps = block_steps.select(
            "conv_id", "block", F.element_at(digests, -1), F.lit(0)
        )
        block_prefixes = _with_prefix_digests(
            block_steps.toDF(*steps.columns), block_size
        )
        block_prefixes = block_prefixes.withColumnRenamed("depth", "block")
        blocks = blocks.join(block_prefixes, ["conv_id", "block"], "left")
        seeded_digests = _chain_digests(F.coalesce("parent", F.lit(b"")))
        full_block_digests = F.array_append(
            F.slice(seeded_digests, 1, block_size), F.col("name")
        )
        digests = F.when(is_full, full_block_digests).otherwise(seeded_digests)

    def attach_digests(step: Column, index: Column) -> Column:
        named_step = step.dropFields("digest").withField(
            "name", F.col("names")[index + 1]
        )
        return named_step.withField("parent", F.col("names")[index])

    # Emit the hash chain from a generator so it is evaluated once rather than once per step.
    chains = blocks.select(
        "conv_id", "steps", F.explode(F.array(digests)).alias("names")
    )
    return materialize(
        chains.select("conv_id", F.inline(F.transform("steps", attach_digests)))
    )


def _chain_digests(seed: Column) -> Column:
    """Return a block's hash chain: `seed`, then the cumulative digest at each of its `steps`."""

    def append_digest(chain: Column, step: Column) -> Column:
        return F.array_append(chain, _digest(F.element_at(chain, -1), step["digest"]))

    return F.aggregate("steps", F.array(seed), append_digest)


def _number_nodes(prefixes: DataFrame) -> DataFrame:
    """Assign each distinct prefix a `number`, with siblings numbered consecutively by `conv_id`."""
    nodes = prefixes.groupBy("name", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("n_tokens").alias("n_tokens"),
    )
    numbered = with_distributed_row_number(nodes, [], ["parent", "conv_id"], "long")
    return materialize(numbered.withColumnRenamed("position", "number"))


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Add each node's `first_child` and `n_children`, and its parent's `number` and `conv_id`.

    Each parent is replicated once per range of its children, so they can be joined across tasks.
    """
    child_ranges = nodes.groupBy(F.col("parent").alias("name")).agg(
        F.min("number").alias("first_child"), F.max("number").alias("last_child")
    )
    n_children = F.zeroifnull(F.col("last_child") - F.col("first_child") + 1)
    nodes = materialize(
        nodes.join(child_ranges, "name", "left").withColumn("n_children", n_children)
    )
    parents = nodes.select(
        F.col("name").alias("parent"),
        F.explode(F.sequence(_stretch("first_child"), _stretch("last_child"))).alias(
            "stretch"
        ),
        F.col("number").alias("parent_number"),
        F.col("conv_id").alias("parent_conv_id"),
        F.col("last_child").alias("last_sibling"),
    )
    children = nodes.withColumn("stretch", _stretch("number"))
    return children.join(parents, ["parent", "stretch"], "left").drop(
        "parent", "stretch"
    )


def _stretch(number: str) -> Column:
    return F.shiftright(number, _STRETCH_BITS)


def _build_euler_tour_arcs(nodes: DataFrame) -> DataFrame:
    """Build two arcs per node n: 2n enters it and holds its share of the totals; 2n + 1 exits it."""
    number = F.col("number")
    is_leaf = F.col("n_children") == 0
    entry_successor = F.when(is_leaf, 2 * number + 1).otherwise(
        2 * F.col("first_child")
    )
    parent_exit = F.coalesce(2 * F.col("parent_number") + 1, F.lit(END_OF_LIST))
    exit_successor = F.when(number < F.col("last_sibling"), 2 * (number + 1)).otherwise(
        parent_exit
    )
    saved_tokens = (F.col("n_convs") - 1) * F.col("n_tokens")

    def build_arc(*values: Column) -> Column:
        fields = zip(("id", "next", *_TOTAL_COLUMNS), values)
        return F.struct(*[value.cast("long").alias(name) for name, value in fields])

    arcs = build_arc(2 * number, entry_successor, is_leaf, saved_tokens), build_arc(
        2 * number + 1, exit_successor, F.lit(0), F.lit(0)
    )
    return nodes.select("conv_id", "depth", F.inline(F.array(*arcs)))


def _subtree_totals(tour: DataFrame) -> DataFrame:
    """Return each node's entry and exit positions and the difference in prefix sums between them."""
    arcs = tour.select(
        "id", "position", _stretch("position").alias("stretch"), *_TOTAL_COLUMNS
    )

    def exclusive_prefix_sums(window: Window) -> list[Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return [
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in _TOTAL_COLUMNS
        ]

    range_totals = arcs.groupBy("stretch").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    range_offsets = F.struct(*exclusive_prefix_sums(Window.orderBy("stretch"))).alias(
        "carried"
    )
    local_sums = exclusive_prefix_sums(
        Window.partitionBy("stretch").orderBy("position")
    )
    sign = F.when(F.col("id") % 2 == 0, -1).otherwise(1)
    return (
        arcs.select("id", "position", "stretch", *local_sums)
        .join(range_totals.select("stretch", range_offsets), "stretch")
        .groupBy(F.shiftright("id", 1).alias("number"))
        .agg(
            F.min("position").alias("tour_enter"),
            F.max("position").alias("tour_exit"),
            *[
                F.sum(sign * (F.col("carried")[name] + F.col(name))).alias(name)
                for name in _TOTAL_COLUMNS
            ],
        )
    )
