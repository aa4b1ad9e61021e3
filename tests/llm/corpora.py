"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  they'RE we'll ''s 'd\n\n x   y\x1c\x85 12 ٣٤ ½ naïve 日本語 🎵🎵 \x00 '",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|",
    "same text twice",
    "same text twice",
    "x" * 20_000,
    "ab " * 5_000,
    "\U00010d50\U0001e6c0a \U000323b0's ﻿​ end ",
]

# Names that operators use for output or intermediate columns, plus one that needs escaping.
CONFLICTING_COLUMNS = [
    "Document",
    "shard",
    "item",
    "repeats",
    "context",
    "earlier_hits",
    "hash",
    "a.b`c",
]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMNS, *result_columns]
        ],
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_near_duplicate_texts(
    seed: int, n_texts: int, vocab_size: int, max_words: int
) -> list[str]:
    """Generate random texts, mostly by replacing, deleting or inserting words in earlier ones."""
    rng, texts = random.Random(seed), []

    def sample_words(count: int) -> list[str]:
        return [f"w{'é' * (n % 3)}{n}" for n in rng.choices(range(vocab_size), k=count)]

    for _ in range(n_texts):
        if texts and rng.random() < 0.7:
            words = list(rng.choice(texts))
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randrange(3)] = sample_words(rng.randrange(3))
        else:
            words = sample_words(rng.randrange(max_words))
        texts.append(words)
    return [rng.choice([" ", " ", "\n", " \t"]).join(words) for words in texts]


def brute_force_components(
    ids: list, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the smallest id in its connected component."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while frontier:
            frontier = {
                other for member in frontier for other in neighbours[member]
            } - visited
            visited |= frontier
        component_ids = [ids[member] for member in visited if ids[member] is not None]
        results.append((len(neighbours[node]), min(component_ids, default=None)))
    return results
