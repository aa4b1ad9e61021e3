"""Tests for line chunking and duplicate chunk removal against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chartmill.llm import line_dedup
from chartmill.llm.arrays import Texts, Words, pair_hashes
from chartmill.llm.line_dedup import chunk_lines, remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    records,
    with_conflicting_columns,
)
from tests.measuring import measure_task_metrics

BOILERPLATE_LINES = [
    f"Clause {n} of a notice that is pasted everywhere, señor." for n in range(30)
]


def make_unique_lines(rng: random.Random, upper_bound: int) -> list[str]:
    return [
        f"A line of its own, number {rng.random()}"
        for _ in range(rng.randrange(upper_bound))
    ]


def compute_chunks(
    text: str, min_bytes: int = line_dedup.MIN_CHUNK_BYTES
) -> list[dict]:
    return chunk_lines(pa.array([text]), min_bytes).to_pylist()[0]


def reference_chunks(content: bytes) -> list[dict]:
    """Compute chunk boundaries line by line, reusing only the library's two hash functions."""
    lines = [line for line in re.finditer(rb"[^\n]+", content) if line[0].strip()]
    byte_mask = np.ones(256, dtype=bool)
    hashes = [
        Words.of(Texts.of(pa.array([line[0]])), byte_mask).hashes() for line in lines
    ]
    gap_hashes = {
        n: pair_hashes(hashes[n - 1], hashes[n])[0] for n in range(1, len(lines))
    }
    boundaries = [
        n
        for n in range(2, len(lines) - 1)
        if gap_hashes[n - 1] > gap_hashes[n] <= gap_hashes[n + 1]
    ]
    starts = [line.start() for line in lines] + [len(content)]
    return [
        {"start": starts[first], "end": lines[end - 1].end(), "stop": starts[end]}
        for first, end in zip([0, *boundaries], [*boundaries, len(lines)])
        if end - first > 1
    ]


def brute_force_line_dedup(texts: list[str | None]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        output = b""
        offset = 0
        for chunk in reference_chunks(content):
            if content[chunk["start"] : chunk["end"]] in seen:
                output = output + content[offset : chunk["start"]]
                offset = chunk["stop"]
            seen.add(content[chunk["start"] : chunk["end"]])
        results.append((output + content[offset:]).decode())
    return results


def test_chunks_cover_text_and_have_at_least_two_lines():
    text = "\n \n".join(BOILERPLATE_LINES) + "\n"
    chunks = compute_chunks(text, 0)
    assert [chunk["start"] for chunk in chunks] == [0] + [
        chunk["stop"] for chunk in chunks[:-1]
    ]
    assert chunks[-1]["stop"] == len(text.encode())
    assert min(chunk["n_lines"] for chunk in chunks) >= 2
    assert sum(chunk["n_lines"] for chunk in chunks) == len(BOILERPLATE_LINES)


def test_removes_boilerplate_at_any_offset_and_keeps_unique_lines(spark):
    rng = random.Random(6)
    texts = [
        "\n".join(
            make_unique_lines(rng, 9) + BOILERPLATE_LINES + make_unique_lines(rng, 9)
        )
        for _ in range(30)
    ]
    texts += [
        texts[0],
        "\n".join(make_unique_lines(rng, 40) * 3),
        BOILERPLATE_LINES[9],
        BOILERPLATE_LINES[9],
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts)][::-1]), "kept_text"
    )
    rows = sorted(
        records(remove_repeated_lines(documents_df)), key=lambda row: row["doc_id"]
    )
    assert_conflicting_columns_preserved(rows)
    actual = [row["kept_text"] for row in rows]
    assert actual == brute_force_line_dedup(texts)
    assert (actual[0], actual[30], actual[33]) == (texts[0], "", BOILERPLATE_LINES[9])
    for row in rows[1:30]:
        assert (
            row["n_removed_lines"]
            == len(BOILERPLATE_LINES) - row["kept_text"].count("Clause")
            >= 18
        )
        assert row["kept_text"].count("its own") == row["text"].count("its own")


def test_removes_short_duplicate_chunks(spark):
    texts = ["Home\nLog in", "a\nb", "a", "Home\nLog in", "a\nb", "a"]
    assert [len(compute_chunks(text)) for text in texts[:3]] == [1, 1, 0]
    rows = records(
        remove_repeated_lines(make_documents_df(spark, [*enumerate(texts)])).sort(
            "doc_id"
        )
    )
    assert [row["kept_text"] for row in rows] == [*texts[:3], "", "", "a"]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    with_computed = line_dedup.with_computed

    def with_colliding_hashes(*args):
        colliding_chunks = F.transform(
            "chunks", lambda chunk: chunk.withField("hash", F.lit(0))
        )
        return with_computed(*args).withColumn("chunks", colliding_chunks)

    monkeypatch.setattr(line_dedup, "with_computed", with_colliding_hashes)
    texts = [
        "\n".join(BOILERPLATE_LINES[:2]),
        "\n".join(BOILERPLATE_LINES[2:4]),
        "\n".join(BOILERPLATE_LINES[:2]),
    ]
    rows = records(remove_repeated_lines(make_documents_df(spark, [*enumerate(texts)])))
    assert {row["doc_id"]: row["n_removed_chunks"] for row in rows} == {
        0: 0,
        1: 0,
        2: 1,
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "\n".join(BOILERPLATE_LINES)
    rows = records(
        remove_repeated_lines(
            make_documents_df(spark, [(None, text), (4, text), (4, text)])
        )
    )
    actual = sorted((row["kept_text"], row["doc_id"]) for row in rows)
    assert actual == [("", None), (text, 4), (text, 4)]


def test_heavily_duplicated_row_yields_each_candidate_chunk_once(spark, monkeypatch):
    materialized_dfs = []
    materialize = line_dedup.materialize

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    text = "\n".join(BOILERPLATE_LINES)
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, text)] + [(2, text)] * 500)
    )
    assert dict(result_df.groupBy("kept_text").count().collect()) == {text: 1, "": 500}
    assert {len(row.nominees) for row in materialized_dfs[-1].collect()} == {
        len(compute_chunks(text))
    }


def test_unchanged_documents_are_not_shuffled(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(8)
    texts = [
        "\n".join(rng.randbytes(2_000).hex() for _ in range(4)) for _ in range(300)
    ]
    documents_df = make_documents_df(spark, [*enumerate(texts + texts[:3])])
    metrics = measure_task_metrics(
        spark, tmp_path, lambda: remove_repeated_lines(documents_df)
    )
    assert metrics.bytes_shuffled < sum(map(len, texts)) / 10
