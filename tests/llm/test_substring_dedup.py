"""Tests for substring deduplication against brute force, and for its recompression invariants."""

import numpy as np
import pytest

from chartmill.llm import exchange, queries, recompression
from chartmill.llm.arrays import mix64
from chartmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_near_duplicate_texts,
    records,
    sha256,
    with_conflicting_columns,
    words_of,
)


def brute_force_substring_dedup(texts: list[str | None], width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 8, 1000])
@pytest.mark.parametrize("width", [1, 5, 20, 50])
def test_identical_windows_have_identical_anchors_in_any_context(vocabulary, width):
    rng = np.random.default_rng(vocabulary)
    passages = [
        rng.integers(vocabulary, size=width + extra % 5) for extra in range(150)
    ]
    noise = [rng.integers(vocabulary, size=extra % 7) for extra in range(150)]
    sequence = np.concatenate(
        [(passages + noise)[n] for n in rng.integers(300, size=900)]
    )
    hashes = mix64(sequence.astype(np.uint64) + np.uint64(1))
    anchor_indices, anchor_keys = recompression.find_anchors(
        hashes, sequence % 4 + 1, width
    )
    anchors_by_window: dict[bytes, list[int]] = {}
    for start in range(len(sequence) - width + 1):
        anchors_by_window.setdefault(
            sequence[start : start + width].tobytes(), []
        ).append(anchor_indices[start])
    for anchors in anchors_by_window.values():
        assert len({anchor_keys[anchor] for anchor in anchors}) == 1
        assert len(set(anchors)) == len(anchors)


def test_anchor_count_is_much_smaller_than_window_count():
    hashes = mix64(np.arange(1, 20_001, dtype=np.uint64))
    anchor_indices, _ = recompression.find_anchors(hashes, np.full(len(hashes), 5), 20)
    assert len(set(anchor_indices)) < len(hashes) / 4


@pytest.mark.parametrize(
    ("vocabulary", "width", "relayed"),
    [(2, 12, False), (400, 20, False), (400, 20, True)],
)
def test_matches_brute_force_across_many_shards(
    spark, monkeypatch, vocabulary, width, relayed
):
    if relayed:
        monkeypatch.setattr(exchange, "MAX_DIRECT_PARTIES", 1)
    texts = [*make_near_duplicate_texts(width, 150, vocabulary, 90), *EDGE_CASE_TEXTS]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts, -9)][::-1]), "kept_text"
    )
    rows = records(
        remove_repeated_passages(documents_df, window_words=width, shard_bytes=4000)
    )
    assert_conflicting_columns_preserved(rows)
    rows.sort(key=lambda row: row["doc_id"])
    assert [words_of(row["kept_text"]) for row in rows] == brute_force_substring_dedup(
        texts, width
    )
    for row in rows:
        removed = [
            words_of(row["text"][span["start"] : span["end"]])
            for span in row["removed_spans"]
        ]
        assert row["n_removed"] == sum(map(len, removed))
        assert row["n_words"] == row["n_removed"] + len(words_of(row["kept_text"]))


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    input_rows = [
        (None, "a b c"),
        *[(9, "é\ta b c\n d")] * 2,
        (5, "x y z"),
        (5, "x y z w"),
    ]
    rows = records(
        remove_repeated_passages(make_documents_df(spark, input_rows), window_words=3)
    )
    removed = {
        key: sorted(r["n_removed"] for r in rows if r["doc_id"] == key)
        for key, _ in input_rows
    }
    assert removed == {None: [3], 9: [0, 0], 5: [0, 3]}
    assert {row["kept_text"] for row in rows if row["doc_id"] == 9} == {"é\ta b c\n d"}


def test_substring_dedup_job_matches_brute_force(
    spark, sample_folder, sample_documents
):
    documents = sorted(sample_documents, key=lambda document: document["doc_id"])
    deduplicated = brute_force_substring_dedup(
        [document["text"] for document in documents], 20
    )
    word_counts = [len(words_of(document["text"])) for document in documents]
    assert sorted(
        map(tuple, queries.substring_dedup(spark, sample_folder).collect())
    ) == [
        (document["doc_id"], n_words, n_words - len(words), sha256(" ".join(words)))
        for document, n_words, words in zip(documents, word_counts, deduplicated)
    ]
