"""Test decontamination against a brute-force reference implementation."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartmill.llm import queries
from chartmill.llm.decontamination import decontaminate
from chartmill.llm.suffix_automaton import WindowAutomaton
from chartmill.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_near_duplicate_texts,
    records,
    sha256,
    with_conflicting_columns,
)
from tests.measuring import measure_task_metrics


def normalize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_ngram_index(items: list[tuple], ngram_size: int) -> dict[tuple, set]:
    index: dict[tuple, set] = {}
    for item_id, words in items:
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    return index


def find_ngram_matches(
    words: tuple, index: dict[tuple, set]
) -> list[tuple[int, int, set]]:
    sizes = sorted(set(map(len, index)))
    return [
        (end, size, index[words[end - size : end]])
        for end in range(len(words) + 1)
        for size in sizes
        if size <= end and words[end - size : end] in index
    ]


def reference_contamination(text: str | None, index: dict[tuple, set]) -> tuple:
    words = normalize_words(text)
    matches = find_ngram_matches(words, index)
    n_hit = len({pos for end, size, _ in matches for pos in range(end - size, end)})
    item_ids = sorted(
        {str(item) for *_, item_ids in matches for item in item_ids if item is not None}
    )
    return len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(words)


def make_items_df(spark, items: list[tuple]):
    ids, texts = zip(*items) if items else ((), ())
    columns = {
        "item_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 6])
def test_automaton_matches_brute_force_ngram_search(vocabulary):
    rng = random.Random(vocabulary)
    for _ in range(200):
        ngram_size = rng.randint(1, 6)
        items = [
            (n, rng.choices(range(vocabulary), k=rng.randrange(12))) for n in range(5)
        ]
        words = tuple(rng.choices(range(vocabulary + 1), k=60))
        matches = WindowAutomaton(items, ngram_size).windows_in(words)
        assert sorted(
            (end, size, ids) for end, size, _, ids in matches
        ) == find_ngram_matches(words, build_ngram_index(items, ngram_size))


@pytest.mark.parametrize(
    "limits", [{}, {"part_bytes": 900}, {"part_bytes": 900, "matcher_bytes": 1}]
)
def test_matches_reference_with_single_or_multiple_automata(spark, limits):
    texts = [*make_near_duplicate_texts(3, 150, 300, 60), *EDGE_CASE_TEXTS]
    items = [
        *enumerate(texts[5:60:5], 3),
        (3, texts[5]),
        (None, "SAME, text"),
        (1, None),
        (2, "?"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "n_hit"
    )
    rows = records(decontaminate(documents, make_items_df(spark, items), **limits))
    assert len(rows) == len(texts)
    assert_conflicting_columns_preserved(rows)
    index = build_ngram_index(
        [(item_id, normalize_words(text)) for item_id, text in items], 13
    )
    for row in rows:
        actual = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
        assert actual == reference_contamination(row["text"], index)
        assert len(normalize_words(row["clean_text"])) == row["n_words"] - row["n_hit"]


def test_matches_reference_with_varied_item_lengths_and_small_vocabulary(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(300)]
    items = [(n, " ".join(rng.choices("abcd", k=3 + n % 12))) for n in range(60)]
    documents = make_documents_df(spark, [*enumerate(texts)])
    rows = records(
        decontaminate(
            documents, make_items_df(spark, items), window_words=7, part_bytes=300
        )
    )
    index = build_ngram_index(
        [(item_id, normalize_words(text)) for item_id, text in items], 7
    )
    for row in rows:
        actual = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
        assert actual == reference_contamination(row["text"], index)


def test_automata_share_one_scan_and_clean_texts_are_not_shuffled(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_documents, text_bytes = 4000, 990
    text = F.expr(
        "array_join(transform(sequence(1, 30), n -> md5(concat(id, ':', n))), ' ')"
    )
    documents = materialize(
        spark.range(n_documents, numPartitions=2).withColumn("text", text)
    )
    items = materialize(documents.where("id < 12").withColumnRenamed("id", "item_id"))

    def profile_decontamination(**limits):
        return measure_task_metrics(
            spark, tmp_path, lambda: decontaminate(documents, items, **limits)
        )

    assert profile_decontamination(part_bytes=3000).records_read < 1.1 * n_documents
    assert (
        profile_decontamination(part_bytes=6000, matcher_bytes=1).bytes_shuffled
        < n_documents * text_bytes / 20
    )


def test_removes_matched_spans_and_flags_by_coverage_threshold(spark):
    texts = [
        "Él dijo: One, TWO three four! y" + " pad" * n_padding for n_padding in (73, 74)
    ]
    documents = make_documents_df(spark, [*enumerate(texts)])
    items = [(1, "one two three four five")]
    rows = records(
        decontaminate(documents, make_items_df(spark, items), window_words=3)
    )
    assert [row["contaminated"] for row in rows] == [True, False]
    assert rows[0]["hit_spans"] == [{"start": 9, "end": 28}]
    assert rows[0]["clean_text"].startswith("Él dijo: y pad")
    assert rows[0]["longest_match"] == 4


def test_empty_benchmark_produces_no_matches(spark):
    [row] = records(
        decontaminate(make_documents_df(spark, [(1, "a b")]), make_items_df(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["clean_text"]) == (2, 0, "a b")


def test_decontamination_query_matches_reference(
    spark, sample_folder, sample_documents
):
    items = pq.read_table(f"{sample_folder}/benchmark.parquet").to_pylist()
    index = build_ngram_index(
        [(item["item_id"], normalize_words(item["text"])) for item in items], 13
    )
    rows = {
        row[0]: row[1:]
        for row in queries.decontamination(spark, sample_folder).collect()
    }
    assert any(row[-1] for row in rows.values())
    for document in sample_documents:
        n_words, n_hit, item_ids, is_contaminated = reference_contamination(
            document["text"], index
        )
        digest = sha256(",".join(item_ids))
        assert rows[document["doc_id"]] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            is_contaminated,
        )
