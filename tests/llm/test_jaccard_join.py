"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from chartmill.llm import exchange, jaccard_join, queries
from chartmill.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from chartmill.llm.tiles import tile_links
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    brute_force_components,
    make_documents_df,
    make_near_duplicate_texts,
    records,
    with_conflicting_columns,
    words_of,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    rows: list[tuple], shingle_words: int, min_percent: int
) -> Counter:
    ids, shingle_sets = [key for key, _ in rows], []
    for _, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + shingle_words]) for start in starts}
        )

    def is_similar(a: int, b: int) -> bool:
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if not min_size or 100 * min_size < min_percent * max_size:
            return False
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return 100 * overlap >= min_percent * (min_size + max_size - overlap)

    components = brute_force_components(ids, is_similar)
    return Counter(
        (key, len(shingles), min_id, n)
        for key, shingles, (n, min_id) in zip(ids, shingle_sets, components)
    )


@pytest.mark.parametrize(
    ("vocabulary", "width", "percent", "block_shingles"),
    [(500, 4, 85, 2**17), (3, 5, 80, 1024), (40, 1, 50, 2048)],
)
def test_matches_brute_force(spark, vocabulary, width, percent, block_shingles):
    rows = [
        *enumerate(
            [
                *make_near_duplicate_texts(percent, 250, vocabulary, 120),
                *EDGE_CASE_TEXTS,
            ],
            -5,
        )
    ]
    rows += [(None, rows[9][1] + " flood")] * 150
    rows += [
        rows[7],
        (None, rows[8][1]),
        (None, "alone"),
        (3, "SAME text twice"),
        (None, None),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "size", "n_links"
    )
    settings = {"shard_bytes": 9000, "block_shingles": block_shingles}
    result_df = find_near_duplicates(
        documents_df, shingle_words=width, min_percent=percent, **settings
    )
    actual = records(result_df)
    assert_conflicting_columns_preserved(actual)
    assert Counter(
        map(itemgetter(*RESULT_COLUMNS), actual)
    ) == brute_force_jaccard_join(rows, width, percent)


def test_relayed_exchange_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_DIRECT_PARTIES", 1)
    rows = [
        *enumerate([*make_near_duplicate_texts(1, 250, 500, 120), *EDGE_CASE_TEXTS])
    ]
    actual = records(
        find_near_duplicates(make_documents_df(spark, rows), shard_bytes=4000)
    )
    assert Counter(
        map(itemgetter(*RESULT_COLUMNS), actual)
    ) == brute_force_jaccard_join(rows, 5, 80)


def make_near_duplicates(prefix: str, n_copies: int) -> list[str]:
    """Return distinct variants of a 120-word text, each with two words omitted."""
    omitted_pairs = random.Random(prefix).sample(
        list(combinations(range(120), 2)), n_copies
    )
    return [
        " ".join(f"{prefix}{n}" for n in range(120) if n not in pair)
        for pair in omitted_pairs
    ]


@pytest.mark.parametrize(("vocabulary", "width", "percent"), [(40, 1, 50), (3, 5, 80)])
def test_components_are_unchanged_without_link_counts(
    spark, vocabulary, width, percent
):
    texts = [
        *make_near_duplicate_texts(percent, 250, vocabulary, 120),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(
            [*texts, *make_near_duplicates("a", 150), *make_near_duplicates("b", 40)]
        )
    ]
    rows += [rows[-1], (None, rows[-2][1])]
    settings = {"block_shingles": 4096, "count_links": False}
    documents_df = make_documents_df(spark, rows)
    result_df = find_near_duplicates(
        documents_df, shingle_words=width, min_percent=percent, **settings
    )
    assert "n_links" not in result_df.columns
    expected = Counter(
        row[:-1] for row in brute_force_jaccard_join(rows, width, percent).elements()
    )
    assert (
        Counter(map(itemgetter(*RESULT_COLUMNS[:-1]), records(result_df))) == expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_isolated_group_is_linked_across_blocks(spark, count_links):
    body = [f"b{n}" for n in range(10)]
    common = [f"c{n}" for n in range(100)]
    # Near-duplicates, then three texts that each match only one of them, and one with no match.
    tails = [[*common[:19], common[20 + n]] for n in range(60)]
    tails += [
        [*common[:16], common[20 + n], *common[80 + 3 * n : 83 + 3 * n]]
        for n in range(3)
    ]
    tails += [common[80:]]
    # Fillers match nothing, but make the body shingles the rarest and therefore the only prefix.
    fillers = [common + [f"u{n}_{k}" for k in range(50)] for n in range(200)]
    rows = [*enumerate(map(" ".join, [body + tail for tail in tails] + fillers))]
    settings = {"shingle_words": 1, "block_shingles": 4096, "count_links": count_links}
    actual = records(find_near_duplicates(make_documents_df(spark, rows), **settings))
    columns = RESULT_COLUMNS if count_links else RESULT_COLUMNS[:-1]
    expected = Counter(
        row[: len(columns)] for row in brute_force_jaccard_join(rows, 1, 80).elements()
    )
    assert sum(row["component_id"] == 0 for row in actual) == 63
    assert Counter(map(itemgetter(*columns), actual)) == expected


def test_tile_count_is_linear_in_blocks_for_large_component(spark, monkeypatch):
    tile_counts = []

    def spy_tile_links(items, tiles, compare):
        tile_counts.append(tiles.count())
        return tile_links(items, tiles, compare)

    monkeypatch.setattr(jaccard_join, "tile_links", spy_tile_links)
    # Each block holds 16 documents, so comparing all pairs of 200 blocks would take 20,100 tiles.
    documents_df = make_documents_df(
        spark, [*enumerate(make_near_duplicates("a", 3200))]
    )
    result_df = find_near_duplicates(
        documents_df, shingle_words=2, block_shingles=4096, count_links=False
    )
    assert result_df.groupBy("component_id").count().collect() == [(0, 3200)]
    assert sum(tile_counts) < 5 * 200


def test_threshold_is_inclusive_and_one_row_is_kept_per_component(spark):
    words = [f"w{n}" for n in range(20)]
    # Unigram Jaccard is 8/10 for docs 9 and 5 and 10/12 for 5 and 7; doc 1 is below the threshold.
    texts = {9: words[:8], 5: words[:10], 7: words[:12], 1: words[:16]}
    rows = [(key, " ".join(text)) for key, text in texts.items()] * 2 + [
        (2, None),
        (3, None),
    ]
    tags = F.create_map(F.lit("maps"), F.lit("cannot be sorted"))
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "tags", tags
    )
    deduplicated = records(drop_near_duplicates(documents_df, shingle_words=1))
    assert sorted(row["doc_id"] for row in deduplicated) == [1, 2, 3, 5]
    assert list(deduplicated[0]) == documents_df.columns
    assert_conflicting_columns_preserved(deduplicated)


def test_jaccard_join_job_matches_brute_force(spark, sample_folder, sample_documents):
    rows = [(document["doc_id"], document["text"]) for document in sample_documents]
    result_df = queries.jaccard_join(spark, sample_folder)
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        rows, 4, 85
    )
