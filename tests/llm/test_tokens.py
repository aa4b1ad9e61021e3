"""Tests for token counting and BPE against the reference tokenizer libraries."""

import base64
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from chartmill.llm import bpe, pretokens, queries
from chartmill.llm.token_counts import LengthTable, count_tokens, build_length_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    records,
    sha256,
    with_conflicting_columns,
)


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    parts = [*"'''sstrevmld   \n\t1.é", " ", "日", "🎵", "'ll", "the"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return queries.get_tokenizer_path(queries.COUNTING_TOKENIZER_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    content = Path(
        queries.get_tokenizer_path(queries.ENCODING_RANKS_FILE, tokenizer_dir)
    ).read_bytes()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    settings = {
        "pat_str": pretokens.PRETOKEN_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **settings).encode_ordinary


def test_pretokenization_matches_regex():
    classes = pretokens.character_classes(
        lambda pattern, text: "".join(regex.findall(pattern, text))
    )
    texts = [*make_random_texts(5000), *filter(None, EDGE_CASE_TEXTS), "", "'"]
    pieces, offsets = pretokens.split(pa.array(texts), classes)
    actual = [piece.decode() for piece in pieces.dictionary_decode().to_pylist()]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert actual[start:end] == regex.findall(pretokens.PRETOKEN_PATTERN, text)


def test_length_table_has_no_false_positives():
    keys = [b"%d" % n for n in range(999)] + [b"a", b"a\x00", b"fifteen letters"]
    lengths = np.arange(len(keys)) % 9 + 1
    table = LengthTable.of(pa.array(keys), lengths)
    missing_keys = [b"a\x00\x00", b"fifteen letters!", b"fifteen letter", b"1000"]
    assert table.look_up(pa.array(keys + missing_keys)).tolist() == [
        *lengths,
        0,
        0,
        0,
        0,
    ]


def test_length_table_contains_most_frequent_pretokens(spark, tokenizer_file):
    documents_df = make_documents_df(
        spark, [(1, " qzx qzx qzx the"), (2, " the rare")] * 6
    )
    table = build_length_table(
        documents_df.repartition(12), tokenizer_file, max_entries=2
    )
    length = len(Tokenizer.from_file(tokenizer_file).encode(" qzx"))
    assert table.look_up(pa.array([b" qzx", b" the", b" rare"])).tolist() == [
        length,
        1,
        0,
    ]


def test_token_counts_match_reference_on_edge_cases(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = EDGE_CASE_TEXTS + make_random_texts(500)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "N_TOKENS"
    )
    rows = records(count_tokens(documents_df, tokenizer_file))
    assert len(rows) == len(texts)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        text = row["text"] or ""
        assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False))
        assert row["n_bytes"] == len(text.encode())


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), f"{tokenizer_dir}/word_bpe_49k.json")


def test_token_counts_job_matches_reference(
    spark, sample_folder, sample_documents, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = {d["doc_id"]: len(tokenizer.encode(d["text"])) for d in sample_documents}
    rows = records(queries.token_counts(spark, sample_folder))
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 1024) for row in rows)


@pytest.mark.parametrize("seed", range(4))
def test_bpe_merges_follow_arbitrary_ranks_and_break_ties_leftmost(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    pieces = [
        bytes(rng.choices(b"aab", k=size))
        for size in [*range(1, 70), 256, 257, 999] * 3
    ]
    encode = make_tiktoken_encoder(ranks)
    actual = bpe.encode_pieces(
        pa.array(pieces, pa.large_binary()), bpe.Vocabulary.of(ranks)
    )
    assert actual.to_pylist() == [encode(piece.decode()) for piece in pieces]


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    vocabulary = bpe.Vocabulary.of(ranks)
    encode = make_tiktoken_encoder(ranks)
    texts = EDGE_CASE_TEXTS + make_random_texts(500)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(7, text) for text in texts]), "decoded"
    )
    rows = records(bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary))
    assert len(rows) == len(texts)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row["token_ids"] == encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_unknown_ids_decode_to_null(spark, ranks):
    token_ids = [[ranks[b"a"], ranks[b"b"]], None, [], [None], [-1], [10**6, 0]]
    df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(token_ids, pa.list_(pa.int32()))})
    )
    decoded = records(bpe.decode(df.coalesce(1), bpe.Vocabulary.of(ranks)))
    assert [row["decoded"] for row in decoded] == [b"ab", None, b"", None, None, None]


def test_bpe_round_trip_job_matches_tiktoken(
    spark, sample_folder, sample_documents, ranks
):
    encode = make_tiktoken_encoder(ranks)
    rows = {
        row["doc_id"]: row
        for row in records(queries.bpe_round_trip(spark, sample_folder))
    }
    for document in sample_documents:
        ids = encode(document["text"])
        assert rows.pop(document["doc_id"]) == {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)),
            "decoded_sha256": sha256(document["text"]),
        }
    assert not rows
