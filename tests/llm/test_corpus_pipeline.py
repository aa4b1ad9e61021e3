"""Test the pipeline on a synthetic corpus with a case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartmill.llm import queries
from chartmill.llm.workers import prepare_workers
from chartmill.scratch import CHECKPOINT_DIR_KEY, materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    with_conflicting_columns,
)


def make_prose(seed: int, n_words: int, words_per_line: int = 10**6) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ka", "lo", "mi", "su", "te"], k=4))
        for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) for start in line_starts
    )


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    benchmark_text = make_prose(100, 15)
    boilerplate = make_prose(101, 120, 6)
    texts = {
        1: make_prose(1, 200),
        2: "1234 5678",
        3: None,
        4: f"{make_prose(4, 300)}\n{boilerplate}",
        5: f"{make_prose(5, 300)}\n{boilerplate}",
        6: f"{make_prose(4, 300)}\n{boilerplate}",
        7: make_prose(1, 200) + " kakakaka",
        8: f"{make_prose(8, 20)} {benchmark_text}",
        9: f"{make_prose(9, 20_000)} {benchmark_text}",
        None: make_prose(10, 50),
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    rows[4]["lang"] = None
    schema = pa.Table.from_pylist([{**rows[0], "source": ""}]).schema
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs, before, effects = (
        queries.read_table(spark, str(tmp_path), "documents"),
        texts,
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, with_conflicting_columns(docs, "accepted"), str(tmp_path))
        )
        assert (
            docs.toArrow().schema.types == schema.types and docs.columns == schema.names
        )
        after = {row["doc_id"]: row["text"] for row in records(docs)}
        changed_ids = {doc_id for doc_id in after if after[doc_id] != before[doc_id]}
        effects[name], before = (before.keys() - after.keys(), changed_ids), after
    assert effects == {
        "language_id": ({2, 3}, set()),
        "line_dedup": ({6}, {5}),
        "jaccard_join": ({7}, set()),
        "decontamination": ({8}, {9}),
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["lang"] == "xx"
        for row in records(docs)
    )

    encoded = records(corpus_pipeline.encode_tokens(spark, docs, str(tmp_path)))
    assert sorted(str(row["doc_id"]) for row in encoded) == ["1", "4", "5", "9", "None"]
    assert all(row["decodes_exactly"] and row["n_tokens"] > 0 for row in encoded)


def test_run_cleans_up_intermediate_outputs(spark, tmp_path):
    benchmark_text = make_prose(100, 15)
    texts = [
        make_prose(1, 200),
        make_prose(1, 200) + " kakakaka",
        None,
        benchmark_text,
        make_prose(5, 90),
    ]
    metadata = {"lang": ["xx"] * 5, "source": ["site"] * 5, "n_chars": [0] * 5}
    documents = pa.table({"doc_id": range(5), "text": texts, **metadata})
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    prepare_workers(spark)
    sql_conf = spark._jsparkSession.sessionState().conf()
    sql_conf.setConfString(CHECKPOINT_DIR_KEY, str(tmp_path / "shared"))
    try:
        encoded = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        sql_conf.unsetConf(CHECKPOINT_DIR_KEY)
    assert len(list((tmp_path / "shared").iterdir())) == 1
    assert {row["doc_id"]: row["decodes_exactly"] for row in records(encoded)} == {
        0: True,
        4: True,
    }


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("line_dedup", []),
        ("jaccard_join", [0, 7]),
        ("decontamination", []),
        ("bpe_round_trip", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, sample_folder, name, lost
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None)]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "kept_text", "n_hit", "token_ids", "decodes_exactly"
    )
    result = records(dict(corpus_pipeline.STAGES)[name](spark, docs, sample_folder))
    assert sorted([row["doc_id"] for row in result] + lost) == sorted(
        doc_id for doc_id, _ in rows
    )
    if name == "bpe_round_trip":
        assert all(row["decodes_exactly"] for row in result)
    else:
        assert all(row["text"] == EDGE_CASE_TEXTS[row["doc_id"]] for row in result)
