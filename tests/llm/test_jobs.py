"""Tests for the built-in jobs: empty inputs, parity with the reference SQL, and the CLI."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartmill.llm import queries
from chartmill.llm.__main__ import main
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def empty_corpus(sample_folder, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in (
        "documents",
        "pages",
        "benchmark",
        "embeddings",
        "conversations",
    ):
        schema = pq.read_schema(f"{sample_folder}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "jaccard_join",
        "embedding_dedup",
        "top_k_search",
        "conversation_trie",
    ],
)
def test_cli_output_matches_reference_sql(spark, sample_folder, tmp_path, name):
    main([name, sample_folder, str(tmp_path / name)])
    expected = run_sql(sample_folder, queries.get_job_sql(name))
    assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)
