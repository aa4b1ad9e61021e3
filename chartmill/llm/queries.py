"""Predefined jobs that each apply one operator, with production settings, to a full input table.

Every job takes a Spark session and a folder of Parquet tables: `documents`, `pages`, `benchmark`,
`embeddings` and `conversations`. Tokenizer files are read from `tokenizer_dir` or `$TOKENIZER_DIR`.
Text and list outputs are reported as SHA-256 digests so that runs are cheap to compare. `sql/`
contains DuckDB reference queries for some jobs, and the tests check the jobs against them.
"""

import hashlib
import os
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm import bpe
from chartmill.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from chartmill.llm.decontamination import decontaminate
from chartmill.llm.digests import EMPTY_SHA256, sha256_by_key
from chartmill.llm.embedding_dedup import find_embedding_duplicates
from chartmill.llm.html_extraction import extract_main_text
from chartmill.llm.jaccard_join import find_near_duplicates
from chartmill.llm.language_id import declared_language, identify_languages
from chartmill.llm.language_model import LanguageModel
from chartmill.llm.line_dedup import remove_repeated_lines
from chartmill.llm.prefix_trie import PrefixTrie, build_prefix_trie
from chartmill.llm.secret_scan import SECRET_KINDS, scan_secrets
from chartmill.llm.substring_dedup import remove_repeated_passages
from chartmill.llm.token_counts import count_tokens
from chartmill.llm.top_k_search import top_k_by_inner_product
from chartmill.scratch import materialize

COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
QUERY_SAMPLE_INTERVAL = 100

_STRETCH_BITS = 14


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet input table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    documents = read_table(spark, folder, "documents")
    counts = count_tokens(
        documents, get_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, and spans for all secrets.

    Spans are formatted as `kind:start:end`. For encoded secrets, `kind` is prefixed with `decoded_`.
    """

    def format_spans(secrets: Column) -> Column:
        def format_span(secret: Column) -> Column:
            prefix = F.when(F.size(secret["encodings"]) > 0, "decoded_").otherwise("")
            kind = F.concat(prefix, secret["kind"])
            return F.concat_ws(":", kind, secret["start"], secret["end"])

        return F.array_join(F.transform(secrets, format_span), ",")

    def count_plaintext_secrets(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["encodings"]) == 0
    )
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_plaintext_secrets(kind).alias(f"n_{kind}") for kind in SECRET_KINDS],
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(plaintext_secrets)).cast("long").alias("n_decoded"),
        "fully_decoded",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and each page's main text, and flag accepted results.

    Each row has either a `doc_id` or a `page_id`. Pages use their URL and declared language as
    extra signals, and documents use their source. The text model is trained on the documents'
    `lang` labels.
    """
    documents = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages")
    pages = pages.withColumn("declared", declared_language(F.col("html")))
    texts = documents.select(
        "doc_id", "text", F.col("source").alias("url")
    ).unionByName(
        materialize(
            extract_main_text(pages).select("page_id", "text", "url", "declared")
        ),
        allowMissingColumns=True,
    )
    model = LanguageModel.train(documents)
    predictions = identify_languages(
        texts, model, address_column="url", declared_column="declared", keep_text=False
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(
        get_tokenizer_path(ENCODING_RANKS_FILE, tokenizer_dir)
    )
    encoded = bpe.encode(read_table(spark, folder, "documents"), vocabulary)

    @F.arrow_udf("string")
    def little_endian_sha256(id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(id_lists.values, dtype="<u4")
        offsets = id_lists.offsets.to_pylist()
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(digests, pa.string())

    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        little_endian_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and kept-text digest."""
    documents = read_table(spark, folder, "documents")
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and contamination flag."""
    documents, benchmark_items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontaminate(documents, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page and report its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate component and link count.

    Documents are linked when their four-word shingles have a Jaccard similarity of at least 85%.
    """
    documents = read_table(spark, folder, "documents")
    components = find_near_duplicates(documents, shingle_words=4, min_percent=85)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select(
        "doc_id",
        F.col("kept_text").alias("text"),
        "n_removed_chunks",
        "n_removed_lines",
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's duplicate component and links within its label, and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, find the top ten others by inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_k_by_inner_product(
        embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def conversation_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair and a digest of the repaired turns."""
    return build_repair_report(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Report every distinct conversation prefix and the prefix-cache savings in its subtree."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, folder, "conversations"))
    )


def build_repair_report(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per repaired conversation, with a digest of its turns as `role:text` lines.

    Any `conv_id` in `expected` that has no turns is also included, with zero counts.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    transcript = F.array_join(lines, "\n")
    unsplit_report = segments.where(~F.col("is_split")).select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2(transcript, 256).alias("repaired_sha256"),
    )
    split_segments = segments.where("is_split").withColumn(
        "conversation", F.struct("conv_id")
    )
    audits = F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"]
    totals = split_segments.groupBy("conversation").agg(
        *map(F.try_sum, COUNT_COLUMNS), F.array_join(audits, "")
    )
    transcript_or_null = F.when(F.size("turns") > 0, transcript)
    digests = sha256_by_key(
        split_segments, ["conversation"], "piece", transcript_or_null, "\n"
    )
    split_report = totals.join(digests, "conversation")
    report = unsplit_report.union(
        split_report.withColumn("conversation", F.col("conversation.conv_id"))
    )
    if expected is None:
        return report
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": EMPTY_SHA256,
    }
    expected_ids = expected.select("conv_id").dropna().distinct()
    return report.join(expected_ids, "conv_id", "full").fillna(defaults)


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes, each with a digest of the ids of the conversations that end there."""
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    )
    # Group by id range so a heavily duplicated conversation's ids are sorted and serialized in parallel.
    id_range = F.shiftright("member", _STRETCH_BITS).alias("stretch")
    ids_by_range = trie.ends.groupBy("name", id_range).agg(joined_ids.alias("ids"))
    end_digests = sha256_by_key(ids_by_range, ["name"], "stretch", F.col("ids"), ",")
    return (
        trie.nodes.join(end_digests, "name", "left")
        .withColumn("ends_sha256", F.coalesce("sha256", F.lit(EMPTY_SHA256)))
        .drop("name", "tour_enter", "tour_exit", "sha256")
    )


JOBS = (
    token_counts,
    secret_scan,
    language_id,
    bpe_round_trip,
    substring_dedup,
    decontamination,
    html_extraction,
    jaccard_join,
    line_dedup,
    embedding_dedup,
    top_k_search,
    conversation_repair,
    conversation_trie,
)


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference SQL query, or None if the job has no SQL equivalent."""
    sql_path = files(__package__) / "sql" / f"{job_name}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
