"""Five-stage pipeline that turns raw documents into token ids.

Each stage takes the session, the previous stage's output and the folder of input tables. All but
the last return `DOCUMENT_COLUMNS` and drop any other column. Nulls, duplicate rows and ties are
handled as documented by each stage's operator, and empty input gives empty output. Every stage
loads each text in full on a single worker, which needs about 50 times the text's size in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm import bpe
from chartmill.llm.decontamination import decontaminate
from chartmill.llm.jaccard_join import drop_near_duplicates
from chartmill.llm.language_id import identify_languages
from chartmill.llm.language_model import LanguageModel
from chartmill.llm.line_dedup import remove_repeated_lines
from chartmill.llm.queries import ENCODING_RANKS_FILE, read_table, get_tokenizer_path
from chartmill.llm.workers import prepare_workers, materialize_and_clean_shuffles
from chartmill.scratch import create_temp_folder, short_lived_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a language labelled in the input `documents` table.

    Texts that are null, empty, have no letters or tie between languages are dropped. Duplicate rows
    are kept or dropped together. A null `lang` is filled in; an existing value is preserved.
    """
    model = LanguageModel.train(read_table(spark, sf_dir, "documents"))
    identified = identify_languages(
        docs.select(DOCUMENT_COLUMNS), model, address_column="source"
    )
    accepted = identified.where("accepted").withColumn(
        "lang", F.coalesce("lang", "language")
    )
    return accepted.select(DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that become blank.

    Null and empty texts are unchanged. Duplicate rows count as one document; null ids sort last.
    """
    deduplicated = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    is_changed = F.col("n_removed_chunks") > 0
    remaining = deduplicated.where(~is_changed | F.col("kept_text").rlike(r"\S"))
    return _update_text(remaining, is_changed, "kept_text")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match at 80% Jaccard similarity of their five-word shingles. Null and blank texts
    match nothing and are kept. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and remove benchmark passages from the rest.

    Null and empty texts are unchanged, and duplicate rows are treated identically.
    """
    flagged = decontaminate(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _update_text(
        flagged.where(~F.col("contaminated")), F.col("n_hit") > 0, "clean_text"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with token ids, and flag whether they decode back to that text.

    A null or empty text has no token ids, and duplicate rows are each encoded.
    """
    vocabulary = bpe.Vocabulary.read(get_tokenizer_path(ENCODING_RANKS_FILE))
    return bpe.encode_and_verify(docs.select(DOCUMENT_COLUMNS), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "decodes_exactly",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", remove_test_items),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared folder.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    # The package shipped to the executors must outlive the first stage's scratch tables.
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_temp_folder(spark)
        with short_lived_scratch():
            docs = materialize_and_clean_shuffles(
                stage(spark, docs, sf_dir), folder.location
            )
        if previous_folder is not None:
            previous_folder.discard()
        previous_folder = folder
    return docs


def _update_text(
    docs: DataFrame, is_changed: Column, new_text_column: str
) -> DataFrame:
    """Update `text` and `n_chars` from `new_text_column` in rows where `is_changed` is true."""
    replacements = {
        "text": F.when(is_changed, F.col(new_text_column)).otherwise(F.col("text")),
        "n_chars": F.when(is_changed, F.length(new_text_column)).otherwise(
            F.col("n_chars")
        ),
    }
    return docs.withColumns(replacements).select(DOCUMENT_COLUMNS)
