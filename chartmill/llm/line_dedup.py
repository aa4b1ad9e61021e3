"""Deduplicate multi-line chunks across a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.arrays import (
    NON_WHITESPACE_MASK,
    Texts,
    Words,
    list_array,
    window_hashes,
)
from chartmill.llm.columns import (
    document_key,
    columns_except,
    sanitize_text,
    unique_column_name,
)
from chartmill.llm.workers import materialize_and_clean_shuffles, with_computed
from chartmill.operators.joining import KeyBloomFilter, salted_join
from chartmill.scratch import materialize, materialize_with_metrics

# By default, duplicate chunks are removed regardless of size.
MIN_CHUNK_BYTES = 0

_NON_NEWLINE_MASK = np.arange(256) != ord("\n")
# A chunk spans bytes start:end. Removing it also removes the trailing line breaks up to `stop`.
_CHUNKS_SCHEMA = (
    "chunks array<struct<hash:long,start:int,end:int,stop:int,n_lines:int>>"
)


def remove_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chunk_bytes: int = MIN_CHUNK_BYTES,
) -> DataFrame:
    """Remove duplicate line chunks, adding `kept_text`, `n_removed_chunks` and `n_removed_lines`.

    Texts are split into content-defined chunks averaging three lines. Each boundary depends only on
    the two lines on either side; see `chunk_lines`. A multi-line chunk is removed if an identical
    chunk occurs earlier in the corpus: in a document with a smaller integer id, or earlier in the
    same document. Single lines and chunks smaller than `min_chunk_bytes` are never removed, and the
    remaining text is preserved byte for byte.

    Only the interior of a repeated block is chunked consistently, because boundaries near its edges
    depend on the surrounding lines. Short blocks, such as two-line headers, and the edges of long
    blocks are therefore only partially deduplicated. In a sample of 10,000 documents, 40% of the
    lines in duplicate line pairs were retained, as were 77% of the duplicates of the two most
    common pairs.

    Null text is treated as empty. Ties and null ids are ordered as in `document_key`: rows with the
    same id and text count as one document and get the same result.

    Hashes only identify candidates. Candidates are then grouped by their bytes, so a hash collision
    cannot cause a removal. Both groupings use map-side aggregation, and the join between them is
    salted by document, so a very common chunk does not cause skew. Bloom filters keep non-candidate
    chunks and unchanged documents out of every shuffle.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved, except
    that any column with the same name as an output column is overwritten.
    """
    key_column = unique_column_name(documents, "document")
    removals_column = unique_column_name(documents, "found_chunks")
    keyed_docs = documents.withColumn(key_column, document_key(id_column, text_column))
    content = sanitize_text(text_column).cast("binary")

    def chunk_batch(texts: pa.Array) -> tuple:
        return (chunk_lines(texts, min_chunk_bytes),)

    def chunk_documents(df: DataFrame) -> DataFrame:
        texts = df.select(
            F.col(key_column).alias("document"),
            sanitize_text(text_column).alias("text"),
        )
        return with_computed(texts, F.col("text"), chunk_batch, _CHUNKS_SCHEMA)

    chunks = materialize(
        chunk_documents(keyed_docs).select("document", F.inline("chunks"))
    )
    duplicate_hashes, metrics = materialize_with_metrics(
        chunks.groupBy("hash").count().where(F.col("count") > 1).select("hash"),
        n=F.count("*"),
    )
    # Collect a set so that duplicate rows of a document do not inflate its candidate list.
    chunk_span = F.struct("start", "end", "stop", "n_lines")
    candidates = materialize(
        salted_join(chunks, duplicate_hashes, "hash", "document", "left_semi")
        .groupBy("document")
        .agg(F.collect_set(chunk_span).alias("nominees"))
    )

    candidate_docs = KeyBloomFilter(
        candidates.select("document").toDF(key_column), candidates.count()
    ).likely(keyed_docs)
    chunks_with_content = (
        chunk_documents(candidate_docs)
        .select("document", F.col("text").cast("binary").alias("content"), "chunks")
        .select("document", "content", F.inline("chunks"))
        .withColumn(
            "content", _slice_bytes(F.col("content"), F.col("start"), F.col("end"))
        )
    )
    first_occurrences = (
        KeyBloomFilter(duplicate_hashes, metrics["n"])
        .likely(chunks_with_content)
        .groupBy("content")
        .agg(F.min(F.struct("document", chunk_span.alias("chunk"))).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.chunk").alias("firsts"))
    )
    later_occurrences = F.sort_array(
        F.array_except("nominees", F.coalesce("firsts", F.array()))
    )
    removals = (
        candidates.join(first_occurrences, "document", "left")
        .select("document", later_occurrences)
        .toDF(key_column, removals_column)
    )
    removals = materialize_and_clean_shuffles(
        removals.where(F.size(removals_column) > 0)
    )

    removal_filter = KeyBloomFilter(removals.select(key_column), removals.count())
    removed_chunks = F.coalesce(removals_column, F.array())
    zero = F.lit(0).cast("long")
    output_columns = {
        "kept_text": _remove_chunks(content, removed_chunks),
        "n_removed_chunks": F.size(removed_chunks).cast("long"),
        "n_removed_lines": F.aggregate(
            removed_chunks, zero, lambda acc, chunk: acc + chunk["n_lines"]
        ),
    }
    passthrough_columns = columns_except(documents, output_columns)
    docs_with_removals = removal_filter.likely(keyed_docs).join(
        removals, key_column, "left"
    )
    return docs_with_removals.select(
        *passthrough_columns,
        *[value.alias(name) for name, value in output_columns.items()]
    ).union(
        removal_filter.others(keyed_docs).select(
            *passthrough_columns, sanitize_text(text_column), zero, zero
        )
    )


def chunk_lines(texts: pa.Array, min_bytes: int = MIN_CHUNK_BYTES) -> pa.ListArray:
    """Return each text's multi-line chunks of at least `min_bytes`. Blank lines are not counted.

    A rolling hash is computed over each pair of consecutive line hashes. A boundary is placed
    between two lines at a local minimum: a hash lower than the previous one and no higher than the
    next. Boundaries are never adjacent, so every chunk of a multi-line text has at least two lines.
    """
    content = Texts.of(texts)
    lines = Words.of(content, _NON_NEWLINE_MASK)
    is_non_blank = np.logical_or.reduceat(
        NON_WHITESPACE_MASK[content.data], lines.starts
    )
    starts = lines.starts[is_non_blank]
    ends = lines.ends[is_non_blank]
    lines = Words(content, starts, ends, np.searchsorted(starts, content.offsets))

    line_hashes = lines.hashes()
    rolling_hashes = window_hashes(line_hashes, 2)
    gaps = lines.window_starts(4) + 1
    is_local_min = (rolling_hashes[gaps] < rolling_hashes[gaps - 1]) & (
        rolling_hashes[gaps] <= rolling_hashes[gaps + 1]
    )
    boundaries = np.union1d(gaps[is_local_min] + 1, lines.offsets)
    first_lines = boundaries[:-1]
    last_lines = boundaries[1:] - 1

    text_ends = content.offsets[lines.text_numbers(first_lines) + 1]
    text_starts = content.offsets[lines.text_numbers(first_lines)]
    stops = np.minimum(np.append(starts, len(content.data))[last_lines + 1], text_ends)
    fields = {
        "hash": np.add.reduceat(line_hashes, first_lines).view(np.int64),
        "start": starts[first_lines] - text_starts,
        "end": ends[last_lines] - text_starts,
        "stop": stops - text_starts,
        "n_lines": last_lines - first_lines + 1,
    }
    is_eligible = (last_lines > first_lines) & (
        fields["end"] - fields["start"] >= min_bytes
    )
    chunks = pa.StructArray.from_arrays(
        [field[is_eligible] for field in fields.values()], list(fields)
    )
    return list_array(chunks, np.searchsorted(first_lines[is_eligible], lines.offsets))


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, start + 1, end - start)


def _remove_chunks(content: Column, chunks: Column) -> Column:
    """Return binary `content` as a string without `chunks`, which must be sorted by offset."""

    def join_remaining_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(F.transform(chunks, lambda chunk: chunk["stop"]), 0)
        ends = F.array_append(
            F.transform(chunks, lambda chunk: chunk["start"]), F.length(text_bytes)
        )
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(text_bytes, start, end).cast("string"),
        )
        return F.array_join(segments, "")

    # Bind `content` to a lambda variable so it is evaluated once rather than once per segment.
    return F.transform(F.array(content), join_remaining_segments)[0]
