"""Exact token counts for a byte-level BPE tokenizer, computed without shuffling any text.

A text's token count is the sum of the token lengths of its pre-tokens. Each task uses a two-tier
lookup: a broadcast hash table of the corpus's frequent pre-tokens, then a per-worker LRU cache that
falls back to the tokenizer on a miss.
"""

import json
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers

from chartmill.llm import pretokens
from chartmill.llm.arrays import (
    Texts,
    list_array,
    mix64,
    counts_to_offsets,
    pair_hashes,
)
from chartmill.llm.columns import sanitize_text
from chartmill.llm.workers import prepare_workers, slice_by_bytes, with_computed
from chartmill.scratch import materialize

# At 17 bytes per slot and two slots per entry, the table takes 8.5 MB regardless of corpus size.
MAX_TABLE_ENTRIES = 2**18
KEY_BYTES = 15
CACHE_ENTRIES, CACHED_BYTES = 2**17, 64
# Number of summaries merged per task. Each holds at most `MAX_TABLE_ENTRIES` pre-tokens.
FAN_IN = 8
_SUMMARY_SCHEMA = "pre_tokens array<binary>, counts array<long>"


@dataclass(frozen=True)
class LengthTable:
    """An open-addressing hash table mapping pre-tokens of up to `KEY_BYTES` to token lengths.

    Each slot stores the full pre-token packed into two integers, so there are no false positives.
    """

    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct, short pre-tokens, with a load factor of at most 0.5."""
        n_slots = 2 << max(len(pre_tokens) - 1, 0).bit_length()
        table = cls(
            *(np.zeros(n_slots, dtype) for dtype in (np.uint64, np.uint64, np.uint8))
        )
        low, high, slots = table._keys(pre_tokens)
        pending = np.arange(len(pre_tokens))
        while len(pending):
            target_slots, first_indices = np.unique(slots[pending], return_index=True)
            first_indices = first_indices[table.lengths[target_slots] == 0]
            inserted = pending[first_indices]
            table.low[slots[inserted]], table.high[slots[inserted]] = (
                low[inserted],
                high[inserted],
            )
            table.lengths[slots[inserted]] = lengths[inserted]
            pending = np.delete(pending, first_indices)
            slots[pending] = (slots[pending] + 1) % n_slots
        return table

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token length of each pre-token, or 0 if it is not in the table."""
        low, high, slots = self._keys(pre_tokens)
        lengths = np.zeros(len(pre_tokens), dtype=np.int64)
        pending = np.arange(len(pre_tokens))
        while len(pending):
            is_hit = (self.low[slots] == low[pending]) & (
                self.high[slots] == high[pending]
            )
            lengths[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (self.lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.lengths)
        return lengths

    def _keys(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's low word, high word and initial slot. A key's last byte is its size."""
        texts = Texts.of(pre_tokens)
        starts = texts.offsets[:-1]
        sizes = np.minimum(np.diff(texts.offsets), KEY_BYTES + 1)
        low = texts.leading_bytes(starts, sizes)
        high = texts.leading_bytes(starts + 8, np.minimum(sizes, KEY_BYTES) - 8)
        high |= sizes.astype(np.uint64) << np.uint64(56)
        slots = pair_hashes(mix64(low), high) % np.uint64(len(self.lengths))
        return low, high, slots.astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    table: LengthTable | None = None,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching the `tokenizers` library's count for the full text.

    `tokenizer_file` is the JSON file of a byte-level BPE tokenizer and is read on the driver.
    No tokens are added or truncated; a special token's string inside a text counts as that token.
    Null text is treated as empty, and duplicate rows are each counted.

    `table` does not affect the counts. Pass one that `build_length_table` built from an earlier,
    similar corpus to skip the pass that builds it.

    Texts are processed in full regardless of length, and empty input returns no rows. Other columns
    are preserved, but one with the same name as an added column is replaced.
    """
    definition = _read_tokenizer_json(tokenizer_file)
    if table is None:
        table = build_length_table(documents, tokenizer_file, text_column)
    state_bc = documents.sparkSession.sparkContext.broadcast(
        (definition, _build_character_classes(), table)
    )
    special_tokens = [
        token["content"] for token in json.loads(definition)["added_tokens"]
    ]

    def count_batch(texts: pa.Array) -> tuple:
        definition, char_classes, table = state_bc.value
        tokenizer, get_length = _get_cached_tokenizer(definition)
        pre_tokens, offsets = pretokens.split(texts, char_classes)
        lengths = table.look_up(pre_tokens.dictionary)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = list(
            map(get_length, pre_tokens.dictionary.take(misses).to_pylist())
        )
        counts = np.diff(
            counts_to_offsets(lengths[pre_tokens.indices.to_numpy()])[offsets]
        )
        # Special tokens are extracted before pre-tokenization, which changes adjacent pre-tokens.
        for special_token in special_tokens:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                counts[row] = len(
                    tokenizer.encode(texts[row].as_py(), add_special_tokens=False)
                )
        return pc.binary_length(texts), counts

    return with_computed(
        documents,
        sanitize_text(text_column),
        count_batch,
        "n_bytes long, n_tokens long",
    )


def build_length_table(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    max_entries: int = MAX_TABLE_ENTRIES,
) -> LengthTable:
    """Build a lookup table of token lengths for the most frequent pre-tokens in the corpus.

    Each task aggregates its texts into one summary of at most `max_entries` counts. The summaries
    are materialized and tree-reduced in small jobs, so pre-tokens are never shuffled.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    char_classes_bc = spark.sparkContext.broadcast(_build_character_classes())

    def count_pre_tokens(texts: pa.Array) -> pa.Table:
        pre_tokens, _ = pretokens.split(texts, char_classes_bc.value)
        counts = _counts_table(
            pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())
        )
        return counts.filter(
            pc.less_equal(pc.binary_length(pre_tokens.dictionary), KEY_BYTES)
        )

    def summarize_partition(batches):
        counts = (
            count_pre_tokens(batch[0][chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch[0])
        )
        yield _to_summary_batch(_merge_top_counts(counts, max_entries))

    def merge_summaries(batches):
        yield _to_summary_batch(
            _merge_top_counts(map(_merge_partial_counts, batches), max_entries)
        )

    summaries = materialize(
        documents.select(sanitize_text(text_column)).mapInArrow(
            summarize_partition, _SUMMARY_SCHEMA
        )
    )
    while (n_summaries := summaries.count()) > FAN_IN:
        coalesced = summaries.coalesce(math.ceil(n_summaries / FAN_IN))
        summaries = materialize(coalesced.mapInArrow(merge_summaries, _SUMMARY_SCHEMA))
    counts = _merge_top_counts(
        [_merge_partial_counts(summaries.toArrow())], max_entries
    )
    pre_tokens = counts["pre_token"].combine_chunks()
    _, get_length = _get_cached_tokenizer(_read_tokenizer_json(tokenizer_file))
    return LengthTable.of(
        pre_tokens, np.array(list(map(get_length, pre_tokens.to_pylist())))
    )


def _merge_top_counts(partial_counts: Iterable[pa.Table], limit: int) -> pa.Table:
    """Sum partial counts, pruning to the top `limit` whenever over `3 * limit` are buffered."""

    def aggregate_top_counts(tables: list[pa.Table]) -> pa.Table:
        by_pre_token = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        sums = by_pre_token.aggregate([("count", "sum")])
        top_counts = sums.take(np.argsort(-sums["count_sum"].to_numpy())[:limit])
        return _counts_table(top_counts["pre_token"], top_counts["count_sum"])

    buffer = [_counts_table([], [])]
    for counts in partial_counts:
        buffer.append(counts)
        if sum(map(len, buffer)) > 3 * limit:
            buffer = [aggregate_top_counts(buffer)]
    return aggregate_top_counts(buffer)


def _counts_table(pre_tokens, counts) -> pa.Table:
    schema = pa.schema({"pre_token": pa.binary(), "count": pa.int64()})
    return pa.Table.from_arrays([pre_tokens, counts], schema=schema)


def _to_summary_batch(counts: pa.Table) -> pa.RecordBatch:
    list_columns = [
        list_array(values.combine_chunks(), [0, len(values)])
        for values in counts.columns
    ]
    return pa.record_batch(list_columns, names=["pre_tokens", "counts"])


def _merge_partial_counts(summaries: pa.Table | pa.RecordBatch) -> pa.Table:
    return _counts_table(*map(pc.list_flatten, summaries.columns))


def _read_tokenizer_json(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not is_plain_split
    ):
        raise ValueError(
            f"{tokenizer_file} does not split text as a plain byte-level tokenizer."
        )
    return definition


@lru_cache(maxsize=1)
def _build_character_classes() -> np.ndarray:
    def filter_by_class(char_class: str, text: str) -> str:
        return normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(text)

    return pretokens.character_classes(filter_by_class)


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> tuple[Tokenizer, Callable[[bytes], int]]:
    """Return the tokenizer and a memoized pre-token length function, both cached per worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    # Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    byte_to_unicode = [
        0x100 + unprintable.index(b) if b in unprintable else b for b in range(256)
    ]

    def get_length(pre_token: bytes) -> int:
        return len(tokenize(pre_token.decode("latin-1").translate(byte_to_unicode)))

    get_cached_length = lru_cache(maxsize=CACHE_ENTRIES)(get_length)
    return tokenizer, lambda x: (
        get_cached_length(x) if len(x) <= CACHED_BYTES else get_length(x)
    )
