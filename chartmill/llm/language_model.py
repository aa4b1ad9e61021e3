"""A naive Bayes model that scores texts per language using the byte trigrams of their words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.arrays import Texts, list_array
from chartmill.llm.columns import column, sanitize_text
from chartmill.llm.workers import prepare_workers, slice_by_bytes

EXAMPLES_PER_LANGUAGE = 2000
# Trigrams are hashed into 2**SLOT_BITS slots, so the model uses 0.5 MB per language, 128 MB at most.
SLOT_BITS, MAX_LANGUAGES = 17, 256
# Fraction of a language's trigrams assumed to come from any language, e.g. in quotations.
SMOOTHING_WEIGHT = 0.02

# Digits, punctuation and whitespace carry little language signal, so they are mapped to spaces.
_SPACE_BYTE = ord(" ")
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of each trigram slot, with a mask of the slots seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    seen: np.ndarray

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    ) -> "LanguageModel":
        """Train on the trigram counts of about `examples_per_language` full texts per label.

        Examples are sampled deterministically by text hash. Rows with a null label are skipped.
        """
        prepare_workers(labelled_df.sparkSession)
        label = column(label_column).cast("string")
        examples_df = labelled_df.where(label.isNotNull()).select(
            label.alias("label"), sanitize_text(text_column).alias("text")
        )
        label_counts = dict(
            examples_df.groupBy("label").count().take(MAX_LANGUAGES + 1)
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} holds more than {MAX_LANGUAGES} languages."
            )
        languages = sorted(label_counts)
        trigram_counts = np.zeros((len(languages), 2**SLOT_BITS))
        if languages:
            language_idx = F.array_position(F.lit(languages), F.col("label")) - 1
            sample_fractions = F.lit(
                [
                    examples_per_language / label_counts[language]
                    for language in languages
                ]
            )
            is_sampled = (
                F.pmod(F.xxhash64("text"), F.lit(2**40))
                < sample_fractions[language_idx] * 2**40
            )
            cell_counts = (
                examples_df.where(is_sampled)
                .select(language_idx, "text")
                .mapInArrow(_count_trigrams, "cell long, count long")
                .groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            trigram_counts.flat[cell_counts["cell"].to_numpy()] = cell_counts[
                "count"
            ].to_numpy()

        language_probs = trigram_counts / np.maximum(
            trigram_counts.sum(axis=1, keepdims=True), 1
        )
        pooled_probs = language_probs.sum(axis=0) / max(len(languages), 1)
        smoothed_probs = (1 - SMOOTHING_WEIGHT) * language_probs + SMOOTHING_WEIGHT * (
            pooled_probs + 2.0**-SLOT_BITS
        ) / 2
        return cls(
            languages, np.log(smoothed_probs).astype(np.float32), pooled_probs > 0
        )

    def score(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each full text's log likelihood per language and its fraction of known trigrams."""
        slots, offsets = _hash_trigrams(texts)
        n_trigrams = np.diff(offsets)

        def sum_per_text(slot_values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(texts))
            starts = offsets[:-1][n_trigrams > 0]
            sums[n_trigrams > 0] = np.add.reduceat(
                slot_values.take(slots), starts, dtype=np.float64
            )
            return sums

        # Each byte appears in three trigrams, so divide by 3 to count its evidence only once.
        log_likelihoods = (
            np.array(list(map(sum_per_text, self.log_probabilities))).T.ravel() / 3
        )
        scores_by_text = list_array(
            log_likelihoods, np.arange(len(texts) + 1) * len(self.languages)
        )
        return scores_by_text, sum_per_text(self.seen) / np.maximum(n_trigrams, 1)


def _count_trigrams(batches):
    """Yield trigram counts by language and slot from batches of (language index, text) rows."""
    for language_indices, texts in (batch.columns for batch in batches):
        for chunk in slice_by_bytes(texts):
            slots, offsets = _hash_trigrams(texts[chunk])
            cell_indices = (
                np.repeat(language_indices[chunk].to_numpy(), np.diff(offsets))
                << SLOT_BITS
                | slots
            )
            yield pa.record_batch(
                pc.value_counts(cell_indices).flatten(), names=["cell", "count"]
            )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot of the trigram centred on each letter byte, and per-text offsets into the slots."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    text_buffer = Texts.of(padded)
    letters = text_buffer.data.tobytes().translate(_LETTER_TRANSLATION_TABLE) + b"    "
    starts = np.flatnonzero(np.frombuffer(letters, np.uint8)[1:] != _SPACE_BYTE)
    trigrams = (
        np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))[starts] & 0xFFFFFF
    )
    slots = trigrams * np.uint32(0x9E3779B1) >> (32 - SLOT_BITS)
    return slots.astype(np.int64), np.searchsorted(starts, text_buffer.offsets)
