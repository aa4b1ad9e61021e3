"""Tests that distinct words do not collide in any operator that hashes them."""

import numpy as np
import pyarrow as pa

from chartmill.llm.arrays import Texts, Words
from chartmill.llm.decontamination import decontaminate
from chartmill.llm.jaccard_join import find_near_duplicates
from chartmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_documents_df

# Constructed to collide under a naive hash that simply adds a word's length to its bytes.
COLLIDING_WORDS = ["w\u0779na0p", "bao\uf9f68b"]


def hash_words(words: list[str]) -> np.ndarray:
    return Words.of(Texts.of(pa.array([" ".join(words)]))).hashes()


def test_hash_depends_on_every_byte_and_length():
    runs = ["a" * length for length in range(40)]
    words = {
        prefix + char + suffix for prefix in runs for char in "ab\0" for suffix in runs
    }
    assert len(set(hash_words([*words, *COLLIDING_WORDS]))) == len(words) + 2


def test_hash_is_independent_of_surrounding_words():
    words = ["x" * length for length in range(1, 50)]
    assert hash_words(words).tolist() == hash_words(words[::-1]).tolist()[::-1]


def test_texts_differing_by_collision_prone_word_are_not_duplicates(spark):
    context_words = [f"word{i}" for i in range(19)]
    texts = [
        " ".join([*context_words[:10], word, *context_words[10:]])
        for word in COLLIDING_WORDS
    ]
    documents_df = make_documents_df(spark, [*enumerate(texts)])
    items_df = documents_df.where("doc_id = 0").withColumnRenamed("doc_id", "item_id")
    assert {
        row.n_removed for row in remove_repeated_passages(documents_df).collect()
    } == {0}
    hits_df = decontaminate(documents_df, items_df).select("doc_id", "n_hit")
    assert dict(hits_df.collect()) == {0: 20, 1: 0}
    assert {row.n_links for row in find_near_duplicates(documents_df).collect()} == {0}
