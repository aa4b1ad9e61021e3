"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartmill.llm import queries
from chartmill.llm.language_id import declared_language, identify_languages
from chartmill.llm.language_model import LanguageModel
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    records,
    with_conflicting_columns,
)

# Symmetric synthetic languages, so a word that appears in both scores an exact tie.
TEXTS = {"de": "taxi " + "kolo lok " * 20, "fr": "taxi " + "mupu pum " * 20}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    labelled = pa.table(
        {"lang": [*TEXTS, None], "text": [*TEXTS.values(), "unlabelled"]}
    )
    return LanguageModel.train(spark.createDataFrame(labelled))


def test_held_out_accuracy(spark, sample_folder):
    documents_df = queries.read_table(spark, sample_folder, "documents")
    # Duplicates share a text prefix, so splitting on its hash avoids train/test leakage.
    held_out = F.hash(F.substring("text", 1, 10)) % 2 == 0
    model = LanguageModel.train(documents_df.where(~held_out), examples_per_language=40)
    rows = records(
        identify_languages(documents_df.where(held_out), model, address_column="source")
    )
    is_correct = [row["accepted"] and row["language"] == row["lang"] for row in rows]
    assert sum(is_correct) > 0.98 * len(rows)


def test_metadata_priors_break_ties_but_do_not_override_unambiguous_text(spark, model):
    background = [
        (TEXTS["fr"], "https://a.one.com/x", "fr"),
        (TEXTS["de"], "b.one.com", None),
    ] * 40
    background += [
        (TEXTS["fr"], "http://www.two.co.uk", None),
        (TEXTS["de"], "three.co.uk", None),
    ] * 40
    expected = {
        ("taxi", None, None): ("de", False),
        ("taxi", "HTTPS://user@A.one.com:80/y", None): ("fr", True),
        ("taxi", "https://b.one.com/y", None): ("de", True),
        ("taxi", "https://new.two.co.uk/", None): ("fr", True),
        ("taxi", "https://unseen.fr/", None): ("fr", True),
        ("taxi", None, "FR"): ("fr", True),
        (TEXTS["de"], "https://a.one.com/z", "fr"): ("de", True),
    }
    table = pa.table(
        list(map(list, zip(*background, *expected))), names=["text", "url", "claim"]
    )
    rows = identify_languages(
        spark.createDataFrame(table), model, "text", "url", "claim"
    ).collect()
    actual = {row[:3]: (row.language, row.accepted) for row in rows}
    assert {case: actual[case] for case in expected} == expected


def brute_force_posteriors(
    model: LanguageModel, rows: list[dict]
) -> list[np.ndarray | None]:
    """Compute each row's posterior with Bayes' rule, using leave-one-out priors."""
    log_likelihoods, coverage = model.score(pa.array([row["text"] for row in rows]))
    weights = [
        np.exp(np.array(scores) - max(scores)) for scores in log_likelihoods.to_pylist()
    ]
    text_probs = {n: w / w.sum() for n, w in enumerate(weights) if coverage[n] >= 0.2}

    def smooth_prior(i: int, level: str, parent_prior: np.ndarray) -> np.ndarray:
        peers = [
            n for n in text_probs if n != i and rows[n].get(level) == rows[i].get(level)
        ]
        return (sum(text_probs[n] for n in peers) + 5 * parent_prior) / (len(peers) + 5)

    def apply_hint(probs: np.ndarray, language: str) -> np.ndarray:
        hint_mask = np.array(model.languages) == language
        return 0.3 * probs + 0.7 * hint_mask if hint_mask.any() else probs

    def compute_posterior(i: int) -> np.ndarray:
        prior = corpus_prior = smooth_prior(i, "corpus", np.full(2, 0.5))
        if rows[i]["host"]:
            prior = apply_hint(corpus_prior, rows[i]["suffix"])
            for level in ("suffix", "domain", "host"):
                prior = smooth_prior(i, level, prior)
        if rows[i]["claim"]:
            prior = (
                prior
                * smooth_prior(i, "claim", apply_hint(corpus_prior, rows[i]["claim"]))
                / corpus_prior
            )
        return prior * text_probs[i] / (prior @ text_probs[i])

    return [compute_posterior(i) if i in text_probs else None for i in range(len(rows))]


@pytest.mark.parametrize("settings", [{"keep_text": False}, {"broadcast_bytes": 1200}])
def test_posteriors_match_brute_force(spark, model, settings):
    rng, rows = random.Random(6), []
    for row_index in range(200):
        suffix = rng.choice(["com", "de", "fr"])
        domain = f"site{rng.randrange(3)}.{suffix}"
        url_parts = {
            "host": f"{rng.choice('aaab')}.{domain}",
            "domain": domain,
            "suffix": suffix,
        }
        text = " ".join(
            rng.choices(["taxi", "taxi", "lok", "pum", "42"], k=rng.randrange(4))
        )
        declared_lang = rng.choice([None, None, "de", "fr", "xx"])
        url_parts = url_parts if row_index % 4 else dict.fromkeys(url_parts)
        rows.append(
            {"number": row_index, "text": text, "claim": declared_lang, **url_parts}
        )
    documents_df = spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)
    actual = records(
        identify_languages(documents_df, model, "text", "host", "claim", **settings)
    )
    actual.sort(key=lambda row: row["number"])
    for row, posterior in zip(actual, brute_force_posteriors(model, rows), strict=True):
        assert ("text" in row) == settings.get("keep_text", True)
        if posterior is None:
            assert (row["language"], row["confidence"]) == (None, 0)
        else:
            predicted_prob = posterior[model.languages.index(row["language"])]
            assert [row["confidence"], predicted_prob] == pytest.approx(
                [posterior.max()] * 2
            )


def test_rejects_unidentifiable_text_and_non_target_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 34 = 46",
        "Совсем другой язык",
        *[TEXTS["fr"] * 500] * 2,
        TEXTS["de"],
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts)]), "language", "posterior"
    )
    rows = sorted(
        records(identify_languages(documents_df, model, wanted=["fr"])), key=str
    )
    assert_conflicting_columns_preserved(rows)
    assert [
        (row["language"], round(row["confidence"]), row["accepted"]) for row in rows
    ] == [
        *[(None, 0, False)] * 4,
        *[("fr", 1, True)] * 2,
        ("de", 1, False),
    ]


def test_model_without_languages_rejects_all_rows(spark):
    documents_df = make_documents_df(spark, [(1, "text")]).withColumn(
        "lang", F.lit(None)
    )
    [row] = identify_languages(
        documents_df, LanguageModel.train(documents_df)
    ).collect()
    assert (row.language, row.accepted) == (None, False)


def test_parses_declared_language_from_html(spark):
    pages = {
        "<HTML dir=ltr LANG='pt-BR'>": "pt",
        "<html xml:lang=de>": "de",
        '<html><meta http-equiv="Content-Language" content="fr"><p lang="es">': "fr",
        '<html lang="english">': None,
        None: None,
    }
    pages_df = spark.createDataFrame(pa.table({"html": list(pages)}))
    assert (
        dict(pages_df.select("html", declared_language(F.col("html"))).collect())
        == pages
    )


def test_language_id_job_covers_documents_and_pages(
    spark, sample_folder, sample_documents
):
    rows = records(queries.language_id(spark, sample_folder))
    pages = records(queries.read_table(spark, sample_folder, "pages"))
    expected = {
        (document["doc_id"], None): document["lang"] for document in sample_documents
    }
    expected |= {(None, page["page_id"]): page["url"].split("/")[3] for page in pages}
    assert len(rows) == len(expected)
    is_correct = [
        row["language"] == expected[row["doc_id"], row["page_id"]] for row in rows
    ]
    assert sum(is_correct) > 0.99 * len(rows)
