"""Bayesian language identification that combines evidence from the text, markup and URL."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import (
    column,
    columns_except,
    sanitize_text,
    unique_column_name,
)
from chartmill.llm.language_model import LanguageModel
from chartmill.llm.workers import with_computed
from chartmill.operators.combining import BROADCAST_LIMIT_BYTES
from chartmill.operators.joining import join_by_frequency
from chartmill.scratch import materialize

MIN_CONFIDENCE = 0.8
# A text with a lower fraction of known trigrams is not assigned any of the model's languages.
MIN_FAMILIARITY = 0.2
# Pseudo-count, in texts, used to smooth a group's estimate towards its parent group.
SMOOTHING_TEXTS = 5.0
# Assumed accuracy of a declared language or country-code TLD before applying corpus evidence.
INITIAL_DECLARATION_ACCURACY = 0.7
# Country-code TLDs whose sites are mostly in one language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]{0,253})"
# The last two labels of a host, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = r"[^.]*(?:\.(?:ac|com?|edu|gov|net|org)(?=\...$))?(?:\.[^.]*)?$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# Memory overhead of one vote array in a broadcast table, excluding its elements.
_ARRAY_OVERHEAD_BYTES = 48


def declared_language(html: Column) -> Column:
    """Return the language declared in a page's markup, without its region, or null if there is none."""
    declarations = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    return F.lower(F.coalesce(*declarations))


def identify_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    address_column: str | None = None,
    declared_column: str | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    keep_text: bool = True,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add `language`, its posterior probability `confidence`, and `accepted`.

    The posterior is the product of three factors:

    - the likelihood of the full text under `model`;
    - the prior for the text's host, estimated from the host's other texts. It is smoothed
      hierarchically: host towards domain, domain towards TLD, and TLD towards the corpus and the
      TLD's main language. `address_column` may hold a URL or any source name;
    - the likelihood of the declared language, estimated from other texts with that declaration.

    The text therefore dominates when it is long, and the context when it is short. A text is accepted
    if its confidence is at least `min_confidence` and its language is in `wanted` (by default, any).

    A text that is null, empty, has no letters or resembles none of the model's languages gets a null
    language and a confidence of 0 and is not accepted. A null address or declaration is ignored.
    Ties are broken alphabetically by language, and duplicate rows are each counted.

    Texts are scored twice, for the priors and for the result, which is cheaper than materializing
    them. If `keep_text` is false, the text column is dropped and the scores are materialized instead.
    Priors for the most frequent hosts are broadcast, up to `broadcast_bytes`; only rows from the
    remaining hosts are shuffled.

    Texts are never truncated, and an empty input returns no rows. Other columns are preserved, but
    an existing column with the same name as an output column is overwritten.
    """
    spark = documents_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    (
        likelihoods_column,
        familiarity_column,
        context_column,
        evidence_column,
        posterior_column,
    ) = (
        unique_column_name(documents_df, name)
        for name in (
            "log_likelihoods",
            "familiarity",
            "context",
            "evidence",
            "posterior",
        )
    )
    address, declared = (
        F.coalesce(F.lower(column(name)), F.lit("")) if name else F.lit("")
        for name in (address_column, declared_column)
    )
    host = F.regexp_extract(address, _HOST_PATTERN, 1)
    with_context_df = documents_df.withColumn(
        context_column, F.struct(host.alias("host"), declared.alias("declared"))
    )

    def with_scores(df: DataFrame) -> DataFrame:
        text = sanitize_text(text_column)
        schema = f"{likelihoods_column} array<double>, {familiarity_column} double"
        return with_computed(
            df, text, lambda texts: broadcast_model.value.score(texts), schema
        )

    scored_df = with_scores(with_context_df)
    if not keep_text:
        scored_df = materialize(
            scored_df.select(columns_except(scored_df, [text_column]))
        )
    is_identifiable = F.col(familiarity_column) >= MIN_FAMILIARITY
    vote = _softmax(F.col(likelihoods_column))

    n_languages = len(model.languages)
    votes_df = scored_df.select(context_column, F.when(is_identifiable, vote)).toDF(
        "context", "votes"
    )
    priors_df = _aggregate_context_votes(votes_df, n_languages, broadcast_bytes).toDF(
        context_column, "n_rows", evidence_column
    )
    row_bytes = _estimate_entry_bytes(
        context_column, len(priors_df.schema[evidence_column].dataType), n_languages
    )
    base_df = with_context_df if keep_text else scored_df
    joined_df = join_by_frequency(
        base_df, priors_df, context_column, row_bytes, broadcast_bytes
    )
    log_prior = _log_prior(
        F.col(evidence_column), F.col(context_column), vote, model.languages
    )
    posterior_df = (with_scores(joined_df) if keep_text else joined_df).withColumn(
        posterior_column,
        F.when(
            is_identifiable, _softmax(_add_arrays(F.col(likelihoods_column), log_prior))
        ),
    )

    confidence = F.coalesce(F.array_max(posterior_column), F.lit(0.0))
    labels = F.lit(model.languages).cast("array<string>")
    language = F.get(
        labels, F.array_position(posterior_column, confidence).cast("int") - 1
    )
    is_allowed = language.isNotNull() & (
        F.lit(True) if wanted is None else language.isin(*wanted)
    )
    output_columns = {
        "language": language,
        "confidence": confidence,
        "accepted": is_allowed & (confidence >= min_confidence),
    }
    passthrough_columns = columns_except(
        documents_df, output_columns if keep_text else [*output_columns, text_column]
    )
    return posterior_df.select(
        *passthrough_columns,
        *[value.alias(name) for name, value in output_columns.items()],
    )


def _aggregate_context_votes(
    votes_df: DataFrame, n_languages: int, broadcast_bytes: int
) -> DataFrame:
    """Return each context with `n_rows` and vote totals by host, domain, TLD, declaration and corpus.

    A text's vote is its posterior given the text alone. Unidentifiable texts have no vote.
    """
    vote_sums = [
        F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(n_languages)
    ]
    aggregations = F.count("*").alias("n_rows"), F.array(*vote_sums).cast(
        "array<double>"
    ).alias("votes")
    contexts_df = materialize(votes_df.groupBy("context").agg(*aggregations))
    host = F.col("context.host")
    level_keys = {
        "host": host,
        "domain": F.regexp_extract(host, _DOMAIN_PATTERN, 0),
        "suffix": _extract_tld(host),
        "declared": F.col("context.declared"),
        "corpus": F.lit(""),
    }
    groups = [
        F.struct(F.lit(level).alias("level"), level_keys[level].alias("name"))
        for level in level_keys
    ]
    exploded_df = contexts_df.withColumn("group", F.explode(F.array(*groups)))
    totals_df = exploded_df.groupBy("group").agg(*aggregations)
    row_bytes = _estimate_entry_bytes("group", 1, n_languages)
    joined_df = join_by_frequency(
        exploded_df.drop("votes"), totals_df, "group", row_bytes, broadcast_bytes
    )
    votes_by_level = F.map_from_entries(
        F.collect_list(F.struct("group.level", "votes"))
    )
    evidence = F.struct(*[votes_by_level[level].alias(level) for level in level_keys])
    return joined_df.groupBy("context", "n_rows").agg(evidence)


def _estimate_entry_bytes(key_column: str, n_arrays: int, n_languages: int) -> Column:
    return F.octet_length(F.col(key_column).cast("string")) + n_arrays * (
        _ARRAY_OVERHEAD_BYTES + 8 * n_languages
    )


def _log_prior(
    evidence: Column, context: Column, row_vote: Column, languages: list[str]
) -> Column:
    """Return log P(language | host) + log P(declaration | language), up to a constant."""
    labels = F.lit(languages).cast("array<string>")

    def smooth_level(level: str, parent_probs: Column) -> Column:
        """Return the group's leave-one-out language distribution, smoothed towards its parent."""
        other_votes = F.zip_with(
            evidence[level], row_vote, lambda a, b: F.greatest(a - b, F.lit(0.0))
        )
        return _l1_normalize(
            F.zip_with(
                other_votes, parent_probs, lambda n, prob: n + SMOOTHING_TEXTS * prob
            )
        )

    def apply_hint(probs: Column, hinted_language: Column) -> Column:
        odds = INITIAL_DECLARATION_ACCURACY / (1 - INITIAL_DECLARATION_ACCURACY)
        boost = F.transform(
            labels, lambda label: F.when(label == hinted_language, odds).otherwise(0.0)
        )
        return _l1_normalize(_add_arrays(probs, boost))

    def combine_evidence(corpus_probs: Column) -> Column:
        language_by_tld = F.create_map(*map(F.lit, chain(*SUFFIX_LANGUAGES.items())))
        address_probs = apply_hint(
            corpus_probs,
            F.try_element_at(language_by_tld, _extract_tld(context["host"])),
        )
        for level in ("suffix", "domain", "host"):
            address_probs = smooth_level(level, address_probs)
        address_probs = F.when(context["host"] != "", address_probs).otherwise(
            corpus_probs
        )
        declared_probs = smooth_level(
            "declared", apply_hint(corpus_probs, context["declared"])
        )
        declared_probs = F.when(context["declared"] != "", declared_probs).otherwise(
            corpus_probs
        )
        declared_likelihood = F.zip_with(
            declared_probs, corpus_probs, lambda prob, base_rate: prob / base_rate
        )
        return F.zip_with(address_probs, declared_likelihood, lambda a, b: F.log(a * b))

    return _evaluate_once(
        smooth_level("corpus", F.transform(labels, lambda _: 1 / F.size(labels))),
        combine_evidence,
    )


def _extract_tld(host: Column) -> Column:
    return F.regexp_extract(host, r"\.([a-z][^.]*)$", 1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _l1_normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda v: v / total),
        )

    return _evaluate_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return F.transform(values, lambda value: F.exp(value - F.array_max(values)))

    return _l1_normalize(_evaluate_once(logits, exponentiate))
