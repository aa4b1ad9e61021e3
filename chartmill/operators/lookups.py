"""Artist genre lookups from landed search service responses, and the log of their results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import blank_to_null, normalize_text
from chartmill.model import OTHER_GENRE
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.ranking import top_k_per_group

MAX_ATTEMPTS = 5
RETRYABLE_STATUSES = (401, 429)
STATUS_OK = 200

# Scores for an exact name match and a substring match. Both are accepted.
EQUAL_NAME_SCORE = 1.0
PARTIAL_NAME_SCORE = 0.8

_ENVELOPE_SCHEMA = (
    "bodies array<struct<artists: struct<items: array<string>>>>, is_complete boolean"
)
_ITEM_SCHEMA = "name string, genres array<string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_search_results(body: Column) -> Column:
    """Return the items of a response as JSON strings, or null unless the whole body is valid JSON.

    Spark returns partial results for malformed JSON and ignores trailing text. The body is
    therefore wrapped in a single-element array followed by a sentinel field, which the parser
    reaches only if everything before it is valid.
    """
    wrapped = F.concat(F.lit('{"bodies":['), body, F.lit('],"is_complete":true}'))
    envelope = F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    is_valid = envelope["is_complete"] & (F.array_size(envelope["bodies"]) == 1)
    return F.when(is_valid, F.get(envelope["bodies"], 0)["artists"]["items"])


def get_final_responses(responses: DataFrame) -> DataFrame:
    """Return the response_id, status and body of each artist's first non-retryable attempt, or nulls."""
    attempts = responses.select("artist_id", "response_id", "status", "body").distinct()
    is_final = ~F.col("status").isin(*RETRYABLE_STATUSES)
    response = F.struct("response_id", "status", "body")
    return (
        top_k_per_group(attempts, MAX_ATTEMPTS, ["response_id"], by=["artist_id"])
        .groupBy("artist_id")
        .agg(F.min_by(response, F.when(is_final, F.col("response_id"))).alias("answer"))
        .select("artist_id", "answer.*")
    )


def classify_responses(responses: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return each artist's top search result, with its genres mapped to one standard genre.

    `found` is false for an error, a malformed body or an empty result. The highest-priority `lookup`
    rule that matches any of the genres is applied; if no rule matches them, the genre is Other.
    """
    results = _parse_search_results(F.when(F.col("status") == STATUS_OK, F.col("body")))
    parsed_responses = (
        get_final_responses(responses)
        .withColumn("results", results)
        .withColumn("found", (F.array_size("results") > 0).eqNullSafe(True))
        .withColumn(
            "best", F.from_json(F.get("results", 0), _ITEM_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("genres", F.array_compact("best.genres"))
    )
    terms = F.transform("genres", lambda genre: F.lower(genre))
    has_genres = F.array_size("genres") > 0
    return rules.label(
        parsed_responses, "artist_id", terms, "lookup", into="genre"
    ).select(
        "artist_id",
        "response_id",
        "found",
        F.when(F.col("found"), F.coalesce("best.name", F.lit(""))).alias(
            "candidate_name"
        ),
        F.when(has_genres, F.array_join("genres", "|")).alias("genres_raw"),
        F.when(has_genres, F.coalesce("genre", F.lit(OTHER_GENRE))).alias("genre"),
    )


def get_pending_artists(artists: DataFrame, log: DataFrame) -> DataFrame:
    """Return the artists that are not in the log. Logged misses are not retried."""
    logged_ids = log.select("artist_id").distinct()
    return artists.select("artist_id", "name").join(
        logged_ids, "artist_id", "left_anti"
    )


def match_artists(artists: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build one log row per artist, keeping the candidate's genres only if the names match."""
    artist_name = normalize_text("name")
    candidate_name = normalize_text("candidate_name")
    score = (
        F.when(artist_name == candidate_name, EQUAL_NAME_SCORE)
        .when(
            artist_name.contains(candidate_name) | candidate_name.contains(artist_name),
            PARTIAL_NAME_SCORE,
        )
        .otherwise(0.0)
    )
    is_match = F.col("name_score") >= PARTIAL_NAME_SCORE
    return (
        artists.join(candidates, "artist_id", "left")
        .withColumn("name_score", score)
        .select(
            "artist_id",
            "name",
            "name_score",
            F.when(is_match, F.col("genres_raw")).alias("genres_raw"),
            F.when(is_match, F.col("genre")).alias("genre"),
        )
    )


def get_latest_logged_genres(log: DataFrame) -> DataFrame:
    """Return the latest genre logged for each artist. A later miss does not overwrite it."""
    return (
        log.withColumn("genre", blank_to_null("genre"))
        .where(F.isnotnull("genre"))
        .groupBy("artist_id")
        .agg(F.max_by("genre", "log_seq").alias("genre"))
    )
