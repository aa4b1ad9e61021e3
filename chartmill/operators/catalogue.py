"""Standardize genres for the tracks and artists in an external tag catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import blank_to_null, normalize_text, trimmed
from chartmill.model import OTHER_GENRE
from chartmill.operators.combining import union_with_label
from chartmill.operators.joining import salted_join
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.ranking import keep_first

# Reasons for excluding a catalogue record from genre classification.
DROP_REASONS = NO_ID, REPEATED_ID = "no_id", "repeated_id"


def classify_catalogue(catalogue: DataFrame, rules: KeywordRules) -> DataFrame:
    """Classify each track's first record, returning track_id, row_seq, artist, genre and source."""
    tracks = keep_first(
        catalogue.where(F.isnotnull("track_id")), ["track_id"], ["row_seq"]
    )
    return with_standard_genre(tracks, rules).selectExpr(
        "track_id", "row_seq", "artist", "standard_genre AS genre", "source"
    )


def with_standard_genre(records: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add `standard_genre` and its `source` to catalogue records.

    A free-text genre matching a `direct` rule takes precedence, followed by the first tag matching
    a `tag` rule. Otherwise the genre is Other if the record has tags, and null if it has none.
    """
    records = rules.label(
        records,
        "row_seq",
        F.array(normalize_text("genre")),
        "direct",
        into="named",
        whole_term=True,
    )
    source = F.when(F.isnotnull("named"), "direct").when(
        blank_to_null("tags").isNotNull(), "tags"
    )
    uses_tags = F.col("source") == "tags"
    tags = F.transform(
        F.split(F.lower(F.when(uses_tags, F.col("tags"))), "[,;]"),
        lambda tag: F.replace(trimmed(tag), F.lit(" "), F.lit("_")),
    )
    records = records.withColumn("source", source)
    records = rules.label(
        records, "row_seq", tags, "tag", into="tagged", first_term_wins=True
    )
    genre = F.coalesce("named", "tagged", F.when(uses_tags, OTHER_GENRE))
    return records.withColumn("standard_genre", genre).drop("named", "tagged")


def dropped_records(records: DataFrame) -> DataFrame:
    """Return the records that `classify_catalogue` drops, given input with a standardized `genre`.

    Each has a `reason`. Duplicates also have the retained record's `kept_row_seq` and `kept_genre`.
    """
    records_with_id = records.where(F.isnotnull("track_id"))
    retained = (
        records_with_id.groupBy("track_id")
        .agg(
            F.min("row_seq").alias("kept_row_seq"),
            F.min_by("genre", "row_seq").alias("kept_genre"),
            F.count("*").alias("n_records"),
        )
        .where("n_records > 1")
    )
    duplicates = salted_join(records_with_id, retained, "track_id", "row_seq").where(
        "row_seq > kept_row_seq"
    )
    dropped_by_reason = {
        REPEATED_ID: duplicates,
        NO_ID: records.where(F.isnull("track_id")),
    }
    return union_with_label("reason", dropped_by_reason).select(
        "row_seq", "track_id", "artist", "reason", "genre", "kept_row_seq", "kept_genre"
    )


def vote_artist_genres(classified_tracks: DataFrame) -> DataFrame:
    """Return each catalogue artist's most frequent genre, breaking ties by first occurrence."""
    return (
        classified_tracks.dropna(subset=["artist", "genre"])
        .groupBy("artist", "genre")
        .agg(F.count("*").alias("n"), F.min("row_seq").alias("first_seen"))
        .groupBy("artist")
        .agg(
            F.min_by("genre", F.struct(-F.col("n"), "first_seen")).alias("genre"),
            F.max("n").alias("n_votes"),
            F.sum("n").alias("n_tracks"),
        )
    )
