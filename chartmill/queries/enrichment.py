"""Genre enrichment queries for tracks and artists: sources, the three passes and coverage."""

from pyspark.sql import DataFrame, SparkSession

from chartmill.operators import cleaning
from chartmill.operators.catalogue import classify_catalogue, vote_artist_genres
from chartmill.operators.combining import union_with_label
from chartmill.operators.genres import label_tracks_from_catalogue
from chartmill.operators.lookups import classify_responses
from chartmill.operators.spreading import propagate_genres
from chartmill.plans import audits, enrichment
from chartmill.queries.common import create_temp_store, load_derived_tables
from chartmill.sources.inputs import Inputs


def classify_catalogue_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Map each catalogue track's free-text genre or tags to one standard genre."""
    inputs = Inputs(spark, folder)
    return classify_catalogue(inputs.catalogue, inputs.genre_rules)


def audit_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue audit and return the records not used for any track's genre."""
    return audits.audit_catalogue(Inputs(spark, folder), create_temp_store(spark))[
        "dropped_records"
    ]


def catalogue_artist_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each catalogue artist a genre by majority vote over their tracks."""
    return vote_artist_genres(classify_catalogue_tags(spark, folder))


def classify_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Select one lookup response per searched artist and map its genres to a standard genre."""
    inputs = Inputs(spark, folder)
    return classify_responses(inputs.lookup_responses, inputs.genre_rules)


def enrich_from_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first genre pass and return every track and artist with its genre and source."""
    derived = load_derived_tables(spark, folder)
    inputs = derived.inputs
    credits = derived.clean.credits
    tables = {
        "tracks": derived.clean.track_ids,
        "artists": cleaning.extract_artists(credits),
        "credits": credits,
    }
    store = create_temp_store(spark, tables)
    enriched = enrichment.run_catalogue_pass(
        store, inputs.catalogue, inputs.genre_rules
    )
    genres_by_kind = {
        "track": enriched["tracks"].selectExpr("track_id AS id", "genre", "source"),
        "artist": enriched["artists"].selectExpr("artist_id AS id", "genre", "source"),
    }
    return union_with_label("kind", genres_by_kind)


def resume_artist_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill artists missing from the lookup log and return the added rows."""
    derived = load_derived_tables(spark, folder)
    inputs = derived.inputs
    credits = derived.clean.credits
    store = create_temp_store(spark, {"artists": cleaning.extract_artists(credits)})
    new_lookups = enrichment.resume_lookups(
        store, inputs.lookup_responses, inputs.genre_rules, inputs.lookup_log
    )
    return new_lookups.select("artist_id", "name", "name_score", "genres_raw", "genre")


def enrich_from_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Run the second genre pass and return every artist's genre before and after it."""
    derived = load_derived_tables(spark, folder)
    tables = {
        "artists": derived.catalogue_artists,
        "tracks": label_tracks_from_catalogue(
            derived.clean.track_ids, derived.catalogue
        ),
        "credits": derived.clean.credits,
        "lookup_log": derived.complete_log,
    }
    store = create_temp_store(spark, tables)
    before = store.current()["artists"].selectExpr("artist_id", "genre AS genre_before")
    after = enrichment.run_lookup_pass(store)["artists"].select(
        "artist_id", "genre", "source"
    )
    return before.join(after, "artist_id")


def propagate_track_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Run the third genre pass and return every track's final `genre`, `source` and `donor`."""
    derived = load_derived_tables(spark, folder)
    tables = {
        "artists": derived.artists,
        "tracks": label_tracks_from_catalogue(
            derived.clean.track_ids, derived.catalogue
        ),
        "credits": derived.clean.credits,
    }
    tracks = enrichment.propagation_pass(create_temp_store(spark, tables))["tracks"]
    return tracks.select("track_id", "genre", "source", "donor")


def propagate_genres_to_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return track genres after propagating between tracks and artists until convergence."""
    derived = load_derived_tables(spark, folder)
    return propagate_genres(derived.track_genres, derived.clean.credits)


def genre_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre distribution of the catalogue, artists and tracks."""
    derived = load_derived_tables(spark, folder)
    return enrichment.genre_coverage(
        catalogue=derived.catalogue, artist=derived.artists, track=derived.track_genres
    )
