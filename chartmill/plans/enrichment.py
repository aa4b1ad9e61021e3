"""Genre enrichment passes over the stored normalized tables, in execution order.

Each pass is idempotent and publishes one snapshot. The three labelling passes also write
`genre_coverage`, the distribution of genres over tracks and artists.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators import genres, lookups
from chartmill.operators.catalogue import classify_catalogue
from chartmill.operators.combining import combine_summaries, union_with_label
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.profiling import genre_distribution, row_count
from chartmill.scratch import materialize
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import StoreSnapshot, Store


def genre_coverage(**populations: DataFrame) -> DataFrame:
    """Compute the genre distribution and label coverage of each named table."""
    genre_dfs = {name: df.select("genre") for name, df in populations.items()}
    return genre_distribution(union_with_label("population", genre_dfs))


def run_catalogue_pass(
    normalized: Store, catalogue: DataFrame, rules: KeywordRules
) -> StoreSnapshot:
    """First pass: label tracks by id and artists by name, then backfill artists from their tracks.

    `catalogue_report` counts the catalogue's rows and its non-null ids, genres and tags.
    """
    classified = materialize(classify_catalogue(catalogue, rules))
    non_null_counts = [
        F.count(column).alias(f"n_{column}") for column in ("track_id", "genre", "tags")
    ]
    with normalized.publish() as txn:
        txn.replace_all(
            {
                "tracks": genres.label_tracks_from_catalogue(txn["tracks"], classified),
                "catalogue_report": catalogue.agg(
                    F.count("*").alias("n_rows"), *non_null_counts
                ),
            }
        )
        artists = genres.label_artists_from_catalogue(txn["artists"], classified)
        artists = genres.fill_artists_from_tracks(
            artists, txn["credits"], txn["tracks"]
        )
        txn.replace("artists", artists)
        txn.replace("genre_coverage", _coverage(txn))
    return txn


def resume_lookups(
    normalized: Store, responses: DataFrame, rules: KeywordRules, initial_log: DataFrame
) -> DataFrame:
    """Append a row to `lookup_log` for each artist not yet logged, and return the new rows.

    `initial_log`, which may be empty, seeds the log if the store has none yet. `lookup_report`
    holds the total, already logged and pending artist counts.
    """
    classified_responses = lookups.classify_responses(responses, rules)
    with normalized.publish() as txn:
        if "lookup_log" not in txn:
            unscored_log = initial_log.withColumn(
                "name_score", F.lit(None).cast("double")
            )
            txn.replace("lookup_log", unscored_log)
        lookup_log = txn["lookup_log"]
        artists = txn["artists"]
        last_seq = lookup_log.agg(F.max("log_seq")).first()[0] or 0
        matches = lookups.match_artists(
            lookups.get_pending_artists(artists, lookup_log), classified_responses
        )
        matches = matches.withColumn(
            "log_seq", F.monotonically_increasing_id() + last_seq + 1
        )
        new_rows = txn.append("lookup_log", matches.select(lookup_log.columns))
        report = combine_summaries(
            row_count(artists, "n_artists"), row_count(new_rows, "n_pending")
        )
        n_logged = F.col("n_artists") - F.col("n_pending")
        txn.replace("lookup_report", report.withColumn("n_already_logged", n_logged))
    return new_rows


def run_lookup_pass(normalized: Store) -> StoreSnapshot:
    """Second pass: overwrite artist genres from the log, then backfill the rest from tracks."""
    with normalized.publish() as txn:
        artists = genres.label_artists_from_log(txn["artists"], txn["lookup_log"])
        artists = genres.fill_artists_from_tracks(
            artists, txn["credits"], txn["tracks"]
        )
        txn.replace("artists", artists)
        txn.replace("genre_coverage", _coverage(txn))
    return txn


def propagation_pass(normalized: Store) -> StoreSnapshot:
    """Third pass: backfill track genres from artists and write counts to `propagation_report`."""
    with normalized.publish() as txn:
        tracks_before = genres.with_missing_string_columns(txn["tracks"], "genre")
        tracks_after = genres.fill_tracks_from_artists(
            tracks_before, txn["credits"], txn["artists"]
        )
        tracks_after = txn.replace("tracks", tracks_after)
        report = combine_summaries(
            tracks_before.agg(F.count("genre").alias("n_labelled_before")),
            tracks_after.agg(F.count("genre").alias("n_labelled")),
        ).withColumn("n_updated", F.col("n_labelled") - F.col("n_labelled_before"))
        txn.replace_all(
            {"propagation_report": report, "genre_coverage": _coverage(txn)}
        )
    return txn


def build_genre_steps(
    inputs: Inputs, normalized: Store
) -> dict[str, Callable[[], object]]:
    """Return the four steps by name, in execution order. Each loads its inputs lazily."""
    return {
        "catalogue": lambda: run_catalogue_pass(
            normalized, inputs.catalogue, inputs.genre_rules
        ),
        "resume": lambda: resume_lookups(
            normalized, inputs.lookup_responses, inputs.genre_rules, inputs.lookup_log
        ),
        "lookups": lambda: run_lookup_pass(normalized),
        "propagate": lambda: propagation_pass(normalized),
    }


def _coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    return genre_coverage(
        track=genres.with_missing_string_columns(tables["tracks"], "genre"),
        artist=genres.with_missing_string_columns(tables["artists"], "genre"),
    )
