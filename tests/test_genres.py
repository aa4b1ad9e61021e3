"""Test keyword rules, lookup responses, persisted enrichment steps and genre propagation."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from chartmill import Inputs, Store
from chartmill.operators import cleaning, genres, lookups
from chartmill.operators.catalogue import classify_catalogue, vote_artist_genres
from chartmill.operators.keywords import KeywordRules
from chartmill.operators.spreading import propagate_genres
from chartmill.plans import enrichment
from chartmill.queries.enrichment import propagate_genres_to_fixpoint
from tests.awkward import GENRE_RULES, make_response_body
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql_definition
from tests.tables import make_input_df, values


@pytest.fixture(scope="module", params=[1000, 3], ids=["inline", "joined"])
def rules(spark, request):
    return KeywordRules(
        make_input_df(spark, "genre_rules", GENRE_RULES), inline_limit=request.param
    )


def test_catalogue_precedence_is_genre_then_tag_order_then_rule_order(spark, rules):
    cases = {
        (" RnB\t", "metal"): ("R&B", "direct"),
        ("rap", None): ("Hip-Hop", "direct"),
        ("trap", " "): (None, None),
        (None, "zzz"): ("Other", "tags"),
        (None, "pop, metal"): ("Pop", "tags"),
        (None, "korean metal"): ("Metal", "tags"),
        (None, "zzz;  Hip Hop "): ("Hip-Hop", "tags"),
        (None, "dancehall"): ("Electronic", "tags"),
    }
    catalogue = [(seq, f"t{seq}", "Ada", *case) for seq, case in enumerate(cases)]
    classified_df = classify_catalogue(
        make_input_df(spark, "tag_catalogue", catalogue), rules
    )
    assert values(classified_df, "row_seq", "genre", "source") == dict(
        enumerate(cases.values())
    )


def test_rule_order_takes_precedence_over_lookup_genre_order(spark, rules):
    cases = {
        ("pop", "METAL"): "Metal",
        ("korean metal",): "K-Pop",
        ("rnb",): "Other",
        (None,): None,
        (): None,
    }
    responses = [
        (n, str(n), 200, make_response_body("Ada", list(case)))
        for n, case in enumerate(cases)
    ]
    classified_df = lookups.classify_responses(
        make_input_df(spark, "lookup_responses", responses), rules
    )
    assert values(classified_df, "response_id", "genre") == dict(
        enumerate(cases.values())
    )


def test_inline_and_joined_rules_match_sql_definitions(spark, rules, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    responses_df = lookups.classify_responses(inputs.lookup_responses, rules)
    assert_matches_sql(responses_df, awkward_folder, "classify_lookup_responses")
    catalogue_df = classify_catalogue(inputs.catalogue, rules)
    assert_matches_sql(catalogue_df, awkward_folder, "classify_catalogue_tags")


def test_lookup_match_requires_complete_valid_json(spark, rules):
    # Synthetic responses, deliberately malformed.
    valid_body = make_response_body("Ada", ["pop"])
    accepted_bodies = [
        valid_body,
        f" {valid_body}\n",
        '{"artists": {"items": [{"genres": 3}, 4]}}',
    ]
    rejected_bodies = [
        *(valid_body[:length] for length in range(len(valid_body))),
        *(
            valid_body + "}",
            valid_body + "<p>",
            valid_body + valid_body,
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
        ),
        *(
            valid_body + ', "more": 1',
            "null",
            "{}",
            '{"artists": 1}',
            '{"artists": {"items": {}}}',
        ),
    ]
    responses = [
        (n, body, 200, body)
        for n, body in enumerate([*accepted_bodies, *rejected_bodies])
    ]
    classified_df = lookups.classify_responses(
        make_input_df(spark, "lookup_responses", responses), rules
    )
    assert {row.artist_id for row in classified_df.where("found").collect()} == set(
        accepted_bodies
    )


def test_lookups_are_limited_to_five_attempts_excluding_duplicates(spark):
    exhausted = [(n, "late", 429 if n < 5 else 200, "{}") for n in range(6)]
    duplicated = [(10, "copied", None, None)] * 7 + [
        (11, "copied", 404, ""),
        (12, "copied", 200, ""),
    ]
    final_df = lookups.get_final_responses(
        make_input_df(spark, "lookup_responses", exhausted + duplicated)
    )
    assert values(final_df, "artist_id", "response_id") == {"late": None, "copied": 11}


def test_genre_ties_break_by_row_order_for_catalogue_and_alphabetically_for_tracks(
    spark,
):
    votes_df = spark.sql(
        "VALUES ('Ada', 'Rock', 1), ('Ada', 'Pop', 2) AS t(artist, genre, row_seq)"
    )
    assert vote_artist_genres(votes_df).first().genre == "Rock"
    assert votes_df.agg(genres.most_common_genre()).first()[0] == "Pop"


def test_null_genre_does_not_overwrite_existing_genre(spark):
    tracks_df = spark.sql(
        "VALUES ('a', 'Pop'), ('b', 'Pop'), ('c', NULL) AS t(track_id, genre)"
    )
    catalogue_df = spark.sql(
        "VALUES ('a', NULL), ('b', 'Rock'), ('d', 'Jazz') AS t(track_id, genre)"
    )
    labelled_df = genres.label_tracks_from_catalogue(tracks_df, catalogue_df)
    assert values(labelled_df, "track_id", "genre") == {
        "a": "Pop",
        "b": "Rock",
        "c": None,
    }


def test_enrichment_steps_report_counts_and_are_idempotent(
    spark, awkward_folder, tmp_path
):
    inputs = Inputs(spark, awkward_folder)
    store = Store(spark, tmp_path)
    clean_feed = cleaning.CleanFeed(inputs.feed)
    artists_df = cleaning.extract_artists(clean_feed.credits)
    with store.publish() as draft:
        draft.replace_all(
            {
                "tracks": clean_feed.track_ids,
                "artists": artists_df,
                "credits": clean_feed.credits,
            }
        )

    def run_enrichment():
        for step in enrichment.build_genre_steps(inputs, store).values():
            step()
        return store.current()

    first_run = run_enrichment()
    second_run = run_enrichment()
    assert_matches_sql(first_run["tracks"], awkward_folder, "propagate_track_genres")
    for table in ("tracks", "lookup_log"):
        assert_same_rows(second_run[table], first_run[table])

    n_pending = run_sql_definition(awkward_folder, "resume_artist_lookups").num_rows
    lookup_log = values(first_run["lookup_log"], "log_seq", "artist_id")
    assert len(lookup_log) == inputs.lookup_log.count() + n_pending
    assert [
        run["lookup_report"].first().n_pending for run in (first_run, second_run)
    ] == [n_pending, 0]
    n_propagated = first_run["tracks"].where("source = 'artist'").count()
    n_updated = [
        run["propagation_report"].first().n_updated for run in (first_run, second_run)
    ]
    assert n_updated == [n_propagated, 0]
    assert first_run["catalogue_report"].first().n_rows == inputs.catalogue.count()


def reference_genre_propagation(
    track_genres: dict, credits: list[dict], artist_genres: dict
) -> dict:
    artists_by_track = defaultdict(list)
    tracks_by_artist = defaultdict(list)
    for credit in sorted(credits, key=lambda credit: credit["credit_pos"]):
        artists_by_track[credit["track_id"]].append(credit["artist_id"])
        tracks_by_artist[credit["artist_id"]].append(credit["track_id"])
    track_labels = {track: (genre, 0) for track, genre in track_genres.items() if genre}
    artist_labels = {artist: genre for artist, genre in artist_genres.items() if genre}
    for iteration in range(1, len(track_genres) + 1):
        for artist in tracks_by_artist.keys() - artist_labels.keys():
            if votes := Counter(
                track_labels[track][0]
                for track in tracks_by_artist[artist]
                if track in track_labels
            ):
                artist_labels[artist] = min(
                    votes.items(), key=lambda vote: (-vote[1], vote[0])
                )[0]
        n_before = len(track_labels)
        for track in artists_by_track.keys() - track_labels.keys():
            if candidates := [
                artist_labels[artist]
                for artist in artists_by_track[track]
                if artist in artist_labels
            ]:
                track_labels[track] = (candidates[0], iteration)
        if len(track_labels) == n_before:
            break
    return {track: track_labels.get(track, (None, None)) for track in track_genres}


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_fixpoint_matches_reference_implementation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tracks, artists, credits = (
        run_sql_definition(folder, name).to_pylist()
        for name in ("propagate_track_genres", "enrich_from_lookups", "extract_credits")
    )
    expected = reference_genre_propagation(
        {row["track_id"]: row["genre"] for row in tracks},
        credits,
        {row["artist_id"]: row["genre"] for row in artists},
    )
    propagated_df = propagate_genres_to_fixpoint(spark, folder)
    assert values(propagated_df, "track_id", "genre", "round_no") == expected


def test_genres_propagate_from_both_ends_of_long_chain(spark):
    rng = Random(3)
    artists_by_track = {f"chain{n}": [f"link{n + 1}", f"link{n}"] for n in range(41)}
    for n in range(300):
        artists_by_track[f"web{n}"] = [
            f"a{i}" for i in rng.sample(range(400), rng.randint(1, 3))
        ]
    track_genres = dict.fromkeys([*artists_by_track, "uncredited"]) | {
        "chain0": "Rock",
        "chain40": "Pop",
    }
    track_genres |= {f"web{n}": rng.choice(["Pop", "Rock", "Other"]) for n in range(25)}
    credits = [
        {"track_id": track, "artist_id": artist, "credit_pos": position}
        for track, artists in artists_by_track.items()
        for position, artist in enumerate(artists, 1)
    ]
    tracks = pa.table(
        {"track_id": list(track_genres), "genre": list(track_genres.values())}
    )
    actual = propagate_genres(
        *map(spark.createDataFrame, (tracks, pa.Table.from_pylist(credits)))
    )
    actual = values(actual, "track_id", "genre", "round_no")
    assert actual == reference_genre_propagation(track_genres, credits, {})
    assert actual["chain20"] == ("Pop", 20)
