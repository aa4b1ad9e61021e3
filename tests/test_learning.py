"""Models outperform their baselines on held-out tracks, without data leakage."""

from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmill import Inputs
from chartmill.learning import audio, breakout, genre
from chartmill.learning.splits import assign_track_split
from chartmill.model import MOVEMENT_COLUMNS, SOUND_FEATURES
from chartmill.operators.cleaning import CleanFeed
from chartmill.queries import learning
from tests.awkward import GENRE_RULES
from tests.comparing import run_sql_definition
from tests.tables import make_feed_rows, values, write_tables

PREDICTION_COLUMNS = [f"predicted_{feature}" for feature in SOUND_FEATURES]


def replace_in_test_split(df, column: str, replacement):
    replaced_col = F.when(assign_track_split() == "test", replacement).otherwise(
        F.col(column)
    )
    return df.withColumn(column, replaced_col)


def test_genre_classifier_beats_majority_class_baseline(spark, sample_folder):
    tracks = learning.learn_track_genre(spark, sample_folder).toPandas()
    train = tracks[tracks.split == "train"]
    test = tracks[tracks.split == "test"]
    baseline_accuracy = (test.label == train.label.mode()[0]).mean()
    assert (test.label == test.predicted_genre).mean() >= baseline_accuracy + 0.25
    assert set(tracks.predicted_genre) <= set(train.label)


def test_genre_classifier_does_not_train_on_test_labels(spark, sample_folder):
    tracks_df = spark.createDataFrame(
        run_sql_definition(sample_folder, "extract_tracks")
    )
    labels_df = spark.createDataFrame(
        run_sql_definition(sample_folder, "classify_catalogue_tags")
    )
    predictions_df = genre.learn_track_genre(
        tracks_df, replace_in_test_split(labels_df, "genre", "Withheld")
    )
    assert predictions_df.where("predicted_genre = 'Withheld'").isEmpty()


def test_breakout_model_meets_auc_threshold(spark, sample_folder):
    debuts = learning.learn_top_ten_breakout(spark, sample_folder).toPandas()
    test = debuts[debuts.split == "test"]
    positive_scores = test.probability[test.label].values
    negative_scores = test.probability[~test.label].values
    assert debuts.probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8


def test_breakout_probabilities_ignore_post_debut_data(spark, sample_folder):
    def predict_probabilities(facts_df) -> dict:
        debuts_df = breakout.learn_top_ten_breakout(facts_df).where(
            "debut_date < '2024-01-01'"
        )
        return {
            (row.track_id, row.market): row.probability for row in debuts_df.collect()
        }

    facts_df = CleanFeed(
        Inputs(spark, sample_folder).feed, keep=MOVEMENT_COLUMNS
    ).credited_entries
    modified_rank = F.when(F.year("snapshot_date") >= 2024, 1).otherwise(
        F.col("daily_rank")
    )
    modified_df = replace_in_test_split(facts_df, "daily_rank", modified_rank)
    assert predict_probabilities(modified_df) == pytest.approx(
        predict_probabilities(facts_df), abs=1e-6
    )


def test_audio_imputation_beats_mean_baseline(spark, sample_folder):
    tracks = learning.learn_missing_audio(spark, sample_folder).toPandas()
    y_true = tracks[list(SOUND_FEATURES)].astype(float).values
    y_pred = tracks[PREDICTION_COLUMNS].values
    is_test = tracks.split == "test"
    train_mean = y_true[tracks.split == "train"].mean(axis=0)
    model_error, baseline_error = (
        np.linalg.norm((y_true - pred)[is_test]) for pred in (y_pred, train_mean)
    )
    assert model_error <= 0.97 * baseline_error
    assert ((y_pred >= 0) & (y_pred <= 1)).all()


def test_audio_imputation_ignores_test_split_audio_features(spark, sample_folder):
    tracks_df = spark.createDataFrame(
        run_sql_definition(sample_folder, "extract_tracks")
    )
    credits_df = spark.createDataFrame(
        run_sql_definition(sample_folder, "extract_credits")
    )

    def predict_energy(tracks_df) -> dict:
        track_artists_df = credits_df.select("track_id", "artist_id")
        imputed_df = audio.learn_missing_audio(tracks_df, artist=track_artists_df)
        return values(imputed_df, "track_id", "predicted_energy")

    zeroed_df = replace_in_test_split(tracks_df, "energy", Decimal(0))
    assert predict_energy(zeroed_df) == pytest.approx(
        predict_energy(tracks_df), abs=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_market_clusters_converge_with_low_inertia(spark, request, tables):
    markets = learning.cluster_market_tastes(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = markets.filter(like="avg_")
    centroids = points.groupby(markets.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points.values[:, None] - centroids, axis=2)

    def compute_inertia(initial_centroids: tuple) -> float:
        clusters = points.groupby(
            compute_distances(np.array(initial_centroids)).argmin(axis=1)
        )
        return ((points - clusters.transform("mean")) ** 2).values.sum()

    assert (
        compute_distances(centroids.values).argmin(axis=1).tolist()
        == markets.cluster_id.tolist()
    )
    assert markets.distance.values == pytest.approx(
        compute_distances(centroids.values).min(axis=1)
    )
    assert (markets.distance**2).sum() <= 2 * min(
        map(compute_inertia, combinations(points.values, 4))
    )


def test_identical_market_profiles_share_a_cluster(spark, tmp_path):
    high_energy = {"track_id": "t2", "energy": Decimal("0.9")}
    null_energy = {"track_id": "t3", "energy": None, "country": "NA"}
    feed_rows = make_feed_rows(
        {"country": "IT"},
        {"country": "US"},
        {**high_energy, "country": "SE"},
        null_energy,
    )
    markets_df = learning.cluster_market_tastes(
        spark, write_tables(tmp_path, chart_feed=feed_rows)
    )
    clusters = values(markets_df, "market", "cluster_id")
    assert clusters.keys() == {"IT", "US", "SE"}
    assert clusters["IT"] == clusters["US"] == 1 - clusters["SE"]


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (learning.learn_track_genre, "predicted_genre", "R&B"),
        (learning.learn_top_ten_breakout, "probability", pytest.approx(1 / 3)),
        (learning.learn_missing_audio, "predicted_energy", pytest.approx(0.5)),
        (learning.cluster_market_tastes, "distance", 0),
    ],
)
def test_models_handle_single_training_track(spark, tmp_path, query, column, expected):
    folder = write_tables(
        tmp_path,
        chart_feed=make_feed_rows({"daily_rank": 20}),
        tag_catalogue=[(1, "t1", "Ada", "rnb", None)],
        genre_rules=GENRE_RULES,
    )
    assert query(spark, folder).first()[column] == expected
