"""Imputation of missing audio features for tracks."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.concurrency import run_concurrently
from chartmill.functions.numbers import clamp
from chartmill.learning.splits import is_train, assign_track_split
from chartmill.model import SOUND_FEATURES
from chartmill.operators.combining import union_with_label
from chartmill.operators.joining import salted_join
from chartmill.scratch import materialize, materialize_with_metrics

N_FOLDS = 10
# Smoothing weight: shrink each group mean toward the global mean by this many pseudo-observations.
PRIOR_TRACKS = 2


def learn_missing_audio(tracks: DataFrame, **groupings: DataFrame) -> DataFrame:
    """Return each track's split, its three audio features and a prediction in [0, 1] for each.

    Each grouping has two columns: track_id and a group key such as artist or market. A track can
    belong to any number of groups. Groups are target-encoded from their training tracks, and one
    ridge regression per audio feature learns how to weight the groupings.
    """
    is_missing = F.greatest(*map(F.isnull, SOUND_FEATURES))
    split = F.when(is_missing, "missing").otherwise(assign_track_split()).alias("split")
    tracks, means = materialize_with_metrics(
        tracks.select("track_id", split, *SOUND_FEATURES),
        **{
            name: F.avg(F.when(is_train(), F.col(name).cast("double")))
            for name in SOUND_FEATURES
        },
    )
    if None in means.values():
        null_double = F.lit(None).cast("double")
        return tracks.withColumns(
            {f"predicted_{name}": null_double for name in SOUND_FEATURES}
        )

    deviations = _compute_group_deviations(tracks, groupings, means)
    features = F.array(
        *[F.coalesce(column, F.lit(0.0)) for column in deviations.columns[1:]]
    )
    examples = tracks.join(deviations, "track_id", "left")
    examples = materialize(examples.select(*tracks.columns, features.alias("features")))
    examples = examples.withColumn("features", array_to_vector("features"))
    estimators = [
        LinearRegression(
            labelCol=name, predictionCol=f"predicted_{name}", regParam=1e-3
        )
        for name in SOUND_FEATURES
    ]
    fit_tasks = [
        partial(estimator.fit, examples.where(is_train())) for estimator in estimators
    ]
    for model in run_concurrently(tracks.sparkSession, *fit_tasks):
        pred_col = model.getPredictionCol()
        examples = model.transform(examples).withColumn(
            pred_col, clamp(pred_col, 0.0, 1.0)
        )
    return examples.drop("features")


def _compute_group_deviations(
    tracks: DataFrame, groupings: dict[str, DataFrame], means: dict[str, float]
) -> DataFrame:
    """Compute the groups' smoothed deviation from the global mean per track, grouping and feature.

    Training tracks use out-of-fold statistics to prevent target leakage. All other tracks are
    assigned to extra folds that do not contribute to the statistics.
    """
    fold = F.pmod(F.xxhash64("track_id"), N_FOLDS) + F.when(is_train(), 0).otherwise(
        N_FOLDS
    )
    groups = {name: df.toDF("track_id", "group") for name, df in groupings.items()}
    members = (
        union_with_label("grouping", groups)
        .where(F.isnotnull("group"))
        .join(tracks, "track_id")
    )
    members = materialize(members.withColumn("fold", fold))

    def sum_out_of_fold(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("grouping", "group")) - F.col(
            column
        )

    deviation_sums = [
        F.sum(F.when(is_train(), F.col(name) - mean).otherwise(0.0)).alias(name)
        for name, mean in means.items()
    ]
    smoothed = {
        name: sum_out_of_fold(name) / (sum_out_of_fold("n") + PRIOR_TRACKS)
        for name in means
    }
    fold_keys = ["grouping", "group", "fold"]
    by_fold = members.groupBy(fold_keys).agg(
        F.count_if(is_train()).alias("n"), *deviation_sums
    )
    averages = [
        F.avg(F.when(F.col("grouping") == grouping, F.col(name))).alias(
            f"{grouping}_{name}"
        )
        for grouping in groupings
        for name in means
    ]
    join_key = F.struct(*fold_keys).alias("cell")
    fold_stats = by_fold.withColumns(smoothed).select(join_key, *means)
    keyed_members = members.select("track_id", "grouping", join_key)
    return (
        salted_join(keyed_members, fold_stats, "cell", "track_id")
        .groupBy("track_id")
        .agg(*averages)
    )
