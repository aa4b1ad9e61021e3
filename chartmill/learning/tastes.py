"""Clustering of markets by the audio profile of their charts."""

from functools import partial
from itertools import count, islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.analytics.sound import market_profiles
from chartmill.concurrency import run_concurrently
from chartmill.operators.ranking import with_row_number
from chartmill.scratch import materialize

N_STARTS = 8


def cluster_market_tastes(
    charts: Charts, k: int = 4, n_starts: int = N_STARTS
) -> DataFrame:
    """Return each market's audio profile, k-means `cluster_id` and `distance` to its centroid.

    Markets with an incomplete profile are dropped. If there are at most k distinct profiles, each
    one forms its own cluster.
    """
    profiles = market_profiles(charts).dropna()
    feature_cols = profiles.drop("market").columns
    profiles = materialize(profiles)
    if profiles.agg(F.count_distinct(*feature_cols)).first()[0] <= k:
        clusters = with_row_number(
            profiles.select(feature_cols).distinct(), by=[], order=feature_cols
        )
        return profiles.join(clusters, feature_cols).selectExpr(
            *profiles.columns, "position - 1 AS cluster_id", "double(0) AS distance"
        )

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    model = _fit_best_kmeans(features_df, k, n_starts)
    centroid = F.get(
        F.lit([center.tolist() for center in model.clusterCenters()]), "cluster_id"
    )
    distance = F.sqrt(
        sum((F.col(name) - centroid[i]) ** 2 for i, name in enumerate(feature_cols))
    )
    return (
        model.transform(features_df).drop("features").withColumn("distance", distance)
    )


def _fit_best_kmeans(df: DataFrame, k: int, n_starts: int) -> KMeansModel:
    """Fit several seeds concurrently and return the lowest-cost model with no empty clusters.
    A single k-means run can converge to a poor local optimum or leave a cluster empty.
    """
    seeds = count()
    while True:
        estimators = [
            KMeans(k=k, seed=seed, tol=1e-9, maxIter=1000, predictionCol="cluster_id")
            for seed in islice(seeds, n_starts)
        ]
        models = run_concurrently(
            df.sparkSession, *[partial(est.fit, df) for est in estimators]
        )
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
