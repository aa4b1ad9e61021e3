"""Logistic regression training with a convergence check."""

import warnings

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from chartmill.scratch import create_scratch_folder

MAX_ITERATIONS = 500
TOLERANCE = 1e-4


def fit_logistic(
    train_df: DataFrame, label_column: str, family: str
) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression on `features`; warn if it does not converge."""
    estimator = LogisticRegression(
        labelCol=label_column,
        family=family,
        regParam=1e-3,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        message = f"The model of {label_column} has not converged after {MAX_ITERATIONS} iterations."
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    # A binary model's training summary references the session, which Spark 4.1 cannot serialize
    # for a task once it has observed metrics. Saving and reloading the model drops the summary.
    spark = train_df.sparkSession
    model_path = f"{create_scratch_folder(spark)}/model"
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)
