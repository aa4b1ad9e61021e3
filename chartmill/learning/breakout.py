"""Debut-day prediction of whether a new entry will reach a market's top ten."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.functions.numbers import clamp
from chartmill.learning.fitting import fit_logistic
from chartmill.learning.splits import is_train, assign_track_split
from chartmill.model import CHART_SIZE, MEASURES, MOVEMENT_COLUMNS, TOP_TEN
from chartmill.scratch import materialize_with_metrics

HORIZON_DAYS = 28
DEFAULT_POPULARITY = 50

_OUTPUT_COLUMNS = ("track_id", "market", "debut_date", "debut_rank", "label", "split")


def learn_top_ten_breakout(
    facts: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the breakout label and predicted probability for each debut outside the top ten.

    A breakout reaches the top ten within `horizon_days`. `facts` must include the movement columns.
    The model is a logistic regression on features available at the end of the debut day.
    """
    examples, counts = materialize_with_metrics(
        _get_debuts(facts, horizon_days).select(
            *_OUTPUT_COLUMNS, _build_features().alias("features")
        ),
        n_train=F.count_if(is_train()),
        n_breakouts=F.count_if(is_train() & F.col("label")),
    )
    if counts["n_breakouts"] in (0, counts["n_train"]):
        base_rate = (counts["n_breakouts"] + 1) / (counts["n_train"] + 2)
        return examples.select(*_OUTPUT_COLUMNS, F.lit(base_rate).alias("probability"))

    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.where(is_train()).withColumn(
        "outcome", F.col("label").cast("double")
    )
    model = fit_logistic(train_df, "outcome", "binomial")
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(examples).select(*_OUTPUT_COLUMNS, probability)


def _get_debuts(facts: DataFrame, horizon_days: int) -> DataFrame:
    """Return debuts outside the top ten, with the track's cross-market stats as of that day."""
    snapshot_date = F.col("snapshot_date")
    running_window = Window.partitionBy("track_id").orderBy("debut_date")
    within_horizon = F.datediff("breakout_date", "debut_date") <= horizon_days
    return (
        facts.groupBy("track_id", "market")
        .agg(
            F.min(snapshot_date).alias("debut_date"),
            *[F.min_by(measure, snapshot_date).alias(measure) for measure in MEASURES],
            F.min(F.when(F.col("daily_rank") <= TOP_TEN, snapshot_date)).alias(
                "breakout_date"
            ),
        )
        .withColumnRenamed("daily_rank", "debut_rank")
        .withColumns(
            {
                "n_markets": F.count("*").over(running_window),
                "days_around": F.datediff(
                    "debut_date", F.min("debut_date").over(running_window)
                ),
                "known_popularity": F.avg("popularity").over(running_window),
                "label": within_horizon.eqNullSafe(True),
                "split": assign_track_split(),
            }
        )
        .where(F.col("debut_rank") > TOP_TEN)
    )


def _build_features() -> Column:
    """Build the feature array. Interaction terms weight rank and popularity differently for new
    entries (null movement) than for tracks that charted before first appearing in the feed.
    """
    rank = F.log(F.col("debut_rank") / CHART_SIZE)
    popularity = F.zeroifnull(
        F.coalesce("popularity", "known_popularity") - DEFAULT_POPULARITY
    )
    is_new = F.isnull("daily_movement").cast("int")
    features = [
        rank,
        popularity,
        is_new,
        is_new * rank,
        is_new * popularity,
        F.log("n_markets"),
        F.log1p("days_around"),
        *[
            clamp(F.zeroifnull(movement), -CHART_SIZE, CHART_SIZE)
            for movement in MOVEMENT_COLUMNS
        ],
    ]
    return F.array(*[feature.cast("double") for feature in features])
