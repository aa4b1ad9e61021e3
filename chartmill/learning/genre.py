"""Genre classification from audio features."""

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.learning.fitting import fit_logistic
from chartmill.learning.splits import is_train, assign_track_split
from chartmill.model import AUDIO_COLUMNS, OTHER_GENRE
from chartmill.scratch import materialize_with_metrics


def learn_track_genre(tracks: DataFrame, known_genres: DataFrame) -> DataFrame:
    """Return the label, split and predicted genre for each track with complete audio features.

    `known_genres` has track_id and genre columns. The catch-all genre Other carries no audio signal
    and is treated as unlabelled. The model is a multinomial logistic regression.
    """
    labels = known_genres.select(
        "track_id", F.nullif("genre", F.lit(OTHER_GENRE)).alias("label")
    )
    examples, counts = materialize_with_metrics(
        tracks.dropna(subset=AUDIO_COLUMNS)
        .join(labels, "track_id", "left")
        .select(
            "track_id",
            "label",
            F.when(F.isnull("label"), "unlabelled")
            .otherwise(assign_track_split())
            .alias("split"),
            F.array(*[F.col(column).cast("double") for column in AUDIO_COLUMNS]).alias(
                "features"
            ),
        ),
        n_train=F.count_if(is_train()),
    )
    if not counts["n_train"]:
        return examples.drop("features").withColumn(
            "predicted_genre", F.lit(None).cast("string")
        )

    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.where(is_train())
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    model = fit_logistic(indexer.transform(train_df), "class", "multinomial")
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels
    )
    predictions = decoder.transform(model.transform(examples))
    return predictions.select("track_id", "label", "split", "predicted_genre")
