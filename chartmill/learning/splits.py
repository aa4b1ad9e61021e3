"""Deterministic train/test split by track."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_track_split() -> Column:
    """Assign `test` to the 25% of tracks whose id hash starts with 0-3, and `train` to the rest.

    All rows of a track always get the same split, which prevents leakage between train and test.
    """
    return F.when(F.md5("track_id") < "4", "test").otherwise("train")


def is_train() -> Column:
    """Check whether a row belongs to the training split."""
    return F.col("split") == "train"
