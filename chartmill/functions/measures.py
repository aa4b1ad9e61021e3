"""Column expressions for chart points, audio feature bands and artist credit weights."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.model import CHART_SIZE

# Inclusive bounds of the Medium band. Values below are Low and values above are High.
MEDIUM_BAND = (Decimal("0.3"), Decimal("0.7"))


def chart_points() -> Column:
    """Convert the daily rank to points, from 50 (first) to 1 (last). Unlike ranks, points are additive."""
    return CHART_SIZE + 1 - F.col("daily_rank")


def feature_band(feature: str) -> Column:
    """Bin an audio feature as Low, Medium or High, preserving nulls."""
    value, (low, high) = F.col(feature), MEDIUM_BAND
    return (
        F.when(value < low, "Low")
        .when(value <= high, "Medium")
        .when(value > high, "High")
    )


def credit_weight(n_artists: Column) -> Column:
    """Return each artist's share of a track: 1 / n_artists, rounded half-even to four decimals."""
    return F.bround(F.try_divide(F.lit(Decimal(1)), n_artists), 4).cast("decimal(5,4)")
