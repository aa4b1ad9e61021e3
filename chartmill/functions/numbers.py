"""Ratios and means using integer arithmetic, so ties and rounding do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total without rounding, or null if `total` is 0."""
    return F.try_divide(_to_column(part) * 100, total)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide two non-negative integers exactly and round half up. Null if the denominator is 0."""
    scale = 10**decimals
    denominator = _to_column(denominator)
    adjusted_numerator = _to_column(numerator) * (2 * scale) + denominator
    return F.when(
        denominator > 0,
        F.call_function("div", adjusted_numerator, denominator * 2) / scale,
    )


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total, rounded half up to one decimal."""
    return rounded_ratio(_to_column(part) * 100, total, decimals=1)


def to_fixed_point(value: Column | str, scale_factor: int) -> Column:
    """Convert a value to a fixed-point integer, e.g. thousandths for a scale factor of 1000."""
    return F.rint(_to_column(value).cast("double") * scale_factor).cast("long")


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def sum_or_zero(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mean(
    value: Column | str, weight: Column | str, divisor: int = 1
) -> Column:
    """Return the weighted mean aggregate of value / divisor with integer weights, ignoring nulls."""
    value = _to_column(value)
    weight = _to_column(weight).cast("long")
    return F.try_divide(
        F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)) * divisor
    )


def feature_mean(feature: str, weight: Column | str) -> Column:
    """Return the weighted mean aggregate of an audio feature, which has three decimal places."""
    return weighted_mean(to_fixed_point(feature, 1000), weight, divisor=1000)
