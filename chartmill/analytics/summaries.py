"""Wrappers that let analyses derived from other results take `Charts` directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartmill.analytics import briefs, overlap, rankings
from chartmill.analytics.base import Charts
from chartmill.operators.combining import create_label_rows


def listed_overlap(charts: Charts, markets: Sequence[str]) -> DataFrame:
    """Compare the given markets by their overlap with the global chart."""
    markets_df = create_label_rows(
        charts.market_meta.sparkSession, "market", dict.fromkeys(markets)
    )
    return overlap.listed_overlap(charts, markets_df)


def overlap_by_continent(charts: Charts) -> DataFrame:
    """Return the mean market overlap per continent and overall."""
    return overlap.overlap_by_continent(overlap.market_overlap(charts))


def overlap_extremes(charts: Charts, k: int = 7) -> DataFrame:
    """Return the k markets with the lowest and the k with the highest global chart overlap."""
    return overlap.overlap_extremes(overlap.market_overlap(charts), k)


def trend_verdict(charts: Charts) -> DataFrame:
    """Classify whether each market is converging with or diverging from the global chart."""
    return overlap.trend_verdict(overlap.overlap_trend(charts))


def market_briefs(charts: Charts) -> DataFrame:
    """Summarize each market and week: chart size, mood, energy and top three titles."""
    return briefs.market_briefs(rankings.weekly_chart(charts))
