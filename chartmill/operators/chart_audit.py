"""Audit each market's daily charts for missing days, completeness and consistent rank movement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.functions.dates import month_index
from chartmill.functions.numbers import sum_or_zero
from chartmill.model import CHART_SIZE, TRACK_MARKET_KEY
from chartmill.operators.cleaning import is_chart_entry
from chartmill.scratch import materialize

COMPLETE = "complete"
FAULTY = "faulty"
MISSING = "missing"

_CHART_KEY = ["market", "snapshot_date"]


def audit_charts(clean_df: DataFrame) -> DataFrame:
    """Return one row per expected chart, with its `status` and data quality counts.

    A chart is expected on every date with data in any market, between that market's first and last
    dates. It is missing if it has no valid entries, complete if each rank appears exactly once, and
    faulty otherwise. A mismatch is an entry with a null or incorrect movement whose track charted
    in the same market exactly one (or seven) days earlier. Mismatches do not affect the status.
    """
    received_charts = materialize(_summarize_received_charts(clean_df))
    n_missing_ranks = CHART_SIZE - F.col("n_ranks")
    status = (
        F.when(F.col("n_entries") == 0, MISSING)
        .when((n_missing_ranks == 0) & (F.col("n_doubled_ranks") == 0), COMPLETE)
        .otherwise(FAULTY)
    )
    return (
        _build_expected_charts(received_charts)
        .join(received_charts, _CHART_KEY, "left")
        .fillna(0)
        .select(
            *_CHART_KEY,
            status.alias("status"),
            "n_entries",
            n_missing_ranks.cast("int").alias("n_missing_ranks"),
            F.col("n_doubled_ranks").cast("int"),
            "n_daily_mismatches",
            "n_weekly_mismatches",
        )
    )


def _summarize_received_charts(clean_df: DataFrame) -> DataFrame:
    """Aggregate audit counts for each chart with clean rows. Invalid entries get a null `rank`."""
    is_ranked = F.isnotnull("rank")
    n_rows_at_rank = F.col("n_holders")
    return (
        clean_df.withColumn("rank", F.when(is_chart_entry(), F.col("daily_rank")))
        .withColumn("day", F.unix_date("snapshot_date"))
        .select(
            *_CHART_KEY,
            "rank",
            _is_movement_inconsistent("daily_movement", days=1).alias("daily"),
            _is_movement_inconsistent("weekly_movement", days=7).alias("weekly"),
        )
        .groupBy(*_CHART_KEY, "rank")
        .agg(
            F.count("*").alias("n_holders"),
            F.count_if("daily").alias("daily"),
            F.count_if("weekly").alias("weekly"),
        )
        .groupBy(*_CHART_KEY)
        .agg(
            sum_or_zero(F.when(is_ranked, n_rows_at_rank)).alias("n_entries"),
            F.count("rank").alias("n_ranks"),
            F.count_if(is_ranked & (n_rows_at_rank > 1)).alias("n_doubled_ranks"),
            F.sum("daily").alias("n_daily_mismatches"),
            F.sum("weekly").alias("n_weekly_mismatches"),
        )
    )


def _is_movement_inconsistent(movement_column: str, days: int) -> Column:
    lookback_window = (
        Window.partitionBy(*TRACK_MARKET_KEY).orderBy("day").rangeBetween(-days, -days)
    )
    expected_movement = F.max("rank").over(lookback_window) - F.col("rank")
    return expected_movement.isNotNull() & ~expected_movement.eqNullSafe(
        F.col(movement_column)
    )


def _build_expected_charts(received_charts: DataFrame) -> DataFrame:
    """Pair each market with the chart dates in its range, joining on month to limit fan-out."""
    chart_dates = received_charts.select(
        "snapshot_date", month_index("snapshot_date").alias("month")
    ).distinct()
    months = F.explode(F.sequence(month_index("first_day"), month_index("last_day")))
    return (
        received_charts.groupBy("market")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
        )
        .withColumn("month", months)
        .join(chart_dates, "month")
        .where(F.col("snapshot_date").between(F.col("first_day"), F.col("last_day")))
        .select(*_CHART_KEY)
    )
