"""Row-level constraints for the normalized tables, checked by query since Parquet enforces none.

A rule set maps each rule name to its violation condition. As with a SQL CHECK constraint, a
condition that evaluates to null is not a violation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.ids import ID_LENGTH
from chartmill.model import GRAIN, UNIT_FEATURES, TYPICAL_DURATION_RANGE_MS
from chartmill.operators.cleaning import out_of_range
from chartmill.operators.combining import aggregate_each, union_tables

Rules = Mapping[str, Column]

MAX_TITLE_LENGTH = 500
MAX_ARTIST_NAME_LENGTH = 255

# Track attributes validated by `feed_rules`.
CHECKED_ATTRIBUTES = ("duration_ms", *UNIT_FEATURES, "key", "mode")


class IntegrityError(ValueError):
    """Raised when missing, duplicate or orphaned keys prevent tables from being published."""


def require_no_violations(report: DataFrame, *count_columns: str) -> None:
    """Raise IntegrityError if the report (one row per check) has any positive violation count."""
    failed_checks = report.where(F.greatest(F.lit(0), *count_columns) > 0).collect()
    if failed_checks:
        raise IntegrityError("; ".join(str(check.asDict()) for check in failed_checks))


def _missing_or_out_of_range(column: str) -> Column:
    return F.isnull(column) | out_of_range(column)


def not_null_rules(prefix: str, *columns: str) -> Rules:
    """Return a NOT NULL rule for each column."""
    return {f"{prefix}_{column}_missing": F.isnull(column) for column in columns}


def feed_rules() -> Rules:
    """Return data quality rules for wide feed rows. Cleaning counts violations but keeps the rows."""
    min_duration_ms, max_duration_ms = TYPICAL_DURATION_RANGE_MS
    return {
        **{
            column: out_of_range(column)
            for column in ("daily_rank", "popularity", *UNIT_FEATURES)
        },
        **{column: _missing_or_out_of_range(column) for column in ("key", "mode")},
        "duration_short": F.col("duration_ms") < min_duration_ms,
        "duration_long": F.col("duration_ms") > max_duration_ms,
    }


def entry_rules() -> Rules:
    """Return the validation rules a chart row must pass to be loaded."""
    return {
        "entry_rank": _missing_or_out_of_range("daily_rank"),
        "entry_popularity": out_of_range("popularity"),
    }


def track_rules() -> Rules:
    """Return the validation rules for tracks."""
    return {
        "track_id_length": F.length("track_id") > ID_LENGTH,
        "track_name_length": F.length("name") > MAX_TITLE_LENGTH,
        "track_duration": F.isnull("duration_ms") | (F.col("duration_ms") <= 0),
        "track_key": out_of_range("key"),
        "track_mode": out_of_range("mode"),
        "track_time_signature": out_of_range("time_signature"),
        "track_feature": F.greatest(*map(out_of_range, UNIT_FEATURES)),
    }


def artist_rules() -> Rules:
    """Return the validation rules for artists."""
    return {"artist_name_length": F.length("name") > MAX_ARTIST_NAME_LENGTH}


def album_rules() -> Rules:
    """Return the validation rules for albums."""
    return {"album_name_length": F.length("name") > MAX_TITLE_LENGTH}


def violates_any_rule(rules: Rules) -> Column:
    """Return whether a row violates at least one rule. The result is never null."""
    return F.greatest(F.lit(False), *rules.values())


def violated_rule_names(rules: Rules) -> Column:
    """Return an array with the names of the rules a row violates."""
    return F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the checked rows and violations for each rule."""
    count_exprs = {
        name: {"n_checked": F.count("*"), "n_violations": F.count_if(is_violated)}
        for name, is_violated in rules.items()
    }
    return aggregate_each(df, "rule_name", count_exprs)


def find_violations(df: DataFrame, rules: Rules, row_id: Column) -> DataFrame:
    """Return one row per violation, with the `rule_name` and the failing row's `id`."""
    rule_name = F.explode(violated_rule_names(rules)).alias("rule_name")
    return df.where(violates_any_rule(rules)).select(rule_name, row_id.alias("id"))


def constraint_violations(
    chart_rows: DataFrame, tracks: DataFrame, artists: DataFrame, albums: DataFrame
) -> DataFrame:
    """Return all constraint violations in chart rows, tracks, artist names and album names."""
    return union_tables(
        [
            find_violations(chart_rows, entry_rules(), F.concat_ws("|", *GRAIN)),
            find_violations(tracks, track_rules(), F.col("track_id")),
            find_violations(artists, artist_rules(), F.col("name")),
            find_violations(albums, album_rules(), F.col("name")).distinct(),
        ]
    )
