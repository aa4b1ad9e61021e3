"""Find rows of a stored star schema that violate key, foreign key, domain or length constraints.

`star_rules` counts violations to decide whether a build can be published; this module returns the
rows. Keys are checked on their own, and the few duplicate or orphaned ones are then joined back to
the rows, so a table with few or no violations is never shuffled in full.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.concurrency import run_concurrently
from chartmill.functions.dates import SEASONS
from chartmill.functions.numbers import sum_or_zero
from chartmill.model import CHART_SIZE
from chartmill.operators.cleaning import is_chart_entry
from chartmill.operators.combining import fits_broadcast, union_tables, union_with_label
from chartmill.operators.joining import salted_join
from chartmill.operators.star_rules import BAND_COLUMNS, BANDS, TEXT_WIDTHS, count_keys
from chartmill.scratch import materialize_with_metrics

# Surrogate and natural keys of each table.
TABLE_KEYS = {
    "dim_date": [("date_key",), ("snapshot_date",)],
    "dim_market": [("country_key",), ("market",)],
    "dim_genre": [("genre_key",), ("genre_name",)],
    "dim_track": [("track_key",), ("track_id",)],
    "dim_artist": [("artist_key",), ("artist_id",)],
    "dim_album": [("album_key",), ("album_id",)],
    "bridge_artist": [("artist_group_key", "artist_key")],
    "fact_chart": [("date_key", "country_key", "track_key", "album_key")],
}

# Each table's foreign keys, mapped to their parent tables, which use the same column names.
FOREIGN_KEYS = {
    "dim_track": {"genre_key": "dim_genre"},
    "dim_artist": {"genre_key": "dim_genre"},
    "bridge_artist": {"artist_key": "dim_artist"},
    "fact_chart": {
        "date_key": "dim_date",
        "country_key": "dim_market",
        "track_key": "dim_track",
        "album_key": "dim_album",
        "artist_group_key": "bridge_artist",
    },
}
NULLABLE_FOREIGN_KEYS = ("genre_key",)

# Overhead per broadcast key, excluding its values.
_KEY_BYTES = 64


def offending_rows(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return every violating `row` as JSON, once per `table_name` and `rule_name`.

    - `key`: a key is null or duplicated; all rows with a duplicate key are reported.
    - `link`: a foreign key has no parent row. Only the genre foreign key is nullable.
    - `domain`: a calendar attribute, duration, band, weight or measure is invalid.
    - `length`: a string has more code points than its column allows.
    """
    spark = star["fact_chart"].sparkSession
    violations = run_concurrently(
        spark, *[partial(_find_table_violations, star, table) for table in TABLE_KEYS]
    )
    return union_with_label("table_name", dict(zip(TABLE_KEYS, violations)))


def summarize_audit(star: Mapping[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Return `n_rows` and `n_violations` for each table and applicable rule."""
    rule_key = ["table_name", "rule_name"]
    row_counts = {
        table: star[table]
        .agg(F.count("*").alias("n_rows"))
        .select(F.explode(F.lit(_get_rule_names(table))).alias("rule_name"), "n_rows")
        for table in TABLE_KEYS
    }
    violation_counts = violations.groupBy(rule_key).agg(
        F.count("*").alias("n_violations")
    )
    return (
        union_with_label("table_name", row_counts)
        .join(violation_counts, rule_key, "left")
        .fillna(0)
    )


def _get_rule_names(table: str) -> list[str]:
    rules = {
        "key": TABLE_KEYS,
        "link": FOREIGN_KEYS,
        "domain": _domain_constraints(),
        "length": TEXT_WIDTHS,
    }
    return [name for name, tables in rules.items() if table in tables]


def _domain_constraints() -> dict[str, Column]:
    """Return the predicate each table's rows must satisfy. A null result counts as a violation."""
    has_invalid_band = _any_true(~F.col(band).isin(*BANDS) for band in BAND_COLUMNS)
    expected_score = CHART_SIZE + 1 - F.col("daily_rank").cast("long")
    return {
        "dim_date": F.col("month").between(1, 12)
        & F.col("quarter").between(1, 4)
        & F.col("season").isin(*SEASONS),
        "dim_track": (F.col("duration_ms") > 0) & ~has_invalid_band,
        "bridge_artist": (F.col("weight_factor") > 0) & (F.col("weight_factor") <= 1),
        "fact_chart": is_chart_entry() & (F.col("performance_score") == expected_score),
    }


def _find_table_violations(star: Mapping[str, DataFrame], table: str) -> DataFrame:
    df = star[table]
    keys = TABLE_KEYS[table]
    foreign_keys = FOREIGN_KEYS.get(table, {})
    duplicate_keys = {
        f"_shared_{key[0]}": count_keys(df, key).where(F.col("count") > 1).select(*key)
        for key in keys
    }
    orphaned_keys = {
        f"_orphaned_{key}": df.select(key)
        .distinct()
        .join(star[parent], key, "left_anti")
        for key, parent in foreign_keys.items()
    }
    widths = TEXT_WIDTHS.get(table, {})
    required_foreign_keys = [
        name for name in foreign_keys if name not in NULLABLE_FOREIGN_KEYS
    ]
    is_violated = {
        "key": _any_true(
            [
                *map(F.col, duplicate_keys),
                *(F.isnull(name) for key in keys for name in key),
            ]
        ),
        "link": _any_true(
            [*map(F.col, orphaned_keys), *map(F.isnull, required_foreign_keys)]
        ),
        "domain": ~_domain_constraints().get(table, F.lit(True)).eqNullSafe(True),
        "length": _any_true(F.length(name) > width for name, width in widths.items()),
    }
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated[name], name) for name in is_violated])
    )
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return (
        _with_key_match_flags(df, {**duplicate_keys, **orphaned_keys})
        .where(_any_true(is_violated.values()))
        .select(F.explode(violated_rules).alias("rule_name"), row_json.alias("row"))
    )


def _with_key_match_flags(
    df: DataFrame, keys_by_flag: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a flag column per DataFrame of distinct keys, true where the row matches one of them."""
    all_keys, byte_sizes = materialize_with_metrics(
        union_tables(
            keys.dropna().select(F.struct("*").alias(flag))
            for flag, keys in keys_by_flag.items()
        ),
        **{
            flag: sum_or_zero(F.octet_length(F.to_json(flag)) + _KEY_BYTES)
            for flag in keys_by_flag
        },
    )
    flagged = df
    for flag, keys in keys_by_flag.items():
        lookup = all_keys.select(
            F.col(flag).alias("_key"), F.lit(True).alias(flag)
        ).dropna()
        keyed = flagged.withColumn("_key", F.struct(*keys.columns))
        flagged = _left_join_lookup(
            keyed, lookup, byte_sizes[flag], spread_by=df.columns
        ).drop("_key")
    return flagged


def _left_join_lookup(
    df: DataFrame, lookup: DataFrame, lookup_bytes: int, spread_by: Sequence[str]
) -> DataFrame:
    if fits_broadcast(lookup_bytes):
        return df.join(F.broadcast(lookup), "_key", "left")
    return salted_join(df, lookup, "_key", F.struct(*spread_by), "left")


def _any_true(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)
