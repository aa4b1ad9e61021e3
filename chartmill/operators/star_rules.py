"""Row-level star schema rules. As in `constraints`, each is a predicate that matches violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.dates import SEASONS
from chartmill.functions.ids import ID_LENGTH
from chartmill.functions.measures import chart_points
from chartmill.operators.cleaning import out_of_range
from chartmill.operators.combining import union_tables
from chartmill.operators.constraints import (
    MAX_ARTIST_NAME_LENGTH,
    MAX_TITLE_LENGTH,
    Rules,
    not_null_rules,
    count_violations,
)
from chartmill.operators.stretches import Stretches

BANDS = ("Low", "Medium", "High")
BAND_COLUMNS = ("mood_band", "energy_band", "valence_band")
COUNTRY_CODE_LENGTH = 2

# Text column widths required in a target database.
TEXT_WIDTHS = {
    "dim_genre": {"genre_name": 100, "macro_genre": 50},
    "dim_market": {
        "country_name": 100,
        "continent": 50,
        "subregion": 100,
        "language": 50,
        "income_group": 30,
    },
    "dim_track": {"track_id": ID_LENGTH, "name": MAX_TITLE_LENGTH},
    "dim_artist": {"name": MAX_ARTIST_NAME_LENGTH, "genre_raw": 500},
    "dim_album": {"name": MAX_TITLE_LENGTH},
}

UNIQUE_KEYS = {
    "bridge_artist": ("artist_group_key", "artist_key"),
    "fact_chart": ("date_key", "country_key", "track_key"),
}


def check_star_rules(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_checked`, `n_violations` and `is_binding` (whether it is enforced) per `rule_name`.

    Only a faulty build violates an enforced rule. Warning rules can be violated by the data itself,
    such as a very long title, and flag problems to expect when loading the tables into a database.
    """
    enforced_rules = _enforced_rules()
    warning_rules = _warning_rules()
    counts = [
        count_violations(
            star[table], {**enforced_rules[table], **warning_rules.get(table, {})}
        )
        for table in enforced_rules
    ]
    for table, key in UNIQUE_KEYS.items():
        duplicate_key_rule = {f"{table}_key_repeated": F.col("count") > 1}
        counts.append(
            count_violations(count_keys(star[table], key), duplicate_key_rule)
        )
    warning_names = [name for rules in warning_rules.values() for name in rules]
    return union_tables(counts).withColumn(
        "is_binding", ~F.col("rule_name").isin(warning_names)
    )


def count_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the `count` of each key. For daily series, only potential duplicates are shuffled."""
    keys = df.select(*key_columns)
    if "date_key" not in key_columns or len(key_columns) == 1:
        return keys.groupBy(*key_columns).count()
    duplicate_filter = Stretches(
        keys.drop("date_key").columns, F.col("date_key")
    ).repeats(keys)
    unique_keys = duplicate_filter.others(keys).withColumn("count", F.lit(1))
    return (
        duplicate_filter.likely(keys)
        .groupBy(*key_columns)
        .count()
        .unionByName(unique_keys)
    )


def _enforced_rules() -> dict[str, Rules]:
    return {
        "dim_date": {
            **not_null_rules(
                "dim_date",
                "snapshot_date",
                "year",
                "quarter",
                "month",
                "week",
                "season",
            ),
            "dim_date_month": ~F.col("month").between(1, 12),
            "dim_date_quarter": ~F.col("quarter").between(1, 4),
            "dim_date_season": ~F.col("season").isin(*SEASONS),
        },
        "dim_market": not_null_rules(
            "dim_market", "market", "country_name", "continent"
        ),
        "dim_genre": not_null_rules("dim_genre", "genre_name", "macro_genre"),
        "dim_track": {
            **not_null_rules("dim_track", "track_id", "name"),
            **{f"dim_track_{band}": ~F.col(band).isin(*BANDS) for band in BAND_COLUMNS},
        },
        "dim_artist": not_null_rules("dim_artist", "artist_id", "name"),
        "dim_album": not_null_rules("dim_album", "album_id", "name"),
        "bridge_artist": {
            **not_null_rules("bridge_artist", "weight_factor"),
            "bridge_artist_weight": ~F.col("weight_factor").between(0, 1),
        },
        "fact_chart": {
            **not_null_rules("fact_chart", "daily_rank", "performance_score"),
            "fact_chart_rank": out_of_range("daily_rank"),
            "fact_chart_popularity": out_of_range("popularity"),
            "fact_chart_score": F.col("performance_score") != chart_points(),
        },
    }


def _warning_rules() -> dict[str, Rules]:
    rules = {
        table: {
            f"{table}_{name}_length": F.length(name) > width
            for name, width in widths.items()
        }
        for table, widths in TEXT_WIDTHS.items()
    }
    # Regional chart codes are valid, but too long for a country code column.
    rules["dim_market"]["dim_market_market_length"] = (
        F.length("market") > COUNTRY_CODE_LENGTH
    )
    rules["dim_track"]["dim_track_duration"] = F.coalesce("duration_ms", F.lit(0)) <= 0
    # Weights are rounded to four decimals, so they round to zero in a group of 20,000 artists.
    return {
        **rules,
        "bridge_artist": {"bridge_artist_weight_zero": F.col("weight_factor") == 0},
    }
