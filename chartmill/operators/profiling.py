"""Data profiling reports: missing values, duplicates, distributions and referential integrity."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartmill.functions.numbers import percent, sum_or_zero, weighted_mean
from chartmill.functions.text import join_names
from chartmill.model import AUDIO_COLUMNS, MOVEMENT_COLUMNS, NO_GENRE
from chartmill.operators.combining import (
    aggregate_each,
    create_label_rows,
    union_tables,
    union_with_label,
)
from chartmill.operators.ranking import with_row_number, with_running_total

Bounds = tuple[float, float]

# Why values are missing. Audio features stopped being supplied at some date (missing at random,
# given the date); a movement is missing because the entry is new (missing not at random).
MISSINGNESS_CLASSES = {
    **dict.fromkeys(AUDIO_COLUMNS, "MAR"),
    **dict.fromkeys(MOVEMENT_COLUMNS, "MNAR"),
}
DEFAULT_MISSINGNESS_CLASS = "review"

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_missingness(
    rows: DataFrame, classes: Mapping[str, str] = MISSINGNESS_CLASSES
) -> DataFrame:
    """Report each column's data type, null count and, if it has nulls, missingness class."""
    aggregations = {
        name: {
            "data_type": F.lit(data_type),
            "n_rows": F.count("*"),
            "n_null": F.count("*") - F.count(name),
            "gap_class": F.lit(classes.get(name, DEFAULT_MISSINGNESS_CLASS)),
        }
        for name, data_type in rows.dtypes
    }
    return (
        aggregate_each(rows, "column_name", aggregations)
        .withColumn("null_pct", percent("n_null", "n_rows"))
        .withColumn("missing_class", F.when(F.col("n_null") > 0, F.col("gap_class")))
        .drop("gap_class")
    )


def feed_coverage(feed: DataFrame) -> DataFrame:
    """Return a one-row summary of the raw feed's dates, countries and share of multi-artist rows."""
    chart_counts = feed.groupBy("country", "snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("artists").contains(",")).alias("n_multi_artist"),
    )
    return chart_counts.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count_distinct("snapshot_date").alias("n_days"),
        F.count_distinct("country").alias("n_countries"),
        join_names(F.collect_set("country")).alias("countries"),
        sum_or_zero("n_multi_artist").alias("n_multi_artist"),
    ).withColumn("multi_artist_pct", percent("n_multi_artist", "n_rows"))


def count_duplicates(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with the counts of duplicate rows and duplicated keys. Nulls compare equal."""
    return (
        rows.groupBy(*key_columns)
        .agg(F.count("*").alias("n"))
        .agg(
            sum_or_zero("n").alias("n_rows"),
            F.count("*").alias("n_keys"),
            sum_or_zero(F.col("n") - 1).alias("n_duplicates"),
            F.count_if(F.col("n") > 1).alias("n_repeated_keys"),
        )
    )


def audio_coverage_by_year(
    feed: DataFrame, feature: str = "danceability", minimum_pct: float = 50
) -> DataFrame:
    """Report audio feature coverage per year, and the last year before it drops below `minimum_pct`."""
    first_low_coverage_year = F.min(
        F.when(F.col("coverage_pct") < minimum_pct, F.col("year"))
    )
    return (
        feed.where(F.isnotnull("snapshot_date"))
        .groupBy(F.year("snapshot_date").alias("year"))
        .agg(F.count("*").alias("n_rows"), F.count(feature).alias("n_with_audio"))
        .withColumn("coverage_pct", percent("n_with_audio", "n_rows"))
        .withColumn(
            "suggested_last_year",
            first_low_coverage_year.over(Window.partitionBy()) - 1,
        )
    )


def profile_distributions(
    rows: DataFrame, valid_ranges: Mapping[str, Bounds]
) -> DataFrame:
    """Compute moments, exact quartiles and out-of-range counts for integer columns.

    All statistics are derived from a histogram of the values. Its cumulative counts are computed in
    buckets of 65,536 values, so a high-cardinality column does not overload a single task.
    """
    value, frequency = F.col("value"), F.col("n")
    histogram = (
        rows.unpivot([], list(valid_ranges), "column_name", "value")
        .where(value.isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("stretch", F.shiftright("value", 16))
    )
    totals = histogram.groupBy("column_name").agg(
        F.sum(frequency).alias("n_values"),
        weighted_mean(value, frequency).alias("mean"),
    )
    out_of_range_flags = [
        F.when(F.col("column_name") == name, ~value.between(*bounds))
        for name, bounds in valid_ranges.items()
    ]

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_total") > index, value)).cast("double")

    def quantile(probability: float) -> Column:
        index = (F.col("n_values") - 1) * probability
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    sum_of_squares = F.sum(frequency * F.pow(value - F.col("mean"), 2))
    cumulative_counts = with_running_total(
        histogram, ["column_name"], "stretch", ["value"], frequency
    )
    label_rows = create_label_rows(rows.sparkSession, "column_name", valid_ranges)
    return (
        union_tables([label_rows, cumulative_counts.join(totals, "column_name")])
        .groupBy("column_name")
        .agg(
            sum_or_zero(frequency).alias("n_values"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
            sum_or_zero(F.when(F.coalesce(*out_of_range_flags), frequency)).alias(
                "n_out_of_range"
            ),
        )
    )


def profile_columns(rows: DataFrame, columns: Mapping[str, Bounds | None]) -> DataFrame:
    """Report each column's completeness, exact cardinality and percentage of values within bounds.

    Distinct integers are counted with a bitmap of 64-bit words. Rows are grouped by the words that
    their values fall in, so for narrow ranges such as ranks each task shuffles only a few groups,
    whereas a distinct count would replicate every row once per column. Each non-integer value gets
    its own word.
    """
    word_columns, stat_structs = [], []
    for name, bounds in columns.items():
        word = F.col(name)
        bit = F.when(F.isnotnull(name), F.lit(1).cast("long"))
        if isinstance(rows.schema[name].dataType, IntegralType):
            bit_position = word.bitwiseAND(63).cast("int")
            word = F.shiftright(word, 6)
            bit = F.call_function("shiftleft", bit, bit_position)
        n_in_range = F.count_if(F.col(name).between(*bounds)) if bounds else F.lit(None)
        stats = {
            "column_name": F.lit(name),
            "word": F.col(f"_word_{name}").cast("string"),
            "bits": F.bit_or(bit),
            "n_rows": F.count("*"),
            "n_non_null": F.count(name),
            "n_in_range": n_in_range.cast("long"),
        }
        word_columns.append(word.alias(f"_word_{name}"))
        stat_structs.append(
            F.struct(*[value.alias(field) for field, value in stats.items()])
        )
    sums = [
        F.sum(metric).alias(metric) for metric in ("n_rows", "n_non_null", "n_in_range")
    ]
    word_stats = (
        rows.select(*columns, *word_columns)
        .groupBy(*[f"_word_{name}" for name in columns])
        .agg(F.array(*stat_structs).alias("tallies"))
        .select(F.inline("tallies"))
        .groupBy("column_name", "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("n_distinct"), *sums)
    )
    return _aggregate_profile(word_stats, columns)


def value_counts(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `n_rows` per `column_name` and `value`. Values are cast to string and nulls are included."""
    cells = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in columns
    ]
    by_value = rows.select(F.inline(F.array(*cells))).groupBy("column_name", "value")
    return by_value.agg(F.count("*").alias("n_rows"))


def profile_from_value_counts(
    counts: DataFrame, columns: Mapping[str, Bounds | None]
) -> DataFrame:
    """Compute a table's `profile_columns` report from its `value_counts` alone."""
    numeric_value = F.col("value").try_cast("double")
    is_non_null = F.isnotnull("value").cast("long")
    in_range_flags = [
        F.when(
            F.col("column_name") == name, numeric_value.between(*bounds).cast("long")
        )
        for name, bounds in columns.items()
        if bounds
    ]
    stats = {
        "n_distinct": is_non_null,
        "n_non_null": is_non_null * F.col("n_rows"),
        "n_in_range": F.coalesce(*in_range_flags, F.lit(None).cast("long"))
        * F.col("n_rows"),
    }
    return _aggregate_profile(counts.withColumns(stats), columns)


def _aggregate_profile(partial_stats: DataFrame, columns: Iterable[str]) -> DataFrame:
    n_rows = sum_or_zero("n_rows")
    n_non_null = sum_or_zero("n_non_null")
    return (
        union_tables(
            [
                create_label_rows(partial_stats.sparkSession, "column_name", columns),
                partial_stats,
            ]
        )
        .groupBy("column_name")
        .agg(
            n_rows.alias("n_rows"),
            n_non_null.alias("n_non_null"),
            sum_or_zero("n_distinct").alias("cardinality"),
            F.coalesce(percent(n_non_null, n_rows), F.lit(0.0)).alias(
                "completeness_pct"
            ),
            percent(F.sum("n_in_range"), n_non_null).alias("in_range_pct"),
        )
    )


def compare_completeness(profiles: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compare the `source` and `warehouse` layers' profiles. A delta within the tolerance is null."""

    def get_metric(layer: str, column: str) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.col(column)))

    before = get_metric("source", "completeness_pct")
    after = get_metric("warehouse", "completeness_pct")
    # Round off floating-point error first, as it could make an exact half round the wrong way.
    delta = F.round(after - before, 12)
    return (
        profiles.groupBy("table_name", "column_name")
        .agg(
            before.alias("source_pct"),
            after.alias("warehouse_pct"),
            (get_metric("source", "n_rows") - get_metric("warehouse", "n_rows")).alias(
                "rows_lost"
            ),
            F.when(F.abs(delta) > tolerance, F.round(delta, 1)).alias("delta_points"),
            get_metric("warehouse", "in_range_pct").alias("warehouse_in_range_pct"),
        )
        .dropna(subset=["source_pct", "warehouse_pct"])
    )


def row_count(rows: DataFrame, name: str = "n_rows") -> DataFrame:
    """Return the row count as a one-row DataFrame."""
    return rows.agg(F.count("*").alias(name))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` per `table_name`. A store can report its own tables' row counts without a scan."""
    return union_with_label(
        "table_name", {name: row_count(rows) for name, rows in tables.items()}
    )


class ForeignKey(NamedTuple):
    """A foreign key: every value of the child's `key` column should exist in the parent's."""

    child: DataFrame
    parent: DataFrame
    key: str


def check_foreign_keys(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Count child rows, orphan rows, missing keys and duplicate parent keys per `relation`.

    A child row with a null key is an orphan. Both sides of all relations are counted by key in one
    aggregation, so there is no join for a hot key to skew. Each table is scanned once, and there is
    a single shuffle.
    """
    key_types = {fk.child.schema[fk.key].dataType for fk in foreign_keys.values()}
    columns = {f"key_{data_type.typeName()}": data_type for data_type in key_types}
    keys_by_table: dict[DataFrame, list[Column]] = {}
    for relation, (child, parent, key) in foreign_keys.items():
        key_type = child.schema[key].dataType
        key_values = [
            (F.col(key) if data_type == key_type else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in columns.items()
        ]
        for table, is_child in ((child, True), (parent, False)):
            tags = F.lit(relation).alias("relation"), F.lit(is_child).alias("is_child")
            keys_by_table.setdefault(table, []).append(F.struct(*tags, *key_values))

    spark = next(iter(keys_by_table)).sparkSession
    sides = [
        table.select(F.inline(F.array(*keys))) for table, keys in keys_by_table.items()
    ]
    rows = union_tables([create_label_rows(spark, "relation", foreign_keys), *sides])
    key_cols = list(columns)
    has_key = F.greatest(F.lit(False), *map(F.isnotnull, key_cols))
    is_orphan = F.col("n_parents") == 0
    return (
        rows.groupBy("relation", *key_cols)
        .agg(
            F.count_if("is_child").alias("n_children"),
            F.count_if(~F.col("is_child") & has_key).alias("n_parents"),
        )
        .groupBy("relation")
        .agg(
            F.sum("n_children").alias("n_rows"),
            sum_or_zero(F.when(is_orphan, F.col("n_children"))).alias("n_orphans"),
            F.count_if(is_orphan & has_key).alias("n_missing_keys"),
            F.count_if(F.col("n_parents") > 1).alias("n_repeated_keys"),
        )
    )


def genre_distribution(members: DataFrame) -> DataFrame:
    """Report the share of members per `population` and `genre`, and each population's label coverage."""
    population_window = Window.partitionBy("population")
    n_total = F.sum("n_members").over(population_window)
    shares = (
        members.groupBy(
            "population", F.coalesce("genre", F.lit(NO_GENRE)).alias("label")
        )
        .agg(F.count("*").alias("n_members"), F.count("genre").alias("n_labelled"))
        .select(
            "population",
            F.col("label").alias("genre"),
            "n_members",
            percent("n_members", n_total).alias("share_pct"),
            percent(F.sum("n_labelled").over(population_window), n_total).alias(
                "coverage_pct"
            ),
        )
    )
    return with_row_number(shares, ["population"], [F.desc("n_members"), "genre"])
