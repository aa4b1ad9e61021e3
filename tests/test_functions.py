"""Test column expressions against plain Python reference implementations."""

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from chartmill.functions import dates, ids, measures, numbers, parsing, text


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs: list) -> list:
        df = spark.createDataFrame(pa.table({"value": inputs}))
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def parse_names(delimited: str) -> list[str]:
    return list(dict.fromkeys(filter(None, map(str.strip, delimited.split(", ")))))


DELIMITED_NAME_LISTS = [
    "".join(chars) for n in range(6) for chars in product("a, \u00a0\n", repeat=n)
]


def test_split_names_splits_only_on_comma_space(apply):
    assert apply(text.split_names, DELIMITED_NAME_LISTS) == [
        parse_names(delimited) for delimited in DELIMITED_NAME_LISTS
    ]


def test_has_names_is_consistent_with_splitting(apply):
    assert apply(text.has_names, DELIMITED_NAME_LISTS) == [
        bool(parse_names(delimited)) for delimited in DELIMITED_NAME_LISTS
    ]


def test_blank_to_null_and_has_names_use_same_whitespace_set(apply):
    chars = [chr(code_point) for code_point in range(0x3100)]
    expected = [char not in text.WHITESPACE for char in chars]
    assert apply(text.has_names, chars) == expected
    assert apply(lambda c: text.blank_to_null(c).isNotNull(), chars) == expected


def test_join_and_unjoin_names_round_trip(apply):
    round_trip = apply(
        lambda c: text.unjoin_names(text.join_names(text.split_names(c))),
        DELIMITED_NAME_LISTS,
    )
    assert round_trip == [
        sorted(parse_names(delimited)) for delimited in DELIMITED_NAME_LISTS
    ]


def test_album_id_handles_null_name_and_date(spark):
    album_df = spark.sql(
        "SELECT string(NULL) AS album_name, date(NULL) AS album_release_date"
    )
    assert album_df.select(ids.album_id()).first()[0] == "84fc0c39d3841ccac20aec"


@pytest.mark.parametrize("whole", [16, 2000])
def test_percentages_round_half_up(apply, whole):
    numerators = list(range(whole + 1))
    expected = [
        (Decimal(100 * n) / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for n in numerators
    ]
    actual = apply(lambda c: numbers.rounded_percent(c, F.lit(whole)), numerators)
    assert actual == list(map(float, expected))


def test_percentages_are_null_for_zero_denominator(apply):
    assert apply(lambda c: numbers.rounded_percent(c, c), [0]) == [None]
    assert apply(lambda c: numbers.percent(c, c), [0]) == [None]


def test_credit_weights_round_half_even(apply):
    artist_counts = list(range(1, 4001))
    expected = [
        (Decimal(1) / n).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        for n in artist_counts
    ]
    assert (
        apply(lambda c: measures.credit_weight(c.cast("int")), artist_counts)
        == expected
    )


def test_medium_band_bounds_are_inclusive(apply):
    feature_values = [*map(Decimal, ("0.299", "0.300", "0.700", "0.701")), None]
    bands = apply(lambda _: measures.feature_band("value"), feature_values)
    assert bands == ["Low", "Medium", "Medium", "High", None]


def test_seasons_start_in_december(apply):
    seasons = apply(dates.season, [date(2024, month, 1) for month in range(1, 13)])
    assert seasons == ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + [
        "Autumn"
    ] * 3 + ["Winter"]


def test_bitmap_block_and_bit_uniquely_identify_each_day(apply):
    days = list(range(-200, 200))
    positions = apply(
        lambda c: F.struct(dates.day_block(c), dates.day_bit(c.cast("int"))), days
    )
    assert len(set(positions)) == len(days)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            StringType(),
            {"NA": "NA", " null": " null", "NONE": "NONE"},
            parsing.NULL_TOKENS,
        ),
        (
            IntegerType(),
            {"3.0": 3, "-12": -12, "007": 7},
            ["7.5", "2147483648", "1e2", "3\n", ""],
        ),
        (BooleanType(), {"TRUE": True, "fAlse": False}, ["y", "1", "maybe"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-1-1"],
        ),
        (
            DecimalType(4, 3),
            {"0.1235": Decimal("0.124"), "1": Decimal(1), "5e-04": Decimal("0.001")},
            ["9.9995", "10", "NaN", "fast"],
        ),
    ],
)
def test_parse_field_casts_to_type_or_returns_null(
    apply, data_type, fitting, unfitting
):
    parsed = apply(lambda c: parsing.parse_field(c, data_type), [*fitting, *unfitting])
    assert parsed == [*fitting.values(), *[None] * len(unfitting)]
