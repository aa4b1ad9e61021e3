"""Calendar attributes and bitmask helpers for counting distinct days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

DAYS_PER_BLOCK = 64


def month_key(date: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(date) * 100 + F.month(date)


def month_index(date: Column | str) -> Column:
    """Return a sequential month number that is continuous across years."""
    return F.year(date) * 12 + F.month(date)


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(date) * 100 + F.dayofmonth(date)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def season(date: Column | str) -> Column:
    """Return the northern hemisphere season for the date."""
    return F.get(F.lit(list(SEASONS)), (F.month(date) % 12 / 3).cast("int"))


def decade(date: Column | str) -> Column:
    """Return the decade label, such as "1990s"."""
    return F.concat((F.floor(F.year(date) / 10) * 10).cast("string"), F.lit("s"))


def day_block(day_number: Column) -> Column:
    """Return the index of the 64-day block that contains the day."""
    return F.floor(day_number / DAYS_PER_BLOCK).cast("int")


def day_bit(day_number: Column) -> Column:
    """Return a bitmask with only the day's bit set within its block.

    Aggregating with `bit_or` and applying `bit_count` gives an exact distinct day count using a
    fixed-size buffer, whereas `count_distinct` would shuffle one row per day.
    """
    bit_index = day_number.bitwiseAND(DAYS_PER_BLOCK - 1)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
