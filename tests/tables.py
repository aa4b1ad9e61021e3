"""Helpers for building small input tables in tests."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.model import MEASURES, UNIT_FEATURES
from chartmill.scratch import materialize

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DATE = pa.date32()

COLUMNS = {
    "chart_feed": {
        "row_seq": LONG,
        **dict.fromkeys(("track_id", "name", "artists", "country"), TEXT),
        "snapshot_date": DATE,
        **dict.fromkeys(MEASURES, INT),
        "is_explicit": pa.bool_(),
        "duration_ms": INT,
        "album_name": TEXT,
        "album_release_date": DATE,
        **dict.fromkeys(UNIT_FEATURES, pa.decimal128(4, 3)),
        **dict.fromkeys(("tempo", "loudness"), pa.decimal128(6, 3)),
        **dict.fromkeys(("key", "mode", "time_signature"), INT),
    },
    "feed_files": {"file_id": LONG, "file_name": TEXT, "content": TEXT},
    "tag_catalogue": {
        "row_seq": LONG,
        **dict.fromkeys(("track_id", "artist", "genre", "tags"), TEXT),
    },
    "lookup_responses": {
        "response_id": LONG,
        "artist_id": TEXT,
        "status": INT,
        "body": TEXT,
    },
    "lookup_log": {
        "log_seq": LONG,
        **dict.fromkeys(("artist_id", "name", "genres_raw", "genre"), TEXT),
    },
    "market_meta": {
        **dict.fromkeys(("country_code", "country_name", "continent"), TEXT),
        **dict.fromkeys(("subregion", "language", "income_group"), TEXT),
        "population": LONG,
        "gdp_per_capita": pa.decimal128(12, 2),
    },
    "genre_rules": {"rule_id": LONG, "rule_set": TEXT, "keyword": TEXT, "label": TEXT},
}

DEFAULT_FEED_ROW = {
    "track_id": "t1",
    "name": "Alpha",
    "artists": "Ada",
    "country": "IT",
    "snapshot_date": date(2024, 1, 1),
    "daily_rank": 1,
    "popularity": 50,
    "is_explicit": False,
    "duration_ms": 200_000,
    "album_name": "First",
    "album_release_date": date(1999, 12, 31),
    **dict.fromkeys(UNIT_FEATURES, Decimal("0.500")),
    "tempo": Decimal("120.000"),
    "loudness": Decimal("-6.000"),
    "key": 0,
    "mode": 1,
    "time_signature": 4,
}


def make_feed_rows(*overrides: dict) -> list[dict]:
    """Build feed rows in arrival order by applying each dict of overrides to the default row."""
    return [
        {**DEFAULT_FEED_ROW, "row_seq": seq, **row}
        for seq, row in enumerate(overrides, 1)
    ]


def make_arrow_table(table: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow input table from dicts keyed by column name or tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[table], row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table]))


def make_input_df(
    spark: SparkSession, table: str, rows: list[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def generate_feed_df(spark, n_rows: int, **column_exprs: str) -> DataFrame:
    """Generate default feed rows with a zero-based `row_seq`, overriding columns with SQL on it."""
    row_seq = F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1).cast("long")))
    base_df = make_input_df(spark, "chart_feed", make_feed_rows({})).withColumn(
        "row_seq", row_seq
    )
    return materialize(
        base_df.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
    )


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write all input tables to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def values(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a small DataFrame into a dict by unique key: scalars for one column, else tuples."""
    rows = df.select(key, *columns).collect()
    by_key = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key
