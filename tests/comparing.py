"""Helpers for comparing query results with each other and with their SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmill.queries.definitions import has_sql, get_query_sql

# Maps each query with a column that SQL cannot express, such as a surrogate key or a prediction,
# to the SQL definition of its remaining columns.
PARTIAL_SQL_DEFINITIONS = {
    "profile_feed": "column_gaps",
    "build_dim_market": "market_cards",
    "build_dim_genre": "genre_hierarchy",
    "build_dim_track": "banded_tracks",
    "build_dim_artist": "labelled_artists",
    "build_dim_album": "dated_albums",
    "build_artist_bridge": "artist_groups",
    "market_brief": "brief_figures",
    "compare_genre_scenes": "genre_scene_figures",
    "artist_collaboration_groups": "collaborator_counts",
    "learn_track_genre": "genre_examples",
    "learn_top_ten_breakout": "breakout_examples",
    "learn_missing_audio": "audio_examples",
    "cluster_market_tastes": "market_sound_profiles",
}


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(folder, get_query_sql(name))


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, query: str) -> None:
    """Assert that a query's result matches its SQL definition on the columns the SQL covers."""
    result = _to_arrow(result)
    if has_sql(query):
        assert_same_rows(result, run_sql_definition(folder, query))
    else:
        expected = run_sql_definition(folder, PARTIAL_SQL_DEFINITIONS[query])
        assert_same_rows(result.select(expected.column_names), expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sorted_rows(table: pa.Table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*[column.to_pylist() for column in sorted_table.columns])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
