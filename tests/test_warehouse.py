"""Test the full refresh: stored tables, failure handling and analyses of the warehouse."""

from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.sql import functions as F

from chartmill import FeedCharts, Inputs, Store, Warehouse, files, refresh
from chartmill.analytics import (
    artists,
    best_titles,
    cubes,
    genres,
    overlap,
    rankings,
    sound,
    titles,
)
from chartmill.functions.ids import hashed_key
from chartmill.operators import keys
from chartmill.operators.combining import union_tables
from chartmill.operators.constraints import IntegrityError
from chartmill.operators.star_rules import check_star_rules
from chartmill.plans import enrichment, publishing
from chartmill.plans.loading import NORMALIZED_TABLES, load_normalized
from chartmill.plans.warehouse import STAR_TABLES, build_warehouse
from chartmill.queries.definitions import get_query_sql
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

ANALYSES = {
    "market_overlap": overlap.market_overlap,
    "divergence_drilldown": overlap.divergence_drilldown,
    "weekly_chart": rankings.weekly_chart,
    "universal_hits": rankings.universal_hits,
    "income_group_best_titles": best_titles.income_group_best_titles,
    "weekly_cube": cubes.weekly_cube,
    "points_cube": cubes.points_cube,
    "top_artist_genres": genres.top_artist_genres,
    "audio_profile_by_region": sound.profiles_by_region,
    "hits_vs_all_tracks": sound.hits_vs_all_tracks,
    "track_detail": titles.track_detail,
    "artist_weighted_points": artists.artist_weighted_points,
    "artist_titles": artists.artist_titles,
    "artist_collaboration_groups": artists.collaboration_groups,
    "search_artists": lambda charts: artists.search_artists(charts, "kA"),
}


@pytest.fixture(scope="module")
def output(spark, awkward_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    refresh(Inputs(spark, awkward_folder), str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def stored(spark, output):
    return Warehouse.open(spark, output / "warehouse")


@pytest.fixture(scope="module", params=["stored", "derived"])
def charts(spark, request, stored, awkward_folder):
    return (
        stored
        if request.param == "stored"
        else FeedCharts(Inputs(spark, awkward_folder))
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_warehouse_analyses_match_reference_sql(stored, awkward_folder, name):
    assert_matches_sql(ANALYSES[name](stored), awkward_folder, name)


@pytest.mark.parametrize(
    ("store", "table", "query"),
    [
        ("staging", "cleaning_summary", "cleaning_summary"),
        ("staging", "range_violations", "range_violations"),
        ("staging", "tracks", "extract_tracks"),
        ("normalized", "credits", "extract_credits"),
        ("normalized", "constraint_violations", "constraint_violations"),
        ("warehouse", "dim_date", "build_dim_date"),
        ("warehouse", "dim_market", "build_dim_market"),
        ("warehouse", "dim_genre", "build_dim_genre"),
        ("warehouse", "dim_track", "build_dim_track"),
        ("warehouse", "dim_artist", "build_dim_artist"),
        ("warehouse", "dim_album", "build_dim_album"),
        ("warehouse", "table_counts", "build_warehouse"),
        ("warehouse", "signature", "warehouse_signature"),
        ("warehouse", "layer_profiles", "layer_profiles"),
        ("warehouse", "quality_change", "warehouse_quality_change"),
    ],
)
def test_stored_tables_match_reference_sql(
    spark, output, awkward_folder, store, table, query
):
    assert_matches_sql(
        Store(spark, output / store).current()[table], awkward_folder, query
    )


@pytest.mark.parametrize("export", ["export_parquet", "export_csv"])
def test_exports_preserve_values_and_types(spark, output, stored, export):
    exported_tables = Warehouse.open(spark, output / export).tables
    for table in STAR_TABLES:
        assert_same_rows(exported_tables[table], stored.tables[table])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_overwrites_previous_export(
    spark, stored, tmp_path, monkeypatch, file_format
):
    export = getattr(publishing, f"export_{file_format}")
    facts_df = stored.tables["fact_chart"]
    filtered_tables = {**stored.tables, "fact_chart": facts_df.where("year = 2023")}

    def count_fact_rows_on_disk() -> int:
        return run_sql(
            tmp_path, f"FROM '{tmp_path}/fact_chart/**/*.{file_format}'"
        ).num_rows

    export(stored.tables, tmp_path)
    failing_move = Mock(
        side_effect=[DEFAULT, DEFAULT, DEFAULT, OSError("stopped")], wraps=files.move
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", failing_move)
        export(filtered_tables, tmp_path)
    assert count_fact_rows_on_disk() == facts_df.count()
    with pytest.raises(ValueError, match="different exports"):
        Warehouse.open(spark, tmp_path)

    export(filtered_tables, tmp_path)
    assert count_fact_rows_on_disk() == filtered_tables["fact_chart"].count()
    assert_same_rows(
        Warehouse.open(spark, tmp_path).tables["fact_chart"],
        filtered_tables["fact_chart"],
    )


def test_export_does_not_overwrite_unmanaged_directories(stored, tmp_path):
    (tmp_path / "dim_track").mkdir()
    with pytest.raises(FileExistsError, match="dim_track"):
        publishing.export_csv(stored.tables, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["dim_track"]


def test_every_star_rule_detects_violations(stored):
    def make_invalid_rows(df):
        oversized_strings = {
            name: F.lit("x" * 501) for name, dtype in df.dtypes if dtype == "string"
        }
        numeric_cols = [
            name for name, dtype in df.dtypes if dtype == "int" or "decimal" in dtype
        ]
        variants = [
            dict.fromkeys(numeric_cols, F.lit(value)) | oversized_strings
            for value in (-1, 0)
        ]
        variants.append(dict.fromkeys(df.columns, F.lit(None)))
        return union_tables(df.withColumns(variant) for variant in variants)

    invalid_tables = {
        name: make_invalid_rows(stored.tables[name]) for name in STAR_TABLES
    }
    checks = check_star_rules(invalid_tables).collect()
    assert [check.rule_name for check in checks if not check.n_violations] == []
    assert len(checks) == stored.tables["rule_checks"].count()
    assert (
        stored.tables["rule_checks"].where("is_binding AND n_violations > 0").isEmpty()
    )


def test_surrogate_keys_stay_unique_on_hash_collision(
    spark, output, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "hashed_key", lambda key_col: hashed_key(key_col) % 512)
    inputs = Inputs(spark, awkward_folder)
    tables = Store(spark, output / "normalized").current()
    snapshot = build_warehouse(
        tables, inputs.market_meta, inputs.genre_rules, Store(spark, tmp_path)
    )
    assert snapshot.notes["moved_keys"]
    assert_matches_sql(
        publishing.described_facts(snapshot), awkward_folder, "export_warehouse_parquet"
    )


def test_quarantined_rows_include_rejection_reasons(spark, output):
    quarantine_df = Store(spark, output / "normalized").current()["quarantine"]
    reasons = {row.reasons for row in quarantine_df.collect()}
    assert reasons == {"entry_rank", "entry_popularity", "entry_rank, entry_popularity"}


def test_refresh_recovers_from_partial_failure_on_retry(
    spark, awkward_folder, output, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            enrichment, "propagation_pass", Mock(side_effect=OSError("stopped"))
        )
        refresh(Inputs(spark, awkward_folder), str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"staging", "normalized"}

    published = refresh(Inputs(spark, awkward_folder), str(tmp_path))
    assert_matches_sql(
        publishing.compute_control_totals(published),
        awkward_folder,
        "refresh_and_publish",
    )
    for store, tables in {
        "normalized": NORMALIZED_TABLES,
        "warehouse": STAR_TABLES,
    }.items():
        actual, expected = (
            Store(spark, root / store).current() for root in (tmp_path, output)
        )
        for table in tables:
            assert_same_rows(actual[table], expected[table])
    log_dfs = [
        Store(spark, root / "normalized").current()["lookup_log"]
        for root in (tmp_path, output)
    ]
    assert_same_rows(*[log_df.drop("log_seq") for log_df in log_dfs])


@pytest.mark.parametrize(
    ("table", "damage", "complaint"),
    [
        ("tracks", lambda df: df.where("track_id != 'hit'"), "entry_track"),
        ("tracks", lambda df: df.union(df.limit(1)), "'n_repeated_keys': 1"),
        ("chart_rows", lambda df: df.union(df), "entries_key_repeated"),
        ("artists", lambda df: df.replace("Bo", None), "artists_name_missing"),
    ],
)
def test_load_with_key_violations_publishes_nothing(
    spark, output, tmp_path, table, damage, complaint
):
    staged = dict(Store(spark, output / "staging").current())
    target = Store(spark, tmp_path)
    with pytest.raises(IntegrityError, match=complaint):
        load_normalized({**staged, table: damage(staged[table])}, target)
    assert not target.current()


def test_build_with_orphan_foreign_key_publishes_nothing(
    spark, output, awkward_folder, tmp_path
):
    inputs = Inputs(spark, awkward_folder)
    target = Store(spark, tmp_path)
    tables = dict(Store(spark, output / "normalized").current())
    tables["markets"] = tables["markets"].where("market != 'IT'")
    with pytest.raises(IntegrityError, match="fact_market"):
        build_warehouse(tables, inputs.market_meta, inputs.genre_rules, target)
    with pytest.raises(FileNotFoundError, match="holds no warehouse"):
        Warehouse.open(spark, target.root)


@pytest.mark.parametrize(
    ("analysis", "scope"),
    [
        (rankings.weekly_chart, {"market": "IT", "year": 2024, "week": 22}),
        (overlap.market_overlap, {"continent": "Africa"}),
        (overlap.overlap_trend, {"year": 2023}),
        (titles.rank_history, {"title": "Kappa", "market": "US"}),
        (titles.track_detail, {"title": "Kappa"}),
        (best_titles.income_group_best_titles, {"income_group": "High income"}),
    ],
)
def test_scoped_analysis_matches_filtered_reference_sql(
    charts, awkward_folder, analysis, scope
):
    condition = " AND ".join(f"{column} = {value!r}" for column, value in scope.items())
    expected = run_sql(
        awkward_folder, f"FROM ({get_query_sql(analysis.__name__)}) WHERE {condition}"
    )
    scoped_df = analysis(charts.where(**scope)).drop("position")
    assert expected.num_rows
    assert_same_rows(scoped_df, expected.select(scoped_df.columns))


@pytest.mark.parametrize("chart", [rankings.yearly_chart, rankings.weighted_chart])
def test_genre_scope_matches_per_genre_chart(charts, chart):
    by_genre_df = chart(charts, by_genre=True).where("macro_genre = 'Hip-Hop/Rap'")
    assert not by_genre_df.isEmpty()
    scoped_df = chart(charts.where(genre="Hip-Hop"))
    assert_same_rows(scoped_df, by_genre_df.drop("macro_genre"))


def test_artist_titles_filter_is_case_insensitive(charts):
    expected_df = artists.artist_titles(charts).where(F.col("artist") == "ada")
    assert not expected_df.isEmpty()
    assert_same_rows(artists.artist_titles(charts, "ADA"), expected_df)
