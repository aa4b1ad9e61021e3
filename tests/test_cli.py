"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import pytest

from chartmill import Store, Warehouse
from chartmill.cli import main
from chartmill.plans.publishing import compute_control_totals
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_from_feed_to_dashboard(spark, run, awkward_folder, tmp_path):
    staging, normalized, warehouse, export = (tmp_path / name for name in "abcd")
    assert "n_superseded" in run("clean", awkward_folder, staging)
    assert "n_quarantined" in run("load", staging, normalized)
    assert "propagation_report" in run("enrich", awkward_folder, normalized)
    assert "load_signature" in run("build", awkward_folder, normalized, warehouse)
    assert f"{export}/fact_chart" in run(
        "export", warehouse, export, "--file-format", "csv"
    )
    assert "widest_hit" in run("dashboard", warehouse, tmp_path / "extracts")
    assert "In week" in run("narrate", warehouse, tmp_path / "texts", "--against", "IT")
    assert "Twinland" in run(
        "sql", warehouse, "SELECT * FROM dim_market WHERE market = 'IT'"
    )
    filtered = run(
        "analyse", "yearly_chart", warehouse, "--by-genre", "--where", "year=2023"
    )
    assert (
        "|2023|" in filtered and "|2024|" not in filtered and "macro_genre" in filtered
    )
    assert "Italian" in run(
        "analyse", "market_cards", warehouse, "--where", "market=IT"
    )
    comparison = run("analyse", "listed_overlap", warehouse, "IT", "Atlantis")
    assert "IT|" in comparison and "Atlantis|" in comparison and "US|" not in comparison
    comparison = run(
        "analyse", "compare_markets", warehouse, "NA", "--markets", "IT", "Atlantis"
    )
    assert (
        "IT|" in comparison
        and "Atlantis|" not in comparison
        and "US|" not in comparison
    )
    scenes = run("scenes", warehouse, tmp_path / "texts", "--macro-genre", "Pop/R&B")
    assert "Pop/R&B in week" in scenes and "Hip-Hop" not in scenes
    assert "n_violations" in run("audit", export, tmp_path / "audit")
    assert "the Pop chart" in run(
        "narrate", warehouse, tmp_path / "texts", "--genre", "Pop"
    )
    run("sql", warehouse, "FROM fact_chart SELECT *", "--save-to", tmp_path / "facts")
    assert spark.read.parquet(str(tmp_path / "facts")).count() > 50
    assert "title_index" in run("index", warehouse)
    assert "Kappa" in run("analyse", "search_titles", warehouse, "APP")
    assert "local_history" in run(
        "analyse", "title_page", warehouse, "Kappa", "--year", "2024"
    )
    run("reconcile", warehouse, export, tmp_path / "differences")
    assert (
        Store(spark, tmp_path / "differences").current().row_count("differences") == 0
    )
    assert run("unused", warehouse).strip() == ""
    totals_df = compute_control_totals(Warehouse.open(spark, export).tables)
    assert_matches_sql(totals_df, awkward_folder, "refresh_and_publish")


def test_ingestion_commands(spark, run, awkward_folder, tmp_path):
    assert "suggested_last_year" in run("profile", awkward_folder, tmp_path / "reports")
    assert "quarantine" in run("ingest", awkward_folder, tmp_path / "records")
    assert "faulty" in run("audit_charts", awkward_folder, tmp_path / "reports")
    assert "n_repeated_id" in run(
        "audit_catalogue", awkward_folder, tmp_path / "reports"
    )
    (tmp_path / "raw.csv").write_text("id,name,artists,snapshot_date\n")
    output = run(
        "import_feed", tmp_path / "raw.csv", tmp_path / "inputs", "--id-column", "id"
    )
    assert "n_records" in output
    assert "track_history" in run("history", awkward_folder, tmp_path / "versions")
    assert "inserted" in run("merge", awkward_folder, tmp_path / "facts")
    assert "Nothing is new" in run("merge", awkward_folder, tmp_path / "facts")
    run(
        "stream",
        "track_reach",
        f"{awkward_folder}/chart_feed.parquet",
        tmp_path / "reach",
    )
    assert "track_reach" in Store(spark, tmp_path / "reach").current()


def test_query_accepts_parameters_and_saves_output(
    spark, run, awkward_folder, tmp_path
):
    assert "Guest" in run("query", "search_artists", awkward_folder, "--text", "GUE")
    run("query", "market_overlap", awkward_folder, "--save-to", tmp_path / "saved")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "saved")), awkward_folder, "market_overlap"
    )


def test_invalid_choice_lists_valid_options(run, tmp_path):
    with pytest.raises(SystemExit, match="chart_runs"):
        run("stream", "nonsense", tmp_path, tmp_path)
