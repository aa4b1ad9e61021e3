"""CLI commands. Each takes input and output paths, runs one job and prints its reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartmill.functions.parsing import NULL_TOKENS
from chartmill.model import GLOBAL_MARKET
from chartmill.operators.profiling import table_counts
from chartmill.plans import (
    audits,
    enrichment,
    incremental,
    intake,
    publishing,
    searching,
    serving,
)
from chartmill.plans.loading import count_loaded_rows, load_normalized
from chartmill.plans.refresh import refresh as refresh_all
from chartmill.plans.staging import stage_feed
from chartmill.plans.warehouse import Warehouse, build_warehouse, store_track_history
from chartmill.sources.deliveries import typed_records
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import Store
from chartmill.streaming.feed import start_stream, read_feed_stream
from chartmill.streaming.updates import UPDATES

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_WIDTH = 60


def import_feed(
    spark: SparkSession,
    file: str,
    inputs: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    id_column: str = "track_id",
) -> None:
    """Read a raw CSV feed of any size in parallel and write a typed table to the inputs directory."""
    tables = intake.import_feed(
        file, Store(spark, inputs), null_tokens, {id_column: "track_id"}
    )
    _show_tables(tables, "import_report")


def profile(spark: SparkSession, inputs: str, reports: str) -> None:
    """Profile the raw feed."""
    tables = intake.profile_feed(Inputs(spark, inputs).feed, Store(spark, reports))
    _show_tables(tables, *tables)


def ingest(spark: SparkSession, inputs: str, store: str) -> None:
    """Ingest the delivered CSV files into a typed table, quarantining malformed records."""
    tables = intake.ingest_deliveries(Inputs(spark, inputs), Store(spark, store))
    show(tables.row_counts(tables))


def audit_charts(spark: SparkSession, inputs: str, reports: str) -> None:
    """Validate each market's daily charts and list those that need to be requested again."""
    tables = audits.audit_daily_charts(
        Inputs(spark, inputs).feed, Store(spark, reports)
    )
    show(tables["chart_audit"].groupBy("status").count())
    _show_tables(tables, "charts_to_request")


def audit_catalogue(spark: SparkSession, inputs: str, reports: str) -> None:
    """Report every tag catalogue record that genre enrichment drops."""
    tables = audits.audit_catalogue(Inputs(spark, inputs), Store(spark, reports))
    _show_tables(tables, "catalogue_counts")


def clean(spark: SparkSession, inputs: str, staging: str) -> None:
    """Clean the raw feed and write it to CSV staging tables."""
    tables = stage_feed(Inputs(spark, inputs), Store(spark, staging))
    _show_tables(tables, "cleaning_summary", "range_violations")
    show(tables.row_counts(["malformed_records"]))


def load(spark: SparkSession, staging: str, normalized: str) -> None:
    """Load the staging tables into the normalized tables."""
    tables = load_normalized(Store(spark, staging).current(), Store(spark, normalized))
    show(count_loaded_rows(tables))


def enrich(
    spark: SparkSession, inputs: str, normalized: str, only: str | None = None
) -> None:
    """Run the genre enrichment steps (catalogue, resume, lookups, propagate), or only one of them."""
    raw_inputs = Inputs(spark, inputs)
    store = Store(spark, normalized)
    steps = enrichment.build_genre_steps(raw_inputs, store)
    for step in [_get_choice(steps, only)] if only else steps.values():
        step()
    tables = store.current()
    _show_tables(
        tables, *[name for name in tables if name.endswith(("_report", "_coverage"))]
    )


def build(spark: SparkSession, inputs: str, normalized: str, warehouse: str) -> None:
    """Build the star schema from the normalized tables."""
    raw_inputs = Inputs(spark, inputs)
    source_tables = Store(spark, normalized).current()
    tables = build_warehouse(
        source_tables,
        raw_inputs.market_meta,
        raw_inputs.genre_rules,
        Store(spark, warehouse),
    )
    _show_tables(tables, "table_counts", "signature", "quality_change")


def history(spark: SparkSession, inputs: str, store: str) -> None:
    """Write the version history of every track."""
    history_df = store_track_history(Inputs(spark, inputs).feed, Store(spark, store))
    show(table_counts({"track_history": history_df}))


def audit(spark: SparkSession, warehouse: str, reports: str) -> None:
    """Validate a warehouse or export against the star schema constraints and write the violations."""
    star_tables = Warehouse.open(spark, warehouse).tables
    _show_tables(
        audits.audit_warehouse(star_tables, Store(spark, reports)), "warehouse_audit"
    )


def reconcile(spark: SparkSession, before: str, after: str, reports: str) -> None:
    """Compare two warehouses or exports by natural key and write the rows that differ."""
    warehouses = Warehouse.open(spark, before), Warehouse.open(spark, after)
    _show_tables(
        audits.reconcile_warehouses(*warehouses, Store(spark, reports)),
        "reconciliation",
    )


def index(spark: SparkSession, warehouse: str) -> None:
    """Index a warehouse's titles and artists so that searches scan only candidate matches."""
    tables = searching.build_search_index(Store(spark, warehouse))
    show(tables.row_counts(table for table, _ in searching.INDEXES.values()))


def export(
    spark: SparkSession,
    warehouse: str,
    target: str,
    file_format: str = "parquet",
    buckets: int | None = None,
) -> None:
    """Export the star schema tables as Parquet (optionally with bucketed facts) or CSV."""
    parquet_writer = partial(publishing.export_parquet, n_buckets=buckets)
    writers = {"parquet": parquet_writer, "csv": publishing.export_csv}
    writer = _get_choice(writers, file_format)
    for name in writer(Warehouse.open(spark, warehouse).tables, target):
        print(f"{target}/{name}")


def refresh(
    spark: SparkSession, inputs: str, output: str, with_deliveries: bool = False
) -> None:
    """Run the full pipeline from raw feed to exports, optionally including the delivered files."""
    raw_inputs = Inputs(spark, inputs)
    if with_deliveries:
        raw_inputs.feed = intake.extended_feed(
            raw_inputs.feed, typed_records(raw_inputs.delivered_files)
        )
    show(publishing.compute_control_totals(refresh_all(raw_inputs, output)))


def merge(spark: SparkSession, inputs: str, warehouse: str) -> None:
    """Merge the delivered files into a warehouse, bootstrapping it from the feed on the first run."""
    raw_inputs = Inputs(spark, inputs)
    store = Store(spark, warehouse)
    incremental.bootstrap_from_feed(raw_inputs, store)
    before = store.current()
    after = incremental.refresh_warehouse(raw_inputs, store)
    if after.number == before.number:
        print("Nothing is new.")
    else:
        show(after["fact_changes"].groupBy("year", "outcome").count())


def dashboard(spark: SparkSession, warehouse: str, extracts: str) -> None:
    """Write the dashboard extracts and the weekly cube."""
    charts = Warehouse.open(spark, warehouse)
    store = Store(spark, extracts)
    serving.store_weekly_cube(charts, store)
    show(serving.get_headline_metrics(serving.store_extracts(charts, store)))


def narrate(
    spark: SparkSession,
    warehouse: str,
    store: str,
    against: str = GLOBAL_MARKET,
    genre: str | None = None,
) -> None:
    """Generate commentary for each market and week, reusing cached text that is still up to date."""
    charts = Warehouse.open(spark, warehouse).where(genre=genre)
    show(serving.narrate_markets(charts, Store(spark, store), against))


def scenes(
    spark: SparkSession,
    warehouse: str,
    store: str,
    compared_with: str = GLOBAL_MARKET,
    macro_genre: str | None = None,
) -> DataFrame:
    """Compare each market with a reference market per week and genre, reusing cached commentary."""
    charts = Warehouse.open(spark, warehouse)
    return serving.narrate_genre_scenes(
        charts, Store(spark, store), compared_with, macro_genre
    )


def stream(
    spark: SparkSession, table: str, feed: str, store: str, every: str | None = None
) -> None:
    """Update a streaming table from new feed files, once or at an interval such as '1 minute'."""
    update_fn = _get_choice(UPDATES, table)
    start_stream(
        read_feed_stream(spark, feed), Store(spark, store), update_fn, every
    ).awaitTermination()


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL statement against the star schema tables."""
    Warehouse.open(spark, warehouse).register_views()
    return spark.sql(statement)


def unused(spark: SparkSession, store: str) -> None:
    """List the directories in a store that its current release no longer references."""
    print(*Store(spark, store).unused_folders(), sep="\n")


COMMANDS = (
    import_feed,
    profile,
    ingest,
    audit_charts,
    audit_catalogue,
    clean,
    load,
    enrich,
    build,
    history,
    audit,
    reconcile,
    index,
    export,
    refresh,
    merge,
    dashboard,
    narrate,
    stream,
    unused,
)


def _get_choice(choices: Mapping[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise SystemExit(f"Unknown choice {name!r}; take one of {', '.join(choices)}.")
    return choices[name]


def show(df: DataFrame) -> None:
    """Print the first rows of a DataFrame."""
    df.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_WIDTH)


def _show_tables(tables: Mapping[str, DataFrame], *names: str) -> None:
    for name in names:
        print(name)
        show(tables[name])
