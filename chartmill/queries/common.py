"""Shared query helpers for loading inputs and creating temporary stores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chartmill.operators.combining import create_empty_df
from chartmill.operators.keywords import KeywordRules
from chartmill.plans.derived import DerivedTables, FeedCharts, build_normalized_tables
from chartmill.plans.warehouse import write_star_schema
from chartmill.scratch import create_scratch_folder
from chartmill.sources import schemas
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import Store


def load_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw feed."""
    return Inputs(spark, folder).feed


def load_derived_tables(spark: SparkSession, folder: str) -> DerivedTables:
    """Return the cleaned and labelled tables derived from the raw inputs."""
    return DerivedTables(Inputs(spark, folder))


def load_feed_charts(spark: SparkSession, folder: str) -> FeedCharts:
    """Return the charts derived from the raw inputs."""
    return FeedCharts(Inputs(spark, folder))


def create_temp_store(
    spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
) -> Store:
    """Create a store scoped to the application's lifetime, optionally populated with `tables`."""
    store = Store(spark, create_scratch_folder(spark))
    if tables:
        with store.publish() as draft:
            draft.replace_all(tables)
    return store


def create_star_store(inputs: Inputs, with_genres: bool = True) -> Store:
    """Build the star schema in a temporary store. Genre sources are only read if `with_genres`."""
    store = create_temp_store(inputs.spark)
    normalized = build_normalized_tables(inputs, None, with_genres)
    if with_genres:
        rules = inputs.genre_rules
    else:
        rules = KeywordRules(create_empty_df(inputs.spark, schemas.GENRE_RULES_SCHEMA))
    with store.publish() as draft:
        write_star_schema(normalized, inputs.market_meta, rules, draft)
    return store
