"""Locate and load raw inputs by name from a single folder."""

import json
import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from chartmill import files
from chartmill.operators.cleaning import REQUIRED_COLUMNS
from chartmill.operators.combining import create_empty_df, union_tables
from chartmill.operators.keywords import KeywordRules
from chartmill.sources import deliveries, schemas
from chartmill.sources.csv_files import MALFORMED_SCHEMA, read_csv
from chartmill.sources.listings import list_files
from chartmill.sources.store import Store

log = logging.getLogger(__name__)

# File names that differ from their input's attribute name, and the supported input suffixes.
_FILE_NAMES = {"delivered_files": "feed_files", "catalogue": "tag_catalogue"}
_SUFFIXES = ("", ".parquet", ".csv", ".csv.json", ".json")


class Inputs:
    """Lazily loaded raw inputs. Accessing a missing input raises FileNotFoundError.

    Each input is read from `<name>.parquet`, falling back to its text format (`<name>.csv`,
    `lookup_responses.json`, or a `feed_files` folder of CSV files). Either may be a single file or
    a folder. An optional `<name>.csv.json` supplies `renames` and `null_tokens` for `read_csv`.
    A feed imported into the folder takes precedence over both formats. To override an input,
    assign to its attribute.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._malformed: dict[str, DataFrame] = {}

    @cached_property
    def feed(self) -> DataFrame:
        """The wide chart feed; `row_seq` gives the arrival order."""
        if "chart_feed" in (snapshot := Store(self.spark, self.folder).current()):
            self._malformed["chart_feed"] = snapshot["malformed_records"]
            return snapshot["chart_feed"]
        return self._table(
            "chart_feed", schemas.CHART_FEED_SCHEMA, "row_seq", REQUIRED_COLUMNS
        )

    @cached_property
    def delivered_files(self) -> DataFrame:
        """Chart files delivered after the feed, one row per file."""
        return self.read_deliveries()

    def read_deliveries(self, file_filter: Column | bool = True) -> DataFrame:
        """Read deliveries, opening only the files whose metadata matches `file_filter`."""
        location = self.locate("feed_files", ".parquet", "")
        if location.endswith(".parquet"):
            return deliveries.read_delivery_table(self.spark, location, file_filter)
        if n_rejected := self.rejected_files.count():
            log.warning(
                "%d files in %s cannot be read as deliveries", n_rejected, location
            )
        return deliveries.read_delivery_folder(self.spark, location, file_filter)

    @cached_property
    def rejected_files(self) -> DataFrame:
        """Files in the delivery folder that are excluded from `delivered_files`, with reasons."""
        location = self.locate("feed_files", ".parquet", "")
        if location.endswith(".parquet"):
            return create_empty_df(self.spark, deliveries.REJECTED_SCHEMA)
        return deliveries.list_rejected_deliveries(self.spark, location)

    def malformed_records(self, name: str) -> DataFrame:
        """Return the records quarantined while loading an input from CSV."""
        return self._malformed.get(name) or create_empty_df(
            self.spark, MALFORMED_SCHEMA
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        """An external track catalogue with free-text genres and listener tags."""
        return self._table(
            "tag_catalogue", schemas.TAG_CATALOGUE_SCHEMA, "row_seq", ["track_id"]
        )

    @cached_property
    def lookup_responses(self) -> DataFrame:
        """Raw responses from an artist search service, one row per attempt."""
        location = self.locate("lookup_responses", ".parquet", ".json")
        return self.spark.read.load(
            location, location.rpartition(".")[2], schemas.LOOKUP_RESPONSES_SCHEMA
        )

    @cached_property
    def lookup_log(self) -> DataFrame:
        """The log of previous lookup runs; empty if there were none."""
        try:
            return self._table(
                "lookup_log", schemas.LOOKUP_LOG_SCHEMA, "log_seq", ["artist_id"]
            )
        except FileNotFoundError:
            return create_empty_df(self.spark, schemas.LOOKUP_LOG_SCHEMA)

    @cached_property
    def market_meta(self) -> DataFrame:
        """Geographic and economic attributes, keyed by `market`."""
        markets_df = self._table(
            "market_meta", schemas.MARKET_META_SCHEMA, None, ["country_code"]
        )
        return markets_df.withColumnRenamed("country_code", "market")

    @cached_property
    def genre_rules(self) -> KeywordRules:
        """Keyword rules that map free text to genres; a lower `rule_id` takes precedence."""
        required_columns = ["rule_set", "keyword", "label"]
        return KeywordRules(
            self._table(
                "genre_rules", schemas.GENRE_RULES_SCHEMA, "rule_id", required_columns
            )
        )

    def list_files(self, *attributes: str) -> DataFrame | None:
        """List the source files of the given deliveries or side inputs before they are loaded.

        Returns None if no source exists, or if any of the inputs was already assigned or loaded,
        since its rows may no longer match the files.
        """
        if any(attribute in vars(self) for attribute in attributes):
            return None
        names = [_FILE_NAMES.get(attribute, attribute) for attribute in attributes]
        candidates = [
            f"{self.folder}/{name}{suffix}" for name in names for suffix in _SUFFIXES
        ]
        existing_paths = [path for path in candidates if files.exists(self.spark, path)]
        return (
            union_tables(list_files(self.spark, path) for path in existing_paths)
            if existing_paths
            else None
        )

    def locate(self, name: str, *suffixes: str) -> str:
        """Return the first existing path for an input, trying the suffixes in order."""
        candidates = [f"{self.folder}/{name}{suffix}" for suffix in suffixes]
        for location in candidates:
            if files.exists(self.spark, location):
                return location
        raise FileNotFoundError(
            f"Input {name} is missing: expected {' or '.join(candidates)}"
        )

    def _table(
        self,
        name: str,
        schema: str,
        order_column: str | None,
        required_columns: Sequence[str],
    ) -> DataFrame:
        location = self.locate(name, ".parquet", ".csv")
        if location.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(location)
        dialect_file, dialect = f"{location}.json", {}
        if files.exists(self.spark, dialect_file):
            config = json.loads(files.read_text(self.spark, dialect_file))
            dialect = {
                key: config[key] for key in ("renames", "null_tokens") if key in config
            }
        result = read_csv(
            self.spark, location, schema, order_column, required_columns, **dialect
        )
        if n_malformed := result.n_malformed:
            log.warning(
                "%d records of %s have a wrong number of fields", n_malformed, location
            )
        self._malformed[name] = result.malformed
        return result.rows
