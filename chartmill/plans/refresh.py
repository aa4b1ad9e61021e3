"""End-to-end pipeline from the raw inputs to the published warehouse."""

import logging

from chartmill.plans import enrichment, publishing
from chartmill.plans.loading import load_normalized
from chartmill.plans.staging import stage_feed
from chartmill.plans.warehouse import Tables, build_warehouse
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import Store

log = logging.getLogger(__name__)


def refresh(inputs: Inputs, output_dir: str) -> Tables:
    """Run the clean, load, enrich, build and export stages, and return the Parquet export.

    Writes the `staging`, `normalized` and `warehouse` stores and the `export_parquet` and
    `export_csv` exports under `output_dir`. A failed stage publishes nothing and stops downstream
    stages. To recover, rerun the refresh: each stage overwrites its own output, and only missing
    artists are appended to the lookup log.
    """

    def open_store(name: str) -> Store:
        return Store(inputs.spark, f"{output_dir}/{name}")

    log.info("Cleaning the feed")
    staged = stage_feed(inputs, open_store("staging"))

    log.info("Loading the normalized tables")
    normalized = open_store("normalized")
    load_normalized(staged, normalized)
    for name, step in enrichment.build_genre_steps(inputs, normalized).items():
        log.info("Labelling genres: %s", name)
        step()

    log.info("Building the warehouse")
    star = build_warehouse(
        normalized.current(),
        inputs.market_meta,
        inputs.genre_rules,
        open_store("warehouse"),
    )

    log.info("Exporting")
    parquet_export = publishing.export_parquet(star, f"{output_dir}/export_parquet")
    publishing.export_csv(star, f"{output_dir}/export_csv")
    return parquet_export
