"""Export tables for external tools to stable paths: `<target>/<table>/`.

All tables are written under `_staging` before being moved into place, so readers never see a table
that is partially written or mixed with a previous version. The previous export is kept under
`_earlier` for its owner to roll back to or delete. Spark and Hive ignore both folders.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartmill import files
from chartmill.concurrency import run_concurrently
from chartmill.sources.layouts import Layout
from chartmill.sources.store import READ_OPTIONS, WRITE_OPTIONS

# Written with each exported table to record its format, schema and export ID.
MANIFEST_FILE = "_export.json"


class BucketSpec(NamedTuple):
    """Native Spark bucketing, which avoids a shuffle when joining or grouping by `columns`.

    Spark only reads bucketing metadata from a catalog, so `read_export` registers the table there.
    """

    partition_by: str
    columns: Sequence[str]
    n_buckets: int


def write_export(
    tables: Mapping[str, DataFrame],
    target: str,
    file_format: str,
    layouts: Mapping[str, Layout | BucketSpec] | None = None,
) -> dict[str, DataFrame]:
    """Export the tables, replacing any previous export, and return them read back from storage.

    Raises FileExistsError if a destination folder exists but was not written by an export.
    Rerun the export if it is interrupted.
    """
    spark = next(iter(tables.values())).sparkSession
    existing_tables = [
        name for name in tables if files.exists(spark, f"{target}/{name}")
    ]
    for name in existing_tables:
        if not files.exists(spark, f"{target}/{name}/{MANIFEST_FILE}"):
            raise FileExistsError(
                f"{target}/{name} is not part of an export, and is left alone"
            )
    export_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{target}/_staging/{export_id}"

    def stage_table(name: str) -> None:
        df = tables[name]
        layout = (layouts or {}).get(name, Layout())
        manifest = {
            "export": export_id,
            "format": file_format,
            "schema": df.schema.jsonValue(),
        }
        if isinstance(layout, BucketSpec):
            _write_bucketed_table(df, f"{staging_path}/{name}", file_format, layout)
            manifest["clustering"] = layout._asdict()
        else:
            writer = layout.writer(layout.dealt(df))
            writer.save(
                f"{staging_path}/{name}", file_format, **WRITE_OPTIONS[file_format]
            )
        files.create_text(
            spark, f"{staging_path}/{name}/{MANIFEST_FILE}", json.dumps(manifest)
        )

    run_concurrently(spark, *[partial(stage_table, name) for name in tables])
    for name in tables:
        if name in existing_tables:
            files.move(
                spark, f"{target}/{name}", f"{target}/_earlier/{export_id}/{name}"
            )
        files.move(spark, f"{staging_path}/{name}", f"{target}/{name}")
    return read_export(spark, target)


def read_export(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the exported tables with their saved schemas.

    Raises ValueError if the tables belong to different exports, e.g. after an interrupted run.
    """
    manifests = {
        name: json.loads(files.read_text(spark, f"{target}/{name}/{MANIFEST_FILE}"))
        for name in files.list_names(spark, str(target))
        if files.exists(spark, f"{target}/{name}/{MANIFEST_FILE}")
    }
    if len({manifest["export"] for manifest in manifests.values()}) > 1:
        raise ValueError(f"{target} holds tables of different exports; export again")

    def read_table(name: str, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        options = READ_OPTIONS[manifest["format"]]
        if "clustering" in manifest:
            df = _read_bucketed_table(spark, f"{target}/{name}", schema, manifest)
        else:
            df = spark.read.load(
                f"{target}/{name}", manifest["format"], schema, **options
            )
        return df.select(schema.names)

    return {name: read_table(name, manifest) for name, manifest in manifests.items()}


def _write_bucketed_table(
    df: DataFrame, location: str, file_format: str, spec: BucketSpec
) -> None:
    """Write bucketed files through a temporary catalog table, as Spark requires.

    The table is external, so dropping it keeps the files.
    """
    spark = df.sparkSession
    table_name = f"chartmill_{uuid4().hex}"
    writer = df.repartition(spec.n_buckets, *spec.columns).write.partitionBy(
        spec.partition_by
    )
    writer = writer.bucketBy(spec.n_buckets, *spec.columns).sortBy(*spec.columns)
    path = files.qualify_path(spark, location)
    writer.saveAsTable(table_name, file_format, path=path, **WRITE_OPTIONS[file_format])
    spark.sql(f"DROP TABLE {table_name}")


def _read_bucketed_table(
    spark: SparkSession, location: str, schema: StructType, manifest: dict
) -> DataFrame:
    spec = BucketSpec(**manifest["clustering"])
    path = files.qualify_path(spark, location)
    table_name = f"chartmill_{uuid5(NAMESPACE_URL, path + manifest['export']).hex}"
    if not spark.catalog.tableExists(table_name):
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING {manifest["format"]}
            PARTITIONED BY ({spec.partition_by})
            CLUSTERED BY ({", ".join(spec.columns)}) INTO {spec.n_buckets} BUCKETS
            LOCATION '{escaped_path}'
        """)
        spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)
