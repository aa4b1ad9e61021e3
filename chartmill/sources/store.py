"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode truncates a table before writing, and covers one table at a time. Here each
job instead writes to new folders, then commits a small manifest listing the folders of every table.
Readers use the latest manifest, so a failed or interrupted job has no visible effect.

    <root>/_manifests/00000002.json
    <root>/release=00000002-1a2b3c4d/table=fact_chart/year=2024/bucket=7/part-*.parquet

A store supports one writer at a time. Data written by previous runs is never deleted.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill import files
from chartmill.concurrency import run_concurrently
from chartmill.operators.combining import create_literal_df, create_empty_df
from chartmill.operators.joining import KeySet
from chartmill.scratch import observed
from chartmill.sources import csv_files
from chartmill.sources.layouts import BUCKET_COLUMN, Layout

WRITE_OPTIONS = {"parquet": {"compression": "snappy"}, "csv": csv_files.WRITE_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}


@dataclass(frozen=True)
class Table:
    """The manifest entry for one table. `folders` are relative to the store root."""

    file_format: str
    schema: dict
    layout: Layout
    folders: list[str]
    n_rows: int | None

    @classmethod
    def from_entry(cls, entry: dict) -> "Table":
        """Parse a manifest entry. Legacy entries have `partition_by` but no layout or row count."""
        layout = Layout(
            **entry.get("layout", {"partition_by": entry.get("partition_by")})
        )
        fields = entry["file_format"], entry["schema"], layout, entry["folders"]
        return cls(*fields, entry.get("n_rows"))

    def only(self, parts: Collection[str]) -> "Table":
        """Return a copy restricted to the given parts."""
        selected_parts = set(parts)
        folders = [
            folder
            for folder in self.folders
            if _parse_part_path(folder) in selected_parts
        ]
        return replace(self, folders=folders, n_rows=None)


def _parse_part_path(folder: str) -> str:
    return "/".join(folder.split("/")[2:])


class StoreSnapshot(Mapping[str, DataFrame]):
    """A point-in-time view of a store's tables, keyed by name and unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.number: int = manifest["number"]
        self.notes: dict = manifest["notes"]
        self._tables = {
            name: Table.from_entry(entry) for name, entry in manifest["tables"].items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._read(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def locations(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        return [f"{self.root}/{folder}" for folder in self._tables[name].folders]

    def layout(self, name: str) -> Layout:
        """Return a table's partitioning and bucketing layout."""
        return self._tables[name].layout

    def parts(self, name: str) -> list[str]:
        """Return a table's non-empty parts."""
        return [_parse_part_path(folder) for folder in self._tables[name].folders]

    def partitions(self, name: str) -> list[int]:
        """Return the distinct values of a table's partition column."""
        return get_partition_values(self.parts(name))

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or count the table if there is none."""
        n_rows = self._tables[name].n_rows
        return self[name].count() if n_rows is None else n_rows

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return `n_rows` for each `table_name`, using recorded counts to avoid table scans."""
        counts = [(name, self.row_count(name)) for name in names]
        return create_literal_df(self.spark, counts, "table_name string, n_rows long")

    def rows_in(self, name: str, parts: Collection[str]) -> DataFrame:
        """Read the given parts of a table."""
        return self._read(self._tables[name].only(parts))

    def rows_with(
        self, name: str, column: str, keys: KeySet, spread_by: str | None = None
    ) -> DataFrame:
        """Read the rows whose `column` value is in `keys`, pruning buckets that cannot match."""
        layout, parts = self.layout(name), [] if keys.is_empty else self.parts(name)
        if parts and column == layout.key and layout.n_buckets > 1:
            bucket_ids = keys.table.agg(F.collect_set(layout.bucket_of("key"))).first()[
                0
            ]
            bucket_folders = {
                f"{BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids
            }
            parts = [
                part for part in parts if part.rpartition("/")[2] in bucket_folders
            ]
        return keys.among(self.rows_in(name, parts), column, spread_by)

    def _read(self, table: Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            **READ_OPTIONS[table.file_format]
        )
        if table.layout.partition_by:
            reader = reader.option("basePath", self.root)
        locations = [f"{self.root}/{folder}" for folder in table.folders]
        return reader.load(locations, table.file_format).select(schema.names)


def get_partition_values(parts: Collection[str]) -> list[int]:
    """Return the sorted, distinct partition values of the given parts."""
    return sorted({int(part.partition("/")[0].rpartition("=")[2]) for part in parts})


class Draft(StoreSnapshot):
    """An uncommitted snapshot, initialized with the store's current tables.

    Each write method returns the rows it wrote, read back from storage.
    """

    def __init__(
        self, spark: SparkSession, root: str, base_manifest: dict, file_format: str
    ):
        super().__init__(
            spark, root, {**base_manifest, "number": base_manifest["number"] + 1}
        )
        self._file_format = file_format
        self._folder = f"release={self.number:08d}-{uuid4().hex[:8]}"
        self._writes: Counter[str] = Counter()
        self._watched: dict[str, Mapping[str, Column]] = {}
        self.observed: dict[str, dict] = {}
        self.own_folder = files.NewPath(spark, f"{root}/{self._folder}")
        self.own_manifest = files.NewPath(
            spark, f"{root}/_manifests/{self.number:08d}.json"
        )

    def is_used_by(self, snapshot: StoreSnapshot) -> bool:
        """Return whether the snapshot references any files written by this transaction."""
        prefix = f"{self.root}/{self._folder}/"
        return any(
            path.startswith(prefix)
            for name in snapshot
            for path in snapshot.locations(name)
        )

    def start_empty(self) -> None:
        """Clear the tables and notes inherited from the current snapshot."""
        self._tables.clear()
        self.notes.clear()

    def watch(self, name: str, aggregates: Mapping[str, Column]) -> None:
        """Register metrics to collect into `observed[name]` during the table's next write."""
        self._watched[name] = aggregates

    def replace(
        self, name: str, rows: DataFrame, layout: Layout | str | None = None
    ) -> DataFrame:
        """Replace an entire table. `layout` may be a Layout or a partition column name."""
        self._tables[name] = self._write(name, rows, Layout.of(layout))
        return self[name]

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout | str] | None = None,
        gathered: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Replace several tables, writing them concurrently.

        Tables in `gathered` are already shuffled by `Layout.gathering`, so they are not rebalanced.
        """

        def write_table(name: str) -> DataFrame:
            df = tables[name]
            layout = (layouts or {}).get(name)
            if name not in gathered:
                return self.replace(name, df, layout)
            empty_df = create_empty_df(self.spark, df.schema)
            self._tables[name] = self._write(
                name, empty_df, Layout.of(layout), staying=df
            )
            return self[name]

        write_tasks = [partial(write_table, name) for name in tables]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table without rewriting its existing files."""
        return self.replace_parts(name, rows, parts=())

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        parts: Collection[str],
        initial_layout: Layout | str | None = None,
        staying: DataFrame | None = None,
    ) -> DataFrame:
        """Replace only the given parts, dropping any that end up empty.

        An existing table keeps its layout; a new table is created with `initial_layout`.
        `staying` holds existing rows to retain in those parts. They are not rebalanced.
        """
        if name not in self:
            return self.replace(name, rows, initial_layout)
        table = self._tables[name]
        dropped = table.only(parts)
        retained = table.only(set(self.parts(name)) - set(parts))

        def count_retained_rows() -> int:
            if not retained.folders:
                return 0
            return self.row_count(name) - (
                self._read(dropped).count() if dropped.folders else 0
            )

        write_task = partial(self._write, name, rows, table.layout, staying)
        written, n_retained = run_concurrently(
            self.spark, write_task, count_retained_rows
        )
        self._tables[name] = replace(
            written,
            folders=retained.folders + written.folders,
            n_rows=n_retained + written.n_rows,
        )
        return self._read(written)

    def manifest(self) -> dict:
        """Build the manifest that commits this transaction when published."""
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        return {"number": self.number, "notes": self.notes, "tables": tables}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        staying: DataFrame | None = None,
    ) -> Table:
        self._writes[name] += 1
        suffix = f".{self._writes[name]}" if self._writes[name] > 1 else ""
        folder = f"{self._folder}/table={name}{suffix}"
        aggregates = {"n_rows": F.count("*"), **self._watched.pop(name, {})}
        output_df = layout.dealt(rows)
        if staying is not None:
            output_df = output_df.unionByName(layout.bucketed(staying))
        output_df, observation = observed(output_df, **aggregates)
        options = WRITE_OPTIONS[self._file_format]
        layout.writer(output_df).save(
            f"{self.root}/{folder}", self._file_format, **options
        )
        self.observed[name] = observation.get
        folders = [folder]
        for column in layout.folder_columns:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in files.list_names(self.spark, f"{self.root}/{parent}")
                if child.startswith(f"{column}=")
            ]
        n_rows = self.observed[name]["n_rows"]
        return Table(
            self._file_format, rows.schema.jsonValue(), layout, folders, n_rows
        )


class Store:
    """Manages the snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = f"{self.root}/_manifests"
        self._published: dict[int, Draft] = {}

    def current(self) -> StoreSnapshot:
        """Return the latest snapshot, which is empty if nothing has been committed yet."""
        return StoreSnapshot(self.spark, self.root, self._newest_manifest())

    @contextmanager
    def publish(self, file_format: str = "parquet") -> Iterator[Draft]:
        """Open a transaction that commits only if the block exits without an error."""
        txn = Draft(self.spark, self.root, self._newest_manifest(), file_format)
        yield txn
        manifest_path = f"{self._manifests}/{txn.number:08d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(txn.manifest()))
        self._published[txn.number] = txn

    def discard_own_releases(self, retain_last: int) -> None:
        """Expire the snapshots committed by this instance, except the latest `retain_last`.

        Older snapshots are kept while those still reference their files. Jobs that commit
        repeatedly call this to keep disk usage bounded.
        """
        transactions = list(self._published.values())
        for txn in transactions[:-retain_last]:
            if not any(map(txn.is_used_by, transactions[-retain_last:])):
                txn.own_manifest.discard()
                txn.own_folder.discard()
                del self._published[txn.number]

    def unused_folders(self) -> list[str]:
        """List superseded or never-committed folders for a retention policy to delete.

        Excludes folders that may belong to an in-progress transaction.
        """
        snapshot = self.current()
        referenced = {
            location for name in snapshot for location in snapshot.locations(name)
        }
        pending_prefix = f"{self.root}/release={snapshot.number + 1:08d}"

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in files.list_names(self.spark, parent):
                folder = f"{parent}/{name}"
                if any(location.startswith(f"{folder}/") for location in referenced):
                    yield from find_unreferenced(folder)
                elif (
                    "=" in name and folder not in referenced and folder < pending_prefix
                ):
                    yield folder

        return list(find_unreferenced(self.root))

    def _newest_manifest(self) -> dict:
        latest_name = files.find_max_name(self.spark, self._manifests, "*.json")
        if latest_name is None:
            return {"number": 0, "notes": {}, "tables": {}}
        return json.loads(
            files.read_text(self.spark, f"{self._manifests}/{latest_name}")
        )
