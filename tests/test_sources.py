"""Tests for reading text-format inputs and writing lossless CSV."""

import csv
import gzip
import io
import json
import os
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartmill import Inputs, Store
from chartmill.functions.parsing import NULL_TOKENS
from chartmill.plans.staging import stage_feed
from chartmill.queries import enrichment, loading, overlap
from chartmill.sources import deliveries
from tests.awkward import TEXTS, make_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import make_input_df, values


def make_feed_files_df(spark, content: str):
    return make_input_df(spark, "feed_files", [(1, "chart.csv", content)])


def test_delivery_parsing_matches_stdlib_csv_reader(spark):
    files = make_edge_case_tables()["feed_files"]
    titles, malformed_keys = {}, set()
    for file_id, _, content in files:
        header, *records = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), ""))
        )
        for record_no, record in enumerate(records, 1):
            if len(record) != len(header):
                malformed_keys.add((file_id, record_no))
            else:
                title = record[header.index("name")]
                titles[file_id, record_no] = None if title in NULL_TOKENS else title

    files_df = make_input_df(spark, "feed_files", files)
    typed_df = deliveries.typed_records(files_df)
    malformed_df = deliveries.broken_records(files_df)
    assert {
        (row.file_id, row.record_no): row.name for row in typed_df.collect()
    } == titles
    assert (
        {(row.file_id, row.record_no) for row in malformed_df.collect()}
        == malformed_keys
        != set()
    )


def test_short_special_character_sequences_round_trip(spark):
    texts = [
        "".join(chars) for n in range(1, 5) for chars in product('a,"\r\n ', repeat=n)
    ]
    records = list(zip(texts, reversed(texts)))
    files = []
    for line_ending, quoting in product(
        ["\n", "\r\n"], [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    ):
        content = io.StringIO()
        writer = csv.writer(content, lineterminator=line_ending, quoting=quoting)
        writer.writerows([("name", "artists"), *records])
        files.append((len(files), "chart.csv", content.getvalue()))
    typed_df = deliveries.typed_records(make_input_df(spark, "feed_files", files))
    sorted_df = typed_df.orderBy("file_id", "record_no").select("name", "artists")
    assert sorted_df.collect() == records * len(files)


# The malformed files below are synthetic test data.
@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("", {}),
        ("\ufeffname,artists", {}),
        ('\n\r\n"name",artists\n\na,b\r\n\r\nc,', {1: ("a", "b"), 2: ("c", None)}),
        (
            'name,artists\n12" mix,b\n7" mix,d\n',
            {1: ('12" mix', "b"), 2: ('7" mix', "d")},
        ),
        ("name,artists\na\rb,c\n \nd,e", {1: ("a\rb", "c"), 3: ("d", "e")}),
        ('name,artists\n"cut off,b,c\nd,e\n', {2: ("d", "e")}),
        ("Name,artists\na,b\n", {1: (None, "b")}),
    ],
)
def test_delivery_parsing_edge_cases(spark, content, expected):
    records_df = deliveries.typed_records(make_feed_files_df(spark, content))
    assert values(records_df, "record_no", "name", "artists") == expected


def test_very_long_field_is_not_truncated(spark):
    title = 'a "b",\n' * 200_000
    content = 'name,artists\n"' + title.replace('"', '""') + '",Ada\n'
    assert (
        deliveries.typed_records(make_feed_files_df(spark, content)).first().name
        == title
    )


def deliver(folder: Path, files: list[dict]) -> str:
    """Write each file with an mtime of `file_id` epoch seconds to simulate its arrival time."""
    for file in files:
        path = folder / "feed_files" / f"drop {file['file_id']}" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
        os.utime(path, (file["file_id"], file["file_id"]))
    return str(folder)


def test_delivery_folder_matches_parquet_input(spark, sample_folder, tmp_path):
    files = pq.read_table(f"{sample_folder}/feed_files.parquet").to_pylist()
    records_df = loading.ingest_feed_files(spark, deliver(tmp_path, files))
    in_seconds_df = records_df.withColumn("file_id", F.expr("file_id div 1000000000"))
    assert_matches_sql(in_seconds_df, sample_folder, "ingest_feed_files")


def test_file_ids_break_ties_by_name_and_are_stable_when_older_files_are_removed(
    spark, tmp_path
):
    mtimes = {"z.csv": 1, "b.csv": 2, "a.csv": 2}
    files = [
        {"file_id": mtime, "file_name": name, "content": "x"}
        for name, mtime in mtimes.items()
    ]

    def get_file_ids(retained_files: list[dict]) -> dict:
        inputs = Inputs(
            spark, deliver(tmp_path / str(len(retained_files)), retained_files)
        )
        return values(inputs.delivered_files, "file_name", "file_id")

    all_ids = get_file_ids(files)
    remaining_ids = get_file_ids(files[1:])
    assert all_ids["z.csv"] < all_ids["a.csv"] < all_ids["b.csv"]
    assert remaining_ids.items() < all_ids.items()


def test_chunked_reads_match_whole_file_reads(
    spark, awkward_folder, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(deliveries, "RECORDS_PER_BATCH", 4)
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    inputs = Inputs(spark, awkward_folder)
    whole_files_df = inputs.delivered_files
    chunked_df = Inputs(
        spark, deliver(tmp_path, whole_files_df.toArrow().to_pylist())
    ).delivered_files
    chunked_df = chunked_df.withColumn("file_id", F.expr("file_id div 1000000000"))
    assert chunked_df.count() > 5 * whole_files_df.count()
    for parse_records in (deliveries.typed_records, deliveries.broken_records):
        assert_same_rows(parse_records(chunked_df), parse_records(whole_files_df))


def test_feed_records_with_wrong_field_count_are_quarantined(spark, tmp_path):
    valid_lines = [
        "track_id,snapshot_date,name,artists,country,daily_rank",
        "t1,2024-01-01,Hi,Ada,-,3",
    ]
    malformed_lines = ["t1,2024-01-01,Hello, World,Ada,IT,3", "t1,2024-01-01,Hi,Ada"]
    (tmp_path / "chart_feed.csv").write_text(
        "\n".join(valid_lines + malformed_lines) + "\n"
    )
    (tmp_path / "chart_feed.csv.json").write_text(json.dumps({"null_tokens": ["-"]}))
    staged = stage_feed(Inputs(spark, tmp_path), Store(spark, tmp_path / "store"))
    assert values(staged["chart_rows"], "market", "daily_rank") == {"GL": 3}
    quarantined = values(staged["malformed_records"], "record", "file_name")
    assert quarantined == dict.fromkeys(malformed_lines, "chart_feed.csv")


@pytest.fixture(scope="module")
def text_folder(sample_folder, tmp_path_factory) -> str:
    """Write the sample inputs as CSV (with a byte-order mark, no order column) and JSON Lines."""
    folder = tmp_path_factory.mktemp("text")
    order_columns = {
        "chart_feed": "row_seq",
        "tag_catalogue": "row_seq",
        "lookup_log": "log_seq",
        "genre_rules": "rule_id",
        "market_meta": None,
    }
    for name, order_column in order_columns.items():
        table = pq.read_table(f"{sample_folder}/{name}.parquet")
        table = (
            table.sort_by(order_column).drop_columns(order_column)
            if order_column
            else table
        )
        with open(
            folder / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.DictWriter(file, table.column_names)
            writer.writeheader()
            writer.writerows(table.to_pylist())
    responses = pq.read_table(f"{sample_folder}/lookup_responses.parquet").to_pylist()
    lines = [json.dumps(response, default=str) for response in responses]
    (folder / "lookup_responses.json").write_text("\n".join(lines))
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [loading.extract_tracks, overlap.market_overlap, enrichment.propagate_track_genres],
)
def test_text_inputs_match_parquet_results(spark, sample_folder, text_folder, query):
    assert_matches_sql(query(spark, text_folder), sample_folder, query.__name__)


def test_line_order_is_preserved_across_file_splits(spark, configure, tmp_path):
    dialect = {"renames": {"id": "track_id"}}
    (tmp_path / "tag_catalogue.csv.json").write_text(json.dumps(dialect))
    csv_folder = tmp_path / "tag_catalogue.csv"
    csv_folder.mkdir()
    for part in range(3):
        lines = [f"{part * 2000 + line}\n" for line in range(2000)]
        (csv_folder / f"part{part}.csv").write_text("id\n" + "".join(lines))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    df = Inputs(spark, tmp_path).catalogue
    assert [int(row.track_id) for row in df.orderBy("row_seq").collect()] == list(
        range(6000)
    )


def test_feed_without_track_id_column_is_rejected(spark, tmp_path):
    (tmp_path / "chart_feed.csv").write_text("id,name,artists,snapshot_date\n")
    with pytest.raises(ValueError, match="lacks track_id"):
        loading.clean_feed(spark, str(tmp_path))


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="chart_feed"):
        loading.clean_feed(spark, str(tmp_path))


def test_missing_lookup_log_is_read_as_empty(spark, tmp_path):
    assert Inputs(spark, tmp_path).lookup_log.isEmpty()


def test_csv_tables_round_trip_all_values(spark, tmp_path):
    texts = [*TEXTS, None, "\\", '\\"', "\t", "\r", "\n", "\\N", "nul\x00"]
    table = pa.table({"first": texts, "number": range(len(texts)), "last": texts[::-1]})
    with Store(spark, tmp_path).publish("csv") as draft:
        stored_df = draft.replace("texts", spark.createDataFrame(table).coalesce(1))
    assert_same_rows(stored_df, table)

    (path,) = Path(*draft.locations("texts")).glob("*.csv")
    with open(path, encoding="utf-8", newline="") as file:
        assert [row["first"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]
