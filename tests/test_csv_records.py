"""Tests that parallel reads of large CSV files return the same records for any split boundaries.

The malformed files are synthetic test data.
"""

import csv
import random
import re

import pytest
from chartmill.functions.parsing import split_csv_records
from chartmill.sources.csv_files import read_csv
from chartmill.sources.csv_records import split_records, file_name, read_lines
from tests.measuring import measure_task_metrics
from tests.tables import make_input_df, values


def split_size_conf(n_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def reference_records(content: str) -> list[str]:
    """Split a whole file into its expected CSV records by scanning one character at a time."""
    records, current, in_quotes, can_open_quote = [], "", False, True
    content = content.removeprefix("\ufeff")
    for i, char in enumerate(content):
        if char == "\n" and not in_quotes:
            records.append(current.removesuffix("\r"))
            current, can_open_quote = "", True
            continue
        current += char
        if char == '"' and (in_quotes or (can_open_quote and '"' in content[i + 1 :])):
            in_quotes, can_open_quote = not in_quotes, True
        else:
            can_open_quote = char == ","
    return [record for record in [*records, current] if record]


def test_split_reads_match_whole_file_parsing_for_random_quoting(
    spark, configure, tmp_path
):
    rng = random.Random(1)
    fragments = [*'aé,,""', '""', ',"', '",', "\n", "\n", "\n", "\r\n", "\r", "\n\n"]
    contents = {
        f"{file_no:03}.csv": rng.choice(["", "\ufeff"])
        + "".join(rng.choices(fragments, k=rng.randrange(60)))
        + rng.choice(["\n", "z", "\nno\n\nmore\r\nquotes\nfrom\nhere\non"])
        for file_no in range(60)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = {name: reference_records(content) for name, content in contents.items()}

    files_df = make_input_df(
        spark, "feed_files", [(0, *file) for file in contents.items()]
    )
    assert (
        values(
            files_df.withColumn("cut", split_csv_records("content")), "file_name", "cut"
        )
        == expected
    )

    configure({**split_size_conf(23), "spark.sql.files.maxPartitionNum": "6"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    parsed = split_records(read_lines(spark, str(tmp_path)))
    headers = values(
        parsed.headers.withColumn("name", file_name("file_path")), "name", "header"
    )
    assert headers == {
        name: records[0] for name, records in expected.items() if records
    }
    actual_rows = parsed.records.select(
        "serial", file_name("file_path"), "record_no", "record"
    ).collect()
    expected_rows = [
        (name, *entry)
        for name, records in expected.items()
        for entry in enumerate(records)
    ]
    expected_rows = [row for row in expected_rows if row[1]]
    assert sorted(map(tuple, actual_rows)) == [
        (n, *row) for n, row in enumerate(expected_rows, 1)
    ]


def test_reads_one_file_in_parallel_and_shuffles_only_record_fragments(
    spark, configure, tmp_path
):
    csv_like_value = "verse\n" + "".join(f"x{n},not a record\n" for n in range(3_000))
    names = [
        csv_like_value if n == 7_000 else f'No. {n}, "live"' for n in range(20_000)
    ]
    with open(tmp_path / "feed.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "name"), *enumerate(names)])
    configure(split_size_conf(25_000))
    path = str(tmp_path / "feed.csv")
    schema = "seq long, id int, name string"
    result_dfs = []

    def read_feed():
        result_dfs.append(read_csv(spark, path, schema, "seq").rows)
        return result_dfs[0]

    metrics = measure_task_metrics(spark, tmp_path, read_feed)
    assert sorted(map(tuple, result_dfs[0].collect())) == [
        (n + 1, n, name) for n, name in enumerate(names)
    ]
    assert metrics.most_read < 5_000 and metrics.records_shuffled < 1_000


def test_rejects_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\nx,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path), "id int, name string")
