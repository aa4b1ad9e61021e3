"""Split CSV files of any size into records, using multiple tasks per file.

Spark cannot split a file with multiline quoted fields, because a task that starts mid-file does
not know whether it is inside quotes. Here, each task scans its input split under both possible
initial quote states and materializes the lines once. This gives each split's state transition, and
a prefix scan over one row per split then resolves its actual initial state and record offset.
Only the lines of multiline records are shuffled.

The result matches `parsing.split_csv_records` on the whole file, regardless of split boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.numbers import sum_or_zero
from chartmill.functions.parsing import ends_inside_quotes
from chartmill.operators.combining import broadcast_if_small
from chartmill.scratch import materialize, materialize_with_metrics

_SPLIT_KEY = ("file_path", "split")
_SPLIT_ROW_BYTES = 80

# A line's quote state, assuming its split begins outside or inside quotes, respectively.
_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")
_QUOTE_STATE_SCHEMA = "struct<n_records:long,begins_inside:boolean,ends_inside:boolean>"


class CsvRecords(NamedTuple):
    """The unparsed `header` and data `records` (text in column `record`) of each `file_path`.

    `record_no` is 1-based within a file; `serial` numbers records across files in name order.
    """

    headers: DataFrame
    records: DataFrame


def read_lines(spark: SparkSession, location: str, **options) -> DataFrame:
    """Read UTF-8 files as lines for `split_records`, preserving carriage returns."""
    return spark.read.options(**options).text(location, lineSep="\n")


def file_name(path_column: str) -> Column:
    """Extract the URL-decoded file name from a column of Spark file URIs."""
    name = F.substring_index(path_column, "/", -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def split_records(text_lines: DataFrame) -> CsvRecords:
    """Split the output of `read_lines`, optionally filtered by file, into headers and records.

    Empty lines between records are skipped. A quote never closed in its file is literal text.
    """
    lines = materialize(_compute_quote_states(text_lines))
    splits, metrics = materialize_with_metrics(
        _resolve_split_states(lines),
        n_bytes=sum_or_zero(F.octet_length("file_path") + _SPLIT_ROW_BYTES),
    )
    splits = broadcast_if_small(splits, metrics["n_bytes"])
    may_be_header = F.expr(
        " OR ".join(f"{column}.n_records <= 1" for column in _QUOTE_STATE_COLUMNS)
    )
    headers = _assemble_records(
        _assign_lines_to_records(lines.where(may_be_header), splits).where(
            "record_no = 0"
        )
    )
    records = _assemble_records(
        _assign_lines_to_records(lines, splits).where("record_no > 0")
    )
    return CsvRecords(headers.selectExpr("file_path", "record AS header"), records)


def _compute_quote_states(text_lines: DataFrame) -> DataFrame:
    """Return each line's `text`, its position in its split and its `_QUOTE_STATE_COLUMNS`.

    Within a split, `line` is the line number and `n_filled` the running count of non-empty lines.
    """
    fields = [
        "line long",
        "n_filled long",
        *[f"{column} {_QUOTE_STATE_SCHEMA}" for column in _QUOTE_STATE_COLUMNS],
    ]

    def propagate_state(
        in_quotes: bool, n_records: int, opens_quote, stays_quoted, is_nonempty
    ) -> pa.StructArray:
        """Compute each line's quote state and running record count from an initial state.

        A line resets the state to a fixed value, toggles it or leaves it unchanged, so only the
        last reset and the toggles after it matter.
        """
        toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), -1)
        )
        ends_inside = (
            np.where(
                last_reset < 0, in_quotes, (opens_quote ^ toggle_parity)[last_reset]
            )
            ^ toggle_parity
        )
        begins_inside = np.append(in_quotes, ends_inside[:-1])
        record_counts = n_records + np.cumsum(is_nonempty & ~begins_inside)
        names = ["n_records", "begins_inside", "ends_inside"]
        return pa.StructArray.from_arrays(
            [record_counts, begins_inside, ends_inside], names
        )

    def scan_segment(
        prev_row: dict | None, opens_quote, stays_quoted, is_nonempty
    ) -> pa.StructArray:
        counts = {
            "line": np.arange(1, len(opens_quote) + 1),
            "n_filled": np.cumsum(is_nonempty),
        }
        columns = {
            name: values + (prev_row[name] if prev_row else 0)
            for name, values in counts.items()
        }
        for name, in_quotes in zip(_QUOTE_STATE_COLUMNS, (False, True)):
            state = (
                (prev_row[name]["ends_inside"], prev_row[name]["n_records"])
                if prev_row
                else (in_quotes, 0)
            )
            columns[name] = propagate_state(
                *state, opens_quote, stays_quoted, is_nonempty
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @F.arrow_udf(", ".join(fields))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split = last_row = None
        for batch in batches:
            split_ids, *flags = (
                field.to_numpy(zero_copy_only=False) for field in batch.flatten()
            )
            boundaries = [
                0,
                *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                len(split_ids),
            ]
            segments = []
            for start, end in zip(boundaries, boundaries[1:]):
                prev_row = last_row if split_ids[start] == current_split else None
                segments.append(
                    scan_segment(prev_row, *(values[start:end] for values in flags))
                )
                current_split = split_ids[start]
                last_row = segments[-1][-1].as_py()
            yield pa.concat_arrays(segments)

    # The text stays in the JVM. The UDF gets only a split ID and three flags per line, in file order.
    text = F.col("value")
    split_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    has_quote = text.contains('"')
    flags = F.struct(
        F.xxhash64(*split_columns).alias("split"),
        (has_quote & ends_inside_quotes(text)).alias("opens"),
        (~has_quote | ends_inside_quotes(F.concat(F.lit('"'), text))).alias("stays"),
        (~text.isin("", "\r")).alias("is_filled"),
    )
    scanned = text_lines.select(
        *split_columns, text, has_quote, scan_batches.asNondeterministic()(flags)
    )
    return (
        scanned.toDF(*_SPLIT_KEY, "text", "has_quote", "scan")
        .select("*", "scan.*")
        .drop("scan")
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state and its record and non-empty line offsets.

    If the file ends inside quotes, `unclosed` is the number of the line containing the last quote,
    counting only non-empty lines.
    """
    transitions = lines.groupBy(*_SPLIT_KEY).agg(
        F.max_by("if_outside.ends_inside", "line").alias("opens"),
        F.max_by("if_inside.ends_inside", "line").alias("stays"),
        *[
            F.max(f"{column}.n_records").alias(column)
            for column in _QUOTE_STATE_COLUMNS
        ],
        F.max("n_filled").alias("n_filled"),
        F.max(F.when(F.col("has_quote"), F.col("n_filled"))).alias("last_quote"),
    )
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("split")

    def sum_preceding(count: Column) -> Column:
        return F.sum(count).over(running_window) - count

    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    toggle_parity = F.col("flipped")
    reset_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != toggle_parity),
        ignorenulls=True,
    ).over(running_window)
    last_quote = F.max(F.col("filled_before") + F.col("last_quote")).over(file_window)
    n_after_unclosed = F.zeroifnull(
        F.sum("n_filled").over(file_window) - F.col("unclosed")
    )
    n_data_records = F.greatest(
        F.sum(_select_quote_state()).over(file_window) + n_after_unclosed - 1, F.lit(0)
    )
    total_on_first_split = F.when(F.col("split_no") == 1, F.col("n_data"))
    return (
        transitions.withColumn(
            "flipped",
            F.count_if(opens_quote & ~stays_quoted).over(running_window) % 2 == 1,
        )
        .withColumn(
            "ends_inside", F.coalesce(reset_state, F.lit(False)) != toggle_parity
        )
        .withColumn(
            "begins_inside", F.lag("ends_inside", 1, False).over(running_window)
        )
        .withColumn("records_before", sum_preceding(_select_quote_state()))
        .withColumn("filled_before", sum_preceding(F.col("n_filled")))
        .withColumn(
            "unclosed",
            F.when(F.max_by("ends_inside", "split").over(file_window), last_quote),
        )
        .withColumns(
            {"n_data": n_data_records, "split_no": F.row_number().over(running_window)}
        )
        .withColumn(
            "in_earlier_files",
            F.sum(total_on_first_split).over(Window.orderBy(*_SPLIT_KEY)),
        )
        .withColumn("in_earlier_files", F.col("in_earlier_files") - F.col("n_data"))
        .select(
            *_SPLIT_KEY,
            *[
                "begins_inside",
                "records_before",
                "filled_before",
                "unclosed",
                "in_earlier_files",
            ],
        )
    )


def _select_quote_state() -> Column:
    return F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )


def _assign_lines_to_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Tag record lines with `record_no` and `serial`; `is_whole` marks single-line records."""
    quote_state = _select_quote_state()
    is_nonempty = ~F.col("text").isin("", "\r")
    # From an unclosed quote onwards, every non-empty line terminates a record.
    lines_past_unclosed = F.col("filled_before") + F.col("n_filled") - F.col("unclosed")
    lines_past_unclosed = F.coalesce(lines_past_unclosed, F.lit(-1))
    ends_inside = quote_state["ends_inside"] & (lines_past_unclosed < 0)
    is_continuation = quote_state["begins_inside"] & (
        lines_past_unclosed < is_nonempty.cast("int")
    )
    record_no = F.col("records_before") + quote_state["n_records"] - 1
    record_no += F.greatest(lines_past_unclosed, F.lit(0))
    return (
        lines.join(splits, list(_SPLIT_KEY))
        .where(is_nonempty | is_continuation)
        .select(
            *[*_SPLIT_KEY, "line", "text"],
            record_no.alias("record_no"),
            (F.col("in_earlier_files") + record_no).alias("serial"),
            (~is_continuation & ~ends_inside).alias("is_whole"),
        )
    )


def _assemble_records(record_lines: DataFrame) -> DataFrame:
    record_key = ["file_path", "record_no", "serial"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    multiline_records = (
        record_lines.where(~F.col("is_whole"))
        .groupBy(record_key)
        .agg(F.array_join(sorted_lines, "\n"))
    )
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    single_line_records = record_lines.where("is_whole").select(*record_key, text)
    return single_line_records.union(multiline_records).select(
        *record_key, record.alias("record")
    )
