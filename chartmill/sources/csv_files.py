"""Options for lossless internal CSV, and a reader for loosely typed external CSV files."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartmill.functions.parsing import NULL_TOKENS, csv_fields, parse_field
from chartmill.scratch import materialize_with_metrics
from chartmill.sources.csv_records import split_records, file_name, read_lines

_BASE_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

# Nulls are written as empty fields and empty strings as "". Fields may contain line breaks, so
# the files are not splittable; capping the records per file preserves read parallelism.
WRITE_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}

# Spark reads an empty field as null regardless of `nullValue`. Setting it to a sentinel
# (two Unicode noncharacters) prevents "" from also being read as null.
READ_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "lineSep": "\n",
    "multiLine": True,
    "nullValue": "\uffff\ufffe",
    "mode": "FAILFAST",
}

MALFORMED_SCHEMA = "file_name string, record_no bigint, n_fields int, record string"


class CsvReadResult(NamedTuple):
    """Typed `rows`, their `header`, and `malformed` records (see `MALFORMED_SCHEMA`)."""

    rows: DataFrame
    header: list[str]
    malformed: DataFrame
    n_malformed: int


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str,
    order_column: str | None = None,
    required: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvReadResult:
    """Read external UTF-8 CSV files that share one header, with or without a byte-order mark.

    Large files are read in parallel, even with multiline quoted fields (see `csv_records`).
    Columns are matched by name after applying `renames`. Unknown columns are ignored. Missing
    columns are null, or raise ValueError if `required`. Values that match `null_tokens` or cannot
    be parsed as their type become null. If `order_column` is missing from the header, it is filled
    with a 1-based record number across all files, in file name order.

    A record with more or fewer fields than the header is malformed, since its values may have
    shifted into other columns. The files are parsed once and materialized for downstream readers.
    """
    target_schema = StructType.fromDDL(schema)
    raw_csv = split_records(read_lines(spark, location))
    headers = raw_csv.headers.select(csv_fields(F.col("header"))).distinct().take(2)
    if len(headers) > 1:
        raise ValueError(f"The files in {location} have different headers")
    header = [(renames or {}).get(name, name) for (names,) in headers for name in names]
    if missing := [name for name in required if name not in header]:
        raise ValueError(
            f"{location} lacks {', '.join(missing)}; it has {', '.join(header)}"
        )

    def parse_column(field: StructField) -> Column:
        if field.name in header:
            return parse_field(
                F.get("fields", header.index(field.name)), field.dataType, null_tokens
            )
        default = F.col("serial") if field.name == order_column else F.lit(None)
        return default.cast(field.dataType)

    malformed_info = F.struct(
        file_name("file_path"), "record_no", F.size("fields"), "record"
    )
    malformed_info = F.when(F.size("fields") != len(header), malformed_info).cast(
        StructType.fromDDL(MALFORMED_SCHEMA)
    )
    parsed, metrics = materialize_with_metrics(
        raw_csv.records.withColumn("fields", csv_fields(F.col("record"))).select(
            *[parse_column(field).alias(field.name) for field in target_schema],
            malformed_info.alias("_ragged"),
        ),
        n_malformed=F.count("_ragged"),
    )
    malformed_rows = parsed.where(F.isnotnull("_ragged.record_no")).select("_ragged.*")
    valid_rows = parsed.where(F.isnull("_ragged.record_no")).drop("_ragged")
    return CsvReadResult(valid_rows, header, malformed_rows, metrics["n_malformed"])
