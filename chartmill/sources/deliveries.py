"""Read delivered chart files: CSV files that each have their own header and usually one chart.

Spark's CSV source applies one header to all files and does not number records, so each file is
read as a single string and parsed with column expressions, without a shuffle. Files too large for
a single string are first split into record batches, which are then processed like separate files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill import files
from chartmill.functions.numbers import sum_or_zero
from chartmill.functions.parsing import csv_fields, split_csv_records, parse_field
from chartmill.operators.combining import broadcast_if_small
from chartmill.operators.ranking import with_row_number
from chartmill.scratch import materialize, materialize_with_metrics
from chartmill.sources import schemas
from chartmill.sources.csv_records import split_records, file_name, read_lines

# Maximum size of a file read as a single string. A typical chart is about 10 KB.
WHOLE_FILE_BYTES = 4 * 2**20
RECORDS_PER_BATCH = 1000
REJECTED_SCHEMA = "path string, reason string"

_FILES_PER_MILLISECOND = 1_000_000
_COMPRESSED_SUFFIX_PATTERN = r"\.gz|\.bz2|\.deflate"
_ESTIMATED_COMPRESSION_RATIO = 16
_ROW_BYTES = 48


def read_delivery_table(
    spark: SparkSession, location: str, wanted: Column | bool = True
) -> DataFrame:
    """Read one row per delivery from the Parquet files matching the `wanted` filter.

    Parsing costs far more than reading, so a small table is repartitioned across all cores.
    """
    deliveries_df = (
        spark.read.schema(schemas.FEED_FILES_SCHEMA)
        .parquet(location)
        .where(F.lit(wanted))
    )
    parallelism = spark.sparkContext.defaultParallelism
    if len(deliveries_df.inputFiles()) < parallelism:
        return deliveries_df.repartition(parallelism, "file_id")
    return deliveries_df


def read_delivery_folder(
    spark: SparkSession, folder: str, wanted: Column | bool = True
) -> DataFrame:
    """Recursively read the plain or compressed CSV files matching the `wanted` filter.

    Returns `file_id`, `file_name`, `content` and `records_before`. A large file spans several rows,
    each with a copy of the header and its record offset in `records_before`.
    `file_id` follows delivery order: modification time, then path. It is derived from that time,
    so it remains stable when older files are removed from the folder. Non-CSV files are reported
    by `list_rejected_deliveries`.
    """
    path = F.col("_metadata.file_path")
    compression_ratio = F.when(
        path.rlike(f"({_COMPRESSED_SUFFIX_PATTERN})$"), _ESTIMATED_COMPRESSION_RATIO
    ).otherwise(1)
    is_large = F.col("_metadata.file_size") * compression_ratio > WHOLE_FILE_BYTES
    should_read = _is_csv(path) & wanted
    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).where(
        should_read
    )
    listing_df = listing_df.select(path, "_metadata.file_modification_time", is_large)
    ranked_df = with_row_number(
        listing_df.toDF("file_path", "arrival", "is_large"), ["arrival"], ["file_path"]
    )
    file_id = F.unix_millis("arrival") * _FILES_PER_MILLISECOND + F.col("position")
    file_ids_df, metrics = materialize_with_metrics(
        ranked_df.select("file_path", "is_large", file_id.alias("file_id")),
        n_large=F.count_if("is_large"),
        n_bytes=sum_or_zero(F.octet_length("file_path") + _ROW_BYTES),
    )

    whole_files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    contents_df = whole_files_df.where(should_read & ~is_large).select(
        path, F.col("value").alias("content"), F.lit(0).alias("records_before")
    )
    if metrics["n_large"]:
        lines_df = read_lines(spark, folder, recursiveFileLookup=True)
        contents_df = contents_df.unionByName(
            _batch_records(lines_df.where(should_read & is_large))
        )
    return materialize(
        contents_df.join(
            broadcast_if_small(file_ids_df, metrics["n_bytes"]), "file_path"
        ).select(
            "file_id",
            file_name("file_path").alias("file_name"),
            "content",
            "records_before",
        )
    )


def _batch_records(lines_df: DataFrame) -> DataFrame:
    parsed = split_records(lines_df)
    row_bytes = F.octet_length("file_path") + F.octet_length("header") + _ROW_BYTES
    headers_df, metrics = materialize_with_metrics(
        parsed.headers, n_bytes=sum_or_zero(row_bytes)
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("record_no", "record")))[
        "record"
    ]
    records_before = (F.min("record_no") - 1).cast("int")
    return (
        parsed.records.groupBy(
            "file_path", F.expr(f"record_no div {RECORDS_PER_BATCH}")
        )
        .agg(sorted_records.alias("records"), records_before.alias("records_before"))
        .join(broadcast_if_small(headers_df, metrics["n_bytes"]), "file_path")
        .withColumn("content", F.concat_ws("\r\n", "header", "records"))
        .select("file_path", "content", "records_before")
    )


def list_rejected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the skipped files under the folder and the reason for each, as `REJECTED_SCHEMA`."""
    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    non_csv_df = listing_df.where(~_is_csv(F.col("path"))).selectExpr(
        "path", "'not a CSV file' AS reason"
    )
    # Spark's readers ignore hidden files. Checksums and _SUCCESS markers are not deliveries.
    hidden_files = [
        (path, "name starts with _ or .")
        for path in files.find(spark, folder, "[_.]*")
        if not path.endswith((".crc", "/_SUCCESS"))
    ]
    return (
        non_csv_df.union(spark.createDataFrame(hidden_files, REJECTED_SCHEMA))
        if hidden_files
        else non_csv_df
    )


def _is_csv(path: Column) -> Column:
    return path.rlike(rf"(?i:\.csv)({_COMPRESSED_SUFFIX_PATTERN})?$")


def typed_records(delivered_files: DataFrame) -> DataFrame:
    """Parse the records whose field count matches their header.

    Returns `file_id`, `record_no` and the typed feed columns. Columns are matched by exact name;
    unknown columns are ignored and missing ones are null. Records are parsed before they are
    exploded, so that a downstream filter cannot make Spark repeat the parsing.
    """
    schema = StructType.fromDDL(schemas.FEED_RECORD_SCHEMA)
    column_indices = F.transform(
        F.lit(schema.names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )

    def parse_row(fields: Column) -> Column:
        raw_values = [
            F.get(fields, F.get("places", index)) for index in range(len(schema))
        ]
        typed_values = [
            parse_field(value, field.dataType).alias(field.name)
            for value, field in zip(raw_values, schema)
        ]
        return F.when(F.size(fields) == F.size("header"), F.struct(*typed_values))

    parsed_rows = F.transform(F.transform("records", csv_fields), parse_row)
    return (
        _with_records(delivered_files)
        .withColumn("places", column_indices)
        .select(
            "file_id",
            "records_before",
            F.posexplode(parsed_rows).alias("record_no", "row"),
        )
        .where((F.col("record_no") > 0) & F.isnotnull("row"))
        .select("file_id", _file_record_number(), "row.*")
    )


def broken_records(delivered_files: DataFrame) -> DataFrame:
    """Return the raw records whose field count does not match their header."""
    return (
        _with_records(delivered_files)
        .withColumn("n_expected", F.size("header"))
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .withColumn("n_fields", F.size(csv_fields(F.col("record"))))
        .where(F.col("n_fields") != F.col("n_expected"))
        .select(
            "file_id",
            "file_name",
            _file_record_number(),
            "n_fields",
            "n_expected",
            "record",
        )
    )


def _with_records(delivered_files: DataFrame) -> DataFrame:
    """Add each file's `records` (header at index 0) and `header` (its column names)."""
    records_df = delivered_files.withColumn("records", split_csv_records("content"))
    if "records_before" not in records_df.columns:
        records_df = records_df.withColumn("records_before", F.lit(0))
    return records_df.withColumn("header", csv_fields(F.get("records", 0)))


def _file_record_number() -> Column:
    return (F.col("records_before") + F.col("record_no")).alias("record_no")
