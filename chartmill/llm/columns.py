"""Column expressions shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Schema of the struct returned by `document_key`.
DOCUMENT_KEY_TYPE = "struct<unnumbered:boolean,id:long,variant:long>"
# Text spans as zero-based, end-exclusive code point offsets.
SPANS_TYPE = "array<struct<start:int,end:int>>"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except `names`, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies and sorts documents. Its fields are never null.

    Documents sort by id, nulls last. Rows with the same id and text are the same document.
    Different texts that share an id are distinct documents, ordered by text hash.
    """
    doc_id = column(id_column).cast("long")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(F.coalesce(column(text_column).cast("string"), F.lit(""))).alias(
            "variant"
        ),
    )


def get_document_id(key: Column) -> Column:
    """Extract the original, nullable id from a `document_key`."""
    return F.when(~key["unnumbered"], key["id"])
