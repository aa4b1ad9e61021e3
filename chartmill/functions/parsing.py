"""Column expressions for splitting CSV text into records and fields and casting the fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Strings parsed as null. "NA" is excluded because it is a valid market code.
NULL_TOKENS = ("", "NaN", "nan", "NULL", "null", "None")

# A quote escapes commas and line breaks only at the start of a field; elsewhere it is a literal.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN})?+(?!")[^,]*+,)*+(?:{_QUOTED_PATTERN})?+"'
)

# Validation pattern for each data type; the capture group is the part that is cast.
# Spark's casts alone are too lenient: they accept "2024" as a date and "y" as a boolean.
_INTEGER_PATTERN = r"\A([+-]?\d+)(?:\.0+)?\z"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: r"\A([+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d{1,3})?)\z",
    BooleanType: r"\A((?i:true|false))\z",
    DateType: r"\A((?!0000)\d{4}-\d\d-\d\d)\z",
}


def split_csv_records(content: Column | str) -> Column:
    """Split CSV file content into records, including the header. Skips empty lines and a leading BOM."""
    return F.regexp_extract_all(
        F.regexp_replace(content, "\\A\ufeff", ""), F.lit(_RECORD_PATTERN), 0
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside an unclosed quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    split_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        split_fields
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_field(
    text: Column, data_type: DataType, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Parse a field as `data_type`, returning null for null tokens and invalid values."""
    nullable_text = F.when(~text.isin(*null_tokens), text)
    if isinstance(data_type, StringType):
        return nullable_text
    matches = F.regexp_extract_all(
        nullable_text, F.lit(_TYPE_PATTERNS[type(data_type)]), 1
    )
    return F.get(matches, 0).try_cast(data_type)
