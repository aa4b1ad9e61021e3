"""Column expressions for trimming, normalizing, searching and parsing delimited artist names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = ", "
MIN_SEARCH_LENGTH = 2

# Characters with the Unicode White_Space property. Spark's built-in trim only strips spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return F.nullif(trimmed(text), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text so comparisons ignore case and surrounding whitespace."""
    return F.lower(trimmed(text))


def split_names(packed: Column | str) -> Column:
    """Split a delimited string into distinct, trimmed, non-empty names, preserving order."""
    names = F.transform(F.split(packed, NAME_SEPARATOR), trimmed)
    return F.array_distinct(F.array_remove(names, ""))


def has_names(packed: Column | str) -> Column:
    """Check whether `split_names` would return any names, without building the array."""
    return F.rlike(packed, F.lit(r"[^\p{IsWhite_Space},]|,(?! )"))


def join_names(names: Column | str) -> Column:
    """Join an array of names in code point order, so equal sets produce the same string."""
    return F.array_join(F.sort_array(names), NAME_SEPARATOR)


def unjoin_names(joined: Column | str) -> Column:
    """Split the output of `join_names` back into an array."""
    return F.array_remove(F.split(joined, NAME_SEPARATOR), "")


def is_searchable(query: str) -> bool:
    """Check whether the trimmed query meets the minimum search length."""
    return len(query.strip(WHITESPACE)) >= MIN_SEARCH_LENGTH


def matches_search(text: Column | str, query: str) -> Column:
    """Match `query` as a case-insensitive literal substring. Single characters never match."""
    if not is_searchable(query):
        return F.lit(False)
    return F.lower(text).contains(F.lower(F.lit(query)))
