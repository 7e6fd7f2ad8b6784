"""General text and hashing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(text: Column | str) -> Column:
    """Return the length checked against a column's limit: code points excluding trailing spaces."""
    return F.length(F.rtrim(text))


def normalize_separators(text: Column | str, separators: str = r"\s") -> Column:
    """Collapse each run of separators into a single space and trim the result.

    ``separators`` is the body of a regex character class, without the brackets.
    """
    return F.trim(F.regexp_replace(text, f"[{separators}]+", " "))


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    return F.xxhash64(*columns, *map(F.isnull, columns))
