"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates malformed quoting, parses ``1,000`` as a number and can't distinguish
``null`` from ``"null"`` or an empty field. These distinctions matter for the feed, so its lines are
read as text and split with the expressions here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

NULL_TOKEN = "null"

# Matches a quoted or unquoted field and its comma, anchored to the end of the previous match.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Accepted formats for each type: no padding, exponents, thousands separators or year zero.
_TYPE_PATTERNS = {
    LongType: r"\A[+-]?[0-9]+\z",
    DecimalType: r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, keeping quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def is_fully_split(line: Column, fields: Column) -> Column:
    """Return whether ``split_fields`` consumed the whole line, meaning its quoting is valid."""
    return F.array_join(fields, ",") == line


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Only the unquoted null token becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != NULL_TOKEN, field)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast the text to ``data_type``; null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type))
