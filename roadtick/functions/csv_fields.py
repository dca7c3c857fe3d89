"""Parsing for CSV lines whose schema varies by row, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

# Possessive quantifiers avoid a stack overflow in the regex engine on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Strict numeric formats. A plain cast would also accept surrounding whitespace, "1d" or "inf".
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as the given string, integer or floating-point type; null if malformed."""
    if isinstance(data_type, StringType):
        return text
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))
