"""The wire format: one UTF-8 JSON object with eight fields per position event."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    json_object_keys,
    lit,
    make_valid_utf8,
    map_keys,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from roadtick.functions.readings import is_finite
from roadtick.schemas import EVENT_FIELDS, READING_FIELDS, RAW_EVENT

# Spark quotes NaN and +/-Infinity, but the wire format leaves them unquoted. Text inside a JSON
# string cannot match, because its quotes are escaped.
_QUOTED_SPECIAL_NUMBER = rf'("(?:{"|".join(READING_FIELDS)})":)"(NaN|-?Infinity)"'


def encode_json(time_text: Column) -> Column:
    """Serialise the row's event fields as a JSON payload, including null fields."""
    fields = [
        time_text.alias(name) if name == "time" else col(name) for name in EVENT_FIELDS
    ]
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    has_non_finite = reduce(or_, (~is_finite(name) for name in READING_FIELDS))
    unquoted = regexp_replace(text, _QUOTED_SPECIAL_NUMBER, "$1$2")
    return when(has_non_finite, unquoted).otherwise(text).cast("binary")


def decode_utf8(payload: Column) -> Column:
    """Decode a payload as UTF-8; invalid bytes become the Unicode replacement character."""
    return make_valid_utf8(payload.cast("string"))


def decode_json(payload: Column, schema: StructType = RAW_EVENT) -> Column:
    """Parse a payload into a struct. Invalid fields are null; malformed JSON yields all nulls."""
    return from_json(payload.cast("string"), schema)


def parse_json_map(payload: Column) -> Column:
    """Parse a JSON object into a string-to-string map; return null for any other payload."""
    return from_json(payload.cast("string"), "map<string,string>")


def field_count(payload: Column, is_complete: Column | bool = False) -> Column:
    """Count the fields in a JSON object; return null for any other payload.

    ``is_complete`` flags rows where decoding has already found a value for every event field. These
    payloads are parsed again only if they have enough commas to contain an extra field.
    """
    text = payload.cast("string")
    num_fields = len(EVENT_FIELDS)
    no_extra_fields = substring_index(text, ",", num_fields) == text
    # Listing the keys is several times faster than parsing the values, but fails on unquoted NaN.
    keys = coalesce(json_object_keys(text), map_keys(parse_json_map(payload)))
    return when(lit(is_complete) & no_extra_fields, num_fields).otherwise(
        array_size(keys)
    )
