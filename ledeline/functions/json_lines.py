"""The headline schema and its JSON Lines serialisation."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

from ledeline.functions.times import format_iso8601, parse_iso

HEADLINE_COLUMNS = ("source", "title", "url", "ts")
HEADLINE_SCHEMA = "source string, title string, url string, ts timestamp"

# Read ``ts`` as a string and parse it later, so an invalid timestamp cannot affect other fields
# and the JSON reader's implicit conversions (epoch numbers, session time zone) do not apply.
LINE_SCHEMA = "source string, title string, url string, ts string"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL = uuid4().hex[:12]


def headline_to_json() -> Column:
    """Serialise the four headline columns as a JSON object, including null fields."""
    record = struct("source", "title", "url", format_iso8601("ts").alias("ts"))
    return to_json(record, {"ignoreNullFields": "false"})


def typed_headline_columns() -> list[Column]:
    """Return the headline columns read with ``LINE_SCHEMA``, parsing ``ts`` as a timestamp."""
    return [col("source"), col("title"), col("url"), parse_iso(col("ts")).alias("ts")]


def parse_single_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object into a one-element array; other input yields an empty array.

    ``from_json`` ignores trailing content after an object. To detect it, the text is wrapped in an
    array whose second element must be a random sentinel. Exploding the result parses each string
    only once, regardless of how many downstream filters reference its fields.
    """
    wrapped = concat(lit("["), text, lit(f',{{"_seal":"{_SENTINEL}"}}]'))
    parsed = from_json(wrapped, f"array<struct<{schema}, _seal string>>", STRICT_JSON)
    valid = F.filter(
        array(parsed), lambda elements: get(elements, 1)["_seal"] == _SENTINEL
    )
    return array_compact(F.slice(flatten(valid), 1, 1))


def parse_object_or_array(text: Column, schema: str) -> Column:
    """Like ``parse_single_object``, but also accept one JSON array and return all its objects."""
    wrapped = concat(lit("["), text, lit(f',[{{"_seal":"{_SENTINEL}"}}]]'))
    parsed = from_json(
        wrapped, f"array<array<struct<{schema}, _seal string>>>", STRICT_JSON
    )
    valid = F.filter(
        array(parsed), lambda arrays: get(get(arrays, 1), 0)["_seal"] == _SENTINEL
    )
    elements = get(flatten(valid), 0)
    return when(text.startswith("["), elements).otherwise(
        parse_single_object(text, schema)
    )
