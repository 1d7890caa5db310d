"""Helpers for JSON documents of unknown schema, stored as variants. Variant paths are case-sensitive."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

SENTINEL_FIELD = "_seal"

_SENTINEL = secrets.token_hex(8)


def wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap JSON text in an array that ends with a sentinel object, whose random value the input cannot forge.

    Spark's parsers stop after the first value and ignore trailing content. The text is exactly one JSON value if
    the array parses and its second element is the sentinel.
    """
    return concat(lit("["), text, lit(f',{{"{SENTINEL_FIELD}":"{_SENTINEL}"}}]'))


def is_sentinel(value: Column) -> Column:
    """Check whether an array element's `SENTINEL_FIELD` value is the one added by `wrap_with_sentinel`."""
    return value == _SENTINEL


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    In a plain projection, every downstream filter would recompute it.
    """
    return explode(array(value))


def extract_field(
    document: Column | str, path: str, data_type: str = "variant"
) -> Column:
    """Extract the value at a dotted path, or null if it is missing or cannot be cast to ``data_type``."""
    return try_variant_get(document, f"$.{path}", data_type)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Never returns null."""
    return value.try_cast("struct<any_field:variant>").isNotNull()


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.isNotNull(), "number")
    )
