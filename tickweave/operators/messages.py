"""Serialize feed rows to keyed JSON messages and deserialize messages to typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, struct, to_json, when
from pyspark.sql.types import ArrayType, StructType

from tickweave.functions.documents import (
    SENTINEL_FIELD,
    evaluate_once,
    is_sentinel,
    wrap_with_sentinel,
)
from tickweave.functions.text import outlet_name
from tickweave.functions.times import parse_date, parse_instant
from tickweave.sources.schemas import (
    DATE,
    INSTANT,
    MACRO_MESSAGE_SCHEMA,
    NEWS_MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TRADE_MESSAGE_SCHEMA,
    schema,
)

_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _encode(df: DataFrame, key: Column, message_schema: StructType) -> DataFrame:
    value = to_json(struct(*message_schema.names), {"ignoreNullFields": "false"})
    return df.select(key.alias("msg_key"), value.alias("msg_value"))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Encode trades as JSON messages keyed by symbol."""
    return _encode(trades, col("symbol"), TRADE_MESSAGE_SCHEMA)


def encode_news(articles: DataFrame) -> DataFrame:
    """Encode articles as JSON messages keyed by outlet."""
    return _encode(articles, outlet_name("source"), NEWS_MESSAGE_SCHEMA)


def encode_macro(observations: DataFrame) -> DataFrame:
    """Encode macro observations as JSON messages keyed by series id."""
    return _encode(observations, col("series_id"), MACRO_MESSAGE_SCHEMA)


def with_json_fields(
    records: DataFrame, message_schema: StructType, value_col: str = "msg_value"
) -> DataFrame:
    """Parse each record's JSON object and add its fields as columns.

    A field is null if it is missing or has the wrong type. All fields are null for a malformed message.
    """
    parsed = from_json(
        wrap_with_sentinel(value_col),
        ArrayType(schema(message_schema, **{SENTINEL_FIELD: TEXT})),
        _STRICT_JSON_OPTIONS,
    )
    return (
        records.withColumn("parsed", evaluate_once(parsed))
        .withColumn(
            "parsed",
            when(is_sentinel(get("parsed", 1)[SENTINEL_FIELD]), get("parsed", 0)),
        )
        .select(*records.columns, *(f"parsed.{name}" for name in message_schema.names))
    )


def with_event_time(
    records: DataFrame, message_schema: StructType, time: str
) -> DataFrame:
    """Add each record's JSON fields and an ``event_ts`` timestamp parsed from the field named by ``time``."""
    return with_json_fields(records, message_schema).withColumn(
        "event_ts", evaluate_once(parse_instant(col(time)))
    )


def _decode(records: DataFrame, message_schema: StructType, time: str) -> DataFrame:
    decoded = with_event_time(records, message_schema, time)
    position_cols = [
        name for name in ("partition_id", "record_offset") if name in records.columns
    ]
    return decoded.select(*position_cols, *message_schema.names, "event_ts")


def decode_trades(records: DataFrame) -> DataFrame:
    """Decode trade records into typed rows. ``event_ts`` is the trade time."""
    return _decode(records, TRADE_MESSAGE_SCHEMA, "event_time")


def decode_news(records: DataFrame) -> DataFrame:
    """Decode news records into typed rows. ``event_ts`` is the publication time."""
    return _decode(records, NEWS_MESSAGE_SCHEMA, "published_at")


def decode_macro(records: DataFrame) -> DataFrame:
    """Decode macro records into typed rows. ``event_ts`` is the fetch time, not the observation period."""
    return _decode(records, MACRO_MESSAGE_SCHEMA, "ingestion_time")


def to_archive_schema(decoded: DataFrame, table: str) -> DataFrame:
    """Conform decoded messages to the archive table's schema. Unparseable dates and timestamps become null."""
    parsers = {INSTANT: parse_instant, DATE: parse_date}
    parsed_cols = {
        field.name: parsers[field.dataType](col(field.name))
        for field in TABLE_SCHEMAS[table]
        if field.dataType in parsers
    }
    return decoded.withColumns(parsed_cols).select(*TABLE_SCHEMAS[table].names)
