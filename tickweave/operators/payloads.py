"""Parse and flatten raw vendor payloads into feed rows.

Each feed has an ``inspect_*`` step that parses every payload once and adds a ``reason`` column, which is null
for valid rows and holds the rejection reason otherwise. Accepted and rejected rows are both filtered from
that result, so no rows are lost in the split and a malformed payload never fails the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    schema_of_variant,
    size,
    struct,
    timestamp_millis,
    try_parse_json,
    try_variant_get,
    when,
)

from tickweave.functions.documents import (
    SENTINEL_FIELD,
    evaluate_once,
    extract_field,
    is_object,
    is_sentinel,
    wrap_with_sentinel,
)
from tickweave.functions.numbers import parse_decimal, parse_integer
from tickweave.functions.times import iso_text, parse_date
from tickweave.sources.schemas import (
    MACRO_MESSAGE_SCHEMA,
    MACRO_TABLE_SCHEMA,
    NEWS_MESSAGE_SCHEMA,
    TRADE_MESSAGE_SCHEMA,
)

# Vendor names used in messages, and the macro vendor's missing-value marker.
TRADE_SOURCE = "Binance"
MACRO_SOURCE = "FRED"
MISSING_VALUE = "."

# Schema of an exchange frame's data object, and the same fields in the same order with their trade message names.
_FRAME_DATA_SCHEMA = "struct<s:variant,p:string,q:string,t:variant,T:variant>"
_FRAME_TRADE_SCHEMA = "struct<symbol:variant,price:string,quantity:string,trade_id:variant,event_time:variant>"

# Columns written to quarantine for each feed's rejected rows.
REJECTED_FRAME_COLUMNS = ("frame_id", "received_at", "payload", "reason")
REJECTED_POLL_COLUMNS = ("poll_id", "received_at", "payload", "reason")
REJECTED_OBSERVATION_COLUMNS = (
    "fetch_id",
    "series_id",
    "received_at",
    "payload",
    "date",
    "value_text",
    "reason",
)

# Rejection reasons that apply to an entire macro fetch rather than a single entry.
FETCH_REJECT_REASONS = ("bad_json", "no_observations")

_MAX_EPOCH_MILLIS = 253_402_300_799_999


def with_json_document(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Parse ``json_col`` into a ``document`` variant column, which is null unless it is exactly one JSON object."""
    parsed = df.withColumn(
        "document", evaluate_once(try_parse_json(wrap_with_sentinel(json_col)))
    )
    first_element = try_variant_get("document", "$[0]", "variant")
    is_single_value = is_sentinel(
        try_variant_get("document", f"$[1].{SENTINEL_FIELD}", "string")
    )
    return parsed.withColumn(
        "document", when(is_single_value & is_object(first_element), first_element)
    )


def filter_accepted(inspected: DataFrame) -> DataFrame:
    """Keep the inspected rows that passed validation and can be published."""
    return inspected.where(isnull("reason"))


def filter_rejected(inspected: DataFrame) -> DataFrame:
    """Keep the inspected rows that failed validation."""
    return inspected.where(isnotnull("reason"))


def inspect_trade_frames(frames: DataFrame) -> DataFrame:
    """Parse each exchange frame into trade message fields. Invalid frames keep their payload and get a ``reason``.

    The reason is the first of ``bad_json``, ``no_data``, ``missing_field`` and ``bad_value`` that applies.
    Prices, quantities and ids may be JSON strings or numbers. Zero and negative values are accepted.
    """
    data = col("data")

    def as_string(name: str) -> Column:
        return data[name].cast("string")

    def has_type(name: str, *data_types: str) -> Column:
        return schema_of_variant(data[name]).isin(*data_types)

    millis = data["event_time"].try_cast("bigint")
    is_valid_time = has_type("event_time", "BIGINT") & millis.between(
        0, _MAX_EPOCH_MILLIS
    )
    parsed_fields = {
        "symbol": when(has_type("symbol", "STRING"), as_string("symbol")),
        "price": parse_decimal(as_string("price")),
        "quantity": parse_decimal(as_string("quantity")),
        "trade_id": when(
            has_type("trade_id", "BIGINT", "STRING"),
            parse_integer(as_string("trade_id")),
        ),
        "event_time": timestamp_millis(when(is_valid_time, millis)),
    }
    is_invalid = greatest(*map(isnull, parsed_fields))
    reject_reason = (
        when(isnull("document"), "bad_json")
        .when(data.isNull(), "no_data")
        .when(
            greatest(*(as_string(name).isNull() for name in parsed_fields)),
            "missing_field",
        )
        .otherwise("bad_value")
    )
    return (
        with_json_document(frames)
        .withColumn(
            "data",
            evaluate_once(
                extract_field("document", "data", _FRAME_DATA_SCHEMA).cast(
                    _FRAME_TRADE_SCHEMA
                )
            ),
        )
        .select(
            "*",
            inline(
                array(
                    struct(
                        *(value.alias(name) for name, value in parsed_fields.items())
                    )
                )
            ),
        )
        .withColumns(
            {
                "event_time": iso_text(col("event_time")),
                "ingestion_time": iso_text(col("received_at")),
                "source": lit(TRADE_SOURCE),
                "payload": when(is_invalid, col("payload")),
                "reason": when(is_invalid, reject_reason),
            }
        )
        .drop("document", "data")
    )


def inspect_news_polls(polls: DataFrame) -> DataFrame:
    """Explode successful polls into one row per article. A failed poll yields one row with its payload and ``reason``.

    A poll is rejected as ``bad_json``, or as ``bad_status`` if its status is not exactly ``ok``. Missing
    article fields become null and do not cause the article to be rejected.
    """
    is_ok = extract_field("document", "status", "string").eqNullSafe("ok")
    reject_reason = when(isnull("document"), "bad_json").when(~is_ok, "bad_status")
    articles = when(is_ok, extract_field("document", "articles", "array<variant>"))
    return (
        with_json_document(polls)
        .withColumns({"reason": reject_reason, "payload": when(~is_ok, col("payload"))})
        .select(*polls.columns, "reason", explode_outer(articles).alias("article"))
        .where(isnotnull("reason") | is_object(col("article")))
        .withColumns(
            {
                "title": extract_field("article", "title", "string"),
                "description": extract_field("article", "description", "string"),
                "url": extract_field("article", "url", "string"),
                "source": extract_field("article", "source.name", "string"),
                "published_at": extract_field("article", "publishedAt", "string"),
                "ingestion_time": iso_text(col("received_at")),
            }
        )
        .drop("article")
    )


def _with_entries(fetches: DataFrame) -> DataFrame:
    """Add ``entries``, the raw date and value strings of each observation, or null if there is no such array."""
    entries = extract_field(
        "document", "observations", "array<struct<date:string,value:string>>"
    )
    return with_json_document(fetches).withColumn("entries", entries)


def with_series_name(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up ``series_name`` in the catalog, falling back to ``series_id`` for unlisted series."""
    joined = df.drop("series_name").join(
        catalog.select("series_id", "series_name"), "series_id", "left"
    )
    return joined.withColumn("series_name", coalesce("series_name", "series_id"))


def inspect_macro_fetches(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode fetches into one row per observation. An unparseable fetch yields one row with its payload.

    A fetch is rejected as ``bad_json`` or ``no_observations``. Observations are rejected individually, as
    ``missing_value`` if the vendor marked them missing or ``bad_value`` if ``value_text`` is not a finite number.
    """
    is_unparseable = isnull("entries")
    fetch_reject_reason = when(isnull("document"), "bad_json").when(
        is_unparseable, "no_observations"
    )
    value = parse_decimal(col("value_text"))
    entry_reject_reason = when(
        col("value_text") == MISSING_VALUE, "missing_value"
    ).when(value.isNull(), "bad_value")
    observations = (
        _with_entries(fetches)
        .where(is_unparseable | (size("entries") > 0))
        .withColumns(
            {
                "reason": fetch_reject_reason,
                "payload": when(is_unparseable, col("payload")),
            }
        )
        .select(
            *fetches.columns,
            "reason",
            inline_outer("entries").alias("date", "value_text"),
        )
        .withColumns(
            {
                "reason": coalesce("reason", entry_reject_reason),
                "value": value,
                "source": lit(MACRO_SOURCE),
                "ingestion_time": iso_text(col("received_at")),
            }
        )
    )
    return with_series_name(observations, catalog)


def normalize_trades(frames: DataFrame) -> DataFrame:
    """Return a trade message for every valid frame, without deduplicating."""
    return filter_accepted(inspect_trade_frames(frames)).select(
        *TRADE_MESSAGE_SCHEMA.names
    )


def normalize_news(polls: DataFrame) -> DataFrame:
    """Return a news message for every article in each successful poll, without deduplicating across polls."""
    return filter_accepted(inspect_news_polls(polls)).select(*NEWS_MESSAGE_SCHEMA.names)


def normalize_macro(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a macro message for every fetched observation that has a numeric value."""
    return filter_accepted(inspect_macro_fetches(fetches, catalog)).select(
        *MACRO_MESSAGE_SCHEMA.names
    )


def _explode_typed_entries(fetches: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return fetches.select("series_id", *extra_cols, inline("entries")).withColumns(
        {"date": parse_date(col("date")), "value": parse_decimal(col("value"))}
    )


def parse_fetched_observations(fetches: DataFrame) -> DataFrame:
    """Return every fetched entry with its ingestion time and a typed date and value (null if unparseable)."""
    return _explode_typed_entries(
        _with_entries(fetches), col("received_at").alias("ingestion_time")
    )


def build_macro_table(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one typed table from the latest parseable fetch of each series.

    Unlike the topic, the table keeps entries with an unparseable date or value and sets that field to null.
    """
    recency_key = when(isnotnull("entries"), struct("received_at", "fetch_id"))
    latest_fetches = (
        _with_entries(fetches)
        .groupBy("series_id")
        .agg(max_by("entries", recency_key).alias("entries"))
    )
    return with_series_name(_explode_typed_entries(latest_fetches), catalog).select(
        *MACRO_TABLE_SCHEMA.names
    )


def union_series(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union separately loaded macro tables. Duplicates are kept and empty tables are allowed."""
    combined = first.select(*MACRO_TABLE_SCHEMA.names)
    for table in others:
        combined = combined.unionByName(table.select(*MACRO_TABLE_SCHEMA.names))
    return combined
