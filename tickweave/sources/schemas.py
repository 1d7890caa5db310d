"""Explicit schemas for tables and messages. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
INSTANT, DATE = TimestampType(), DateType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of the base schemas, followed by the given nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# JSON messages on the three feed topics. Dates and timestamps are serialized as ISO 8601 strings.
TRADE_MESSAGE_SCHEMA = schema(
    symbol=TEXT,
    price=DOUBLE,
    quantity=DOUBLE,
    trade_id=BIGINT,
    event_time=TEXT,
    ingestion_time=TEXT,
    source=TEXT,
)
NEWS_MESSAGE_SCHEMA = schema(
    title=TEXT,
    description=TEXT,
    url=TEXT,
    source=TEXT,
    published_at=TEXT,
    ingestion_time=TEXT,
)
MACRO_MESSAGE_SCHEMA = schema(
    series_id=TEXT,
    series_name=TEXT,
    date=TEXT,
    value=DOUBLE,
    source=TEXT,
    ingestion_time=TEXT,
)

# A raw record as stored by the broker.
RECORD_SCHEMA = schema(
    record_offset=BIGINT,
    topic=TEXT,
    partition_id=BIGINT,
    appended_at=INSTANT,
    msg_key=TEXT,
    msg_value=TEXT,
)

# The enriched bar for one symbol and minute, and the same row with the stream's micro-batch metadata.
BAR_SCHEMA = schema(
    window_start=INSTANT,
    window_end=INSTANT,
    symbol=TEXT,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    total_quantity=DOUBLE,
    trade_count=BIGINT,
    volatility=DOUBLE,
)
NEWS_SIGNAL_SCHEMA = schema(
    sentiment_score=DOUBLE, news_count=BIGINT, sample_headline=TEXT
)
ENRICHED_SCHEMA = schema(BAR_SCHEMA, NEWS_SIGNAL_SCHEMA, macro_snapshot=TEXT)
DELIVERED_SCHEMA = schema(ENRICHED_SCHEMA, batch_id=BIGINT, processed_at=INSTANT)

CLEAN_TRADE_SCHEMA = schema(
    symbol=TEXT,
    trade_id=BIGINT,
    price=DOUBLE,
    quantity=DOUBLE,
    event_time=INSTANT,
    ingestion_time=INSTANT,
    deliveries=BIGINT,
)
MACRO_TABLE_SCHEMA = schema(series_id=TEXT, series_name=TEXT, date=DATE, value=DOUBLE)

TABLE_SCHEMAS = {
    "trade_frames": schema(frame_id=BIGINT, received_at=INSTANT, payload=TEXT),
    "news_polls": schema(poll_id=BIGINT, received_at=INSTANT, payload=TEXT),
    "macro_fetches": schema(
        fetch_id=BIGINT, series_id=TEXT, received_at=INSTANT, payload=TEXT
    ),
    "topic_records": RECORD_SCHEMA,
    "trades": schema(
        symbol=TEXT,
        price=DOUBLE,
        quantity=DOUBLE,
        trade_id=BIGINT,
        event_time=INSTANT,
        ingestion_time=INSTANT,
        source=TEXT,
    ),
    "articles": schema(
        title=TEXT,
        description=TEXT,
        url=TEXT,
        source=TEXT,
        published_at=INSTANT,
        ingestion_time=INSTANT,
    ),
    "observations": schema(MACRO_TABLE_SCHEMA, source=TEXT, ingestion_time=INSTANT),
    "series_catalog": schema(series_id=TEXT, series_name=TEXT, list_order=BIGINT),
    "instruments": schema(symbol=TEXT, base_asset=TEXT, asset_name=TEXT, sector=TEXT),
    "book_quotes": schema(
        update_id=BIGINT,
        symbol=TEXT,
        quote_time=INSTANT,
        bid_price=DOUBLE,
        bid_quantity=DOUBLE,
        ask_price=DOUBLE,
        ask_quantity=DOUBLE,
    ),
    "holdings": schema(
        lot_id=BIGINT,
        portfolio_id=BIGINT,
        symbol=TEXT,
        quantity=DOUBLE,
        opened_at=INSTANT,
        closed_at=INSTANT,
    ),
    "article_labels": schema(url=TEXT, label=TEXT),
}
