"""A synthetic market dataset small enough to verify by hand, plus builders for test rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

from tests.helpers import utc_time, append_parquet_file
from tickweave.settings import Topics
from tickweave.sources.topics import ArchiveReplaySource

NEXT_DAY = "2026-05-20"


def trade(
    symbol: str | None,
    time: datetime | None,
    price: float | None = 100.0,
    **overrides: object,
) -> dict:
    return {
        "symbol": symbol,
        "event_time": time,
        "price": price,
        "quantity": 1.0,
        **overrides,
    }


def make_article(title: str | None, time: datetime | None, **overrides: object) -> dict:
    return {"title": title, "published_at": time, **overrides}


def make_observation(
    series_id: str | None,
    period: str | None,
    value: float | None,
    time: datetime | None,
) -> dict:
    observation_date = period and date.fromisoformat(period)
    return {
        "series_id": series_id,
        "date": observation_date,
        "value": value,
        "ingestion_time": time,
    }


def bar(symbol: str | None, start: datetime, **overrides: object) -> dict:
    return {"symbol": symbol, "window_start": start, "trade_count": 1, **overrides}


TRADES = [
    trade("BTCUSDT", utc_time("12:00:00"), 100.0),
    trade("BTCUSDT", utc_time("12:00:30"), 102.0),
    trade("BTCUSDT", utc_time("12:00:59.999"), 104.0, quantity=2.0),
    trade("BTCUSDT", utc_time("12:01:00"), 100.0),
    trade("ETHUSDT", utc_time("12:05:00"), 50.0, quantity=4.0),
    trade("ADAUSDT", utc_time("12:10:00"), 0.0),
    trade("ETHUSDT", utc_time("00:00:10", NEXT_DAY), 50.0),
    trade("ETHUSDT", utc_time("00:00:20", NEXT_DAY), 50.0),
]
ARTICLES = [
    make_article("Bitcoin update", utc_time("12:00:00")),
    make_article(None, utc_time("12:04:59")),
    make_article("Losses mount", utc_time("12:05:00")),
]
OBSERVATIONS = [
    make_observation("PRICES", "2026-03-01", 319.5, utc_time("12:05")),
    make_observation("PRICES", "2026-04-01", 320.1, utc_time("12:05")),
    make_observation("JOBS", "2026-01-01", 158627.0, utc_time("12:05")),
]
CATALOG = [
    {"series_id": "PRICES", "series_name": "Prices, all goods", "list_order": 1},
    {"series_id": "JOBS", "series_name": "Jobs", "list_order": 2},
]

SNAPSHOT = '{"JOBS":"158627.0","PRICES":"319.5"}'
ENRICHED_ROWS = [
    (
        utc_time("12:00"),
        utc_time("12:01"),
        "BTCUSDT",
        102.0,
        100.0,
        104.0,
        4.0,
        3,
        2 / 102,
        0.5,
        2,
        "Bitcoin update",
        SNAPSHOT,
    ),
    (
        utc_time("12:01"),
        utc_time("12:02"),
        "BTCUSDT",
        100.0,
        100.0,
        100.0,
        1.0,
        1,
        None,
        0.5,
        2,
        "Bitcoin update",
        SNAPSHOT,
    ),
    (
        utc_time("12:05"),
        utc_time("12:06"),
        "ETHUSDT",
        50.0,
        50.0,
        50.0,
        4.0,
        1,
        None,
        -2.0,
        1,
        "Losses mount",
        SNAPSHOT,
    ),
    (
        utc_time("12:10"),
        utc_time("12:11"),
        "ADAUSDT",
        0.0,
        0.0,
        0.0,
        1.0,
        1,
        0.0,
        None,
        None,
        None,
        SNAPSHOT,
    ),
    (
        utc_time("00:00", NEXT_DAY),
        utc_time("00:01", NEXT_DAY),
        "ETHUSDT",
        50.0,
        50.0,
        50.0,
        2.0,
        2,
        0.0,
        None,
        None,
        None,
        None,
    ),
]
ALERT_KEYS = ["BTCUSDT-2026-05-19 12:00:00", "ETHUSDT-2026-05-19 12:05:00"]


def make_topic_records(topic: str, rows: Iterable[dict]) -> list[dict]:
    """Serialize feed rows as JSON records for the given topic."""
    messages = (json.dumps(row, default=lambda time: time.isoformat()) for row in rows)
    return [
        {
            "topic": topic,
            "partition_id": 0,
            "record_offset": offset,
            "appended_at": utc_time("12:00"),
            "msg_value": message,
        }
        for offset, message in enumerate(messages)
    ]


def frame_of(row: dict) -> dict:
    """Convert a trade row to a raw frame in the exchange's wire format."""
    millis = round(row["event_time"].timestamp() * 1000)
    data = {
        "s": row["symbol"],
        "p": str(row["price"]),
        "q": str(row["quantity"]),
        "t": 1,
        "T": millis,
    }
    return {
        "frame_id": uuid.uuid4().int % 2**63,
        "received_at": utc_time("12:00"),
        "payload": json.dumps({"data": data}),
    }


class TopicRecorder:
    """A replayable topic archive that tests can append to between streaming runs."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.source = ArchiveReplaySource(str(folder))
        self.add()

    def add(
        self,
        trades: Iterable[dict] = (),
        news: Iterable[dict] = (),
        macro: Iterable[dict] = (),
    ) -> None:
        feeds = {Topics().trades: trades, Topics().news: news, Topics().macro: macro}
        append_parquet_file(
            self.folder,
            "topic_records",
            [
                row
                for topic, rows in feeds.items()
                for row in make_topic_records(topic, rows)
            ],
        )
