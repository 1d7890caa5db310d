"""Tests for the database, cache, topic and CSV export sinks."""

from __future__ import annotations

import csv
import json
import time
from datetime import date
from pathlib import Path

import pytest

from tests.examples import bar
from tests.helpers import utc_time, create_df, values
from tickweave.sinks.csv_export import read_macro_csv, write_macro_csv
from tickweave.sources.schemas import (
    DELIVERED_SCHEMA,
    MACRO_TABLE_SCHEMA,
    RECORD_SCHEMA,
)
from tickweave.sources.topics import FolderBroker, KafkaBroker, from_kafka


def bars(spark, *rows):
    return create_df(spark, DELIVERED_SCHEMA, rows)


def make_fake_redis(storage_dir: Path):
    """Return a minimal fake Redis client class for the cache, file-backed because tasks run in separate processes."""

    class FakeRedisClient:
        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            return False

        def transaction(self, func, *watched_keys):
            func(self)

        def get(self, key):
            return (
                json.loads((storage_dir / key).read_text())["value"].encode()
                if (storage_dir / key).exists()
                else None
            )

        def multi(self):
            return None

        def set(self, key, value, ex):
            (storage_dir / key).write_text(json.dumps({"value": value, "ttl": ex}))

        def scan_iter(self, match):
            return [file.name.encode() for file in storage_dir.glob(match)]

        def delete(self, key):
            (storage_dir / key).unlink()

    return FakeRedisClient


def test_folder_broker_publish_is_idempotent_per_delivery_id(spark, tmp_path):
    broker = FolderBroker(str(tmp_path))
    message_df = spark.createDataFrame(
        [("key", "{}")], "msg_key string, msg_value string"
    )
    for delivery_id in ("first", "second", "first"):
        broker.publish(message_df, "alerts", delivery_id)
    assert (
        values(broker.read(spark, "alerts"), "topic", "msg_key")
        == [("alerts", "key")] * 2
    )
    assert values(broker.read(spark, "unused")) == []


def test_kafka_source_options_use_sasl_auth_and_latest_offsets():
    # The address and credentials are dummy values.
    broker = KafkaBroker(
        "broker.example:9092", "reader", 'made"up\\', records_per_batch=500
    )
    assert broker.source_options("trades_topic", "news_topic") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            'username="reader" password="made\\"up\\\\";'
        ),
        "subscribe": "trades_topic,news_topic",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
    }


def test_from_kafka_converts_rows_to_record_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka(
        spark.createDataFrame(
            [(None, "Größe".encode(), "news", 2, 9, utc_time("12:00"))], kafka_schema
        )
    )
    assert records_df.schema == RECORD_SCHEMA
    assert values(records_df) == [(9, "news", 2, utc_time("12:00"), None, "Größe")]


def test_csv_round_trips_and_parses_with_stdlib_reader(spark, tmp_path):
    names = [
        "Jobs, total",
        ' "quoted" ',
        "two\nlines",
        "back\\slash",
        "Écu – 市场",
        "#hash",
        "",
    ]
    rows = [
        {
            "series_id": "S",
            "series_name": name,
            "date": date(2026, 1, 1),
            "value": 0.1 + 0.2,
        }
        for name in names
    ]
    macro_df = create_df(
        spark, MACRO_TABLE_SCHEMA, [*rows, {"series_id": "T", "series_name": "gap"}]
    )
    path = tmp_path / "export"
    write_macro_csv(macro_df, str(path))
    assert values(read_macro_csv(spark, str(path))) == values(macro_df)
    parsed_rows = [
        row
        for file in path.glob("*.csv")
        for row in csv.DictReader(file.read_text("utf-8").splitlines(True))
    ]
    assert list(parsed_rows[0]) == MACRO_TABLE_SCHEMA.names
    assert sorted(row["series_name"] for row in parsed_rows) == sorted([*names, "gap"])
