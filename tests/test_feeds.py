"""Test vendor payload parsing and message encoding and decoding. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.examples import CATALOG, make_article, trade
from tests.helpers import assert_rows, utc_time, create_df, collect_dicts, values
from tickweave.operators import messages, payloads, quality
from tickweave.sources.schemas import (
    MACRO_MESSAGE_SCHEMA,
    MACRO_TABLE_SCHEMA,
    NEWS_MESSAGE_SCHEMA,
    TRADE_MESSAGE_SCHEMA,
)
from tickweave.sources.tables import read_table

TRADE_PAYLOAD = {
    "s": "ETHUSDT",
    "p": "3012.50",
    "q": "0.25",
    "t": 7,
    "T": 1704067200123,
}


def create_raw_payloads_df(spark, table_name, *documents, **extra_columns):
    """Create a DataFrame of payloads with sequential IDs, serializing dicts to JSON and using other values as is."""
    texts = [
        json.dumps(document) if isinstance(document, dict) else document
        for document in documents
    ]
    id_columns = ("frame_id", "poll_id", "fetch_id")
    common_fields = {"received_at": utc_time("12:00"), **extra_columns}
    return create_df(
        spark,
        table_name,
        [
            {**dict.fromkeys(id_columns, n), "payload": text, **common_fields}
            for n, text in enumerate(texts)
        ],
    )


def make_macro_payload(*entries):
    return {
        "observations": [{"date": period, "value": value} for period, value in entries]
    }


@pytest.fixture
def catalog(spark):
    return create_df(spark, "series_catalog", CATALOG)


def test_trade_frame_is_encoded_as_keyed_message(spark):
    frames = create_raw_payloads_df(
        spark,
        "trade_frames",
        {"stream": "ethusdt@trade", "data": {**TRADE_PAYLOAD, "e": "trade", "E": 1}},
    )
    (message,) = collect_dicts(
        messages.encode_trades(payloads.normalize_trades(frames))
    )
    assert message["msg_key"] == "ETHUSDT"
    assert json.loads(message["msg_value"]) == {
        "symbol": "ETHUSDT",
        "price": 3012.5,
        "quantity": 0.25,
        "trade_id": 7,
        "event_time": "2024-01-01T00:00:00.123000+00:00",
        "ingestion_time": "2026-05-19T12:00:00+00:00",
        "source": "Binance",
    }


def test_frame_validation_reports_first_matching_rejection_reason(spark):
    def make_frame(**overrides):
        return {"data": {**TRADE_PAYLOAD, **overrides}}

    valid_json = json.dumps(make_frame())
    cases = {
        None: [
            make_frame(p=-1, q=0),
            make_frame(p="1e2", t="7"),
            make_frame(s=""),
            make_frame(T=0),
            f" {valid_json}\n",
        ],
        "bad_json": [
            None,
            "",
            valid_json[:-1],
            valid_json + valid_json,
            f"[{valid_json}]",
            "5",
        ],
        "no_data": [
            {},
            {"data": None},
            {"data": [TRADE_PAYLOAD]},
            {"Data": TRADE_PAYLOAD},
        ],
        "missing_field": [
            {"data": {}},
            make_frame(s=None),
            make_frame(T=None, p="abc"),
        ],
        "bad_value": [
            make_frame(s=5),
            make_frame(p="NaN"),
            make_frame(q=True),
            make_frame(t=2**63),
            make_frame(T="1"),
            make_frame(T=-1),
        ],
    }
    expected = [reason for reason, documents in cases.items() for _ in documents]
    inspected = payloads.inspect_trade_frames(
        create_raw_payloads_df(spark, "trade_frames", *sum(cases.values(), []))
    )
    assert values(inspected, "frame_id", "reason") == list(enumerate(expected))


def test_every_frame_is_accepted_or_rejected_but_never_both(spark, awkward_dir):
    frames = read_table(spark, awkward_dir, "trade_frames")
    inspected = payloads.inspect_trade_frames(frames)
    output_ids = values(payloads.filter_accepted(inspected), "frame_id") + values(
        payloads.filter_rejected(inspected), "frame_id"
    )
    assert sorted(output_ids) == values(frames, "frame_id")


def test_only_successful_polls_yield_articles_and_missing_fields_stay_null(spark):
    complete_article = {
        "title": "A",
        "description": "B",
        "url": "u",
        "source": {"name": "Wire"},
        "publishedAt": "soon",
    }
    polls = create_raw_payloads_df(
        spark,
        "news_polls",
        {
            "status": "ok",
            "articles": [
                complete_article,
                {"title": "C", "source": None},
                {"source": {"name": ""}},
                "text",
            ],
        },
        {"status": "ok"},
        {"status": "error", "articles": [complete_article]},
        "<html>",
    )
    messages_df = messages.with_json_fields(
        messages.encode_news(payloads.normalize_news(polls)), NEWS_MESSAGE_SCHEMA
    )
    assert_rows(
        values(messages_df, "msg_key", "title", "source", "published_at"),
        [
            ("Wire", "A", "Wire", "soon"),
            ("unknown", "C", None, None),
            ("unknown", None, "", None),
        ],
    )
    assert all(
        list(json.loads(text)) == NEWS_MESSAGE_SCHEMA.names
        for (text,) in values(messages_df, "msg_value")
    )
    rejected_df = payloads.filter_rejected(payloads.inspect_news_polls(polls))
    assert values(rejected_df, "poll_id", "reason") == [
        (2, "bad_status"),
        (3, "bad_json"),
    ]


def test_invalid_macro_value_drops_only_that_observation(spark, catalog):
    payload = make_macro_payload(
        ("2026-01-01", "3.64"), ("2026-01-02", "."), ("2026-01-03", "n/a"), (None, "-1")
    )
    fetches = create_raw_payloads_df(
        spark, "macro_fetches", payload, {"error": "busy"}, series_id="CUSTOM"
    )
    normalized = payloads.normalize_macro(fetches, catalog)
    assert normalized.columns == MACRO_MESSAGE_SCHEMA.names
    assert values(normalized, "series_name", "date", "value", "source") == [
        ("CUSTOM", "2026-01-01", 3.64, "FRED"),
        ("CUSTOM", None, -1.0, "FRED"),
    ]
    reasons = values(
        payloads.filter_rejected(payloads.inspect_macro_fetches(fetches, catalog)),
        "reason",
    )
    assert reasons == [("bad_value",), ("missing_value",), ("no_observations",)]


def test_macro_table_uses_latest_parseable_fetch_and_keeps_nulls(spark, catalog):
    older = make_macro_payload(("2026-01-01", "1"))
    newer = make_macro_payload(("2026-01-01", "."), ("2026-02-30", "2"))
    macro_df = payloads.build_macro_table(
        create_raw_payloads_df(
            spark, "macro_fetches", older, newer, '{"obs', series_id="PRICES"
        ),
        catalog,
    )
    series_name = "Prices, all goods"
    assert values(macro_df) == [
        ("PRICES", series_name, date(2026, 1, 1), None),
        ("PRICES", series_name, None, 2.0),
    ]


def test_union_series_keeps_duplicates_and_accepts_empty_tables(spark):
    series_df = create_df(
        spark, MACRO_TABLE_SCHEMA, [{"series_id": "JOBS", "value": 1.0}]
    )
    empty_df = create_df(spark, MACRO_TABLE_SCHEMA, [])
    combined = payloads.union_series(
        empty_df, series_df, series_df.select(*reversed(series_df.columns))
    )
    assert values(combined) == [("JOBS", None, None, 1.0)] * 2


def test_type_mismatch_nulls_one_field_and_malformed_json_nulls_all_fields(spark):
    cases = {
        '{"symbol": "A", "price": 2, "trade_id": 3, "extra": [1]}': ("A", 2.0, 3),
        '{"price": "2", "symbol": "A", "trade_id": 3}': ("A", None, 3),
        '{"price": "NaN", "trade_id": "", "symbol": "A"}': ("A", None, None),
        '{"Symbol": "A", "price": 2, "trade_id": 1.5}': (None, 2.0, None),
        '{"symbol": "A", "price": 2': (None, None, None),
        '{"symbol": "A"} trailing': (None, None, None),
        '[{"symbol": "A"}]': (None, None, None),
        None: (None, None, None),
    }
    records_df = create_df(
        spark,
        "topic_records",
        [{"record_offset": n, "msg_value": text} for n, text in enumerate(cases)],
    )
    decoded = values(
        messages.decode_trades(records_df),
        "record_offset",
        "symbol",
        "price",
        "trade_id",
    )
    assert [row[1:] for row in decoded] == list(cases.values())


def test_macro_event_time_is_ingestion_time_not_observation_date(spark):
    text = '{"series_id": "JOBS", "date": "2026-04-01", "ingestion_time": "2026-05-19T12:05:00+00:00"}'
    decoded = messages.decode_macro(
        create_df(spark, "topic_records", [{"msg_value": text}])
    )
    assert values(decoded, "date", "event_ts") == [("2026-04-01", utc_time("12:05"))]
    archived = messages.to_archive_schema(decoded, "observations")
    assert values(archived, "date", "ingestion_time") == [
        (date(2026, 4, 1), utc_time("12:05"))
    ]


TRADE_FIELDS = st.fixed_dictionaries(
    {
        "symbol": st.none() | st.text(),
        "price": st.none() | st.floats(allow_nan=False, allow_infinity=False),
        "trade_id": st.none() | st.integers(-(2**63), 2**63 - 1),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(TRADE_FIELDS, min_size=30, max_size=60))
def test_trade_encoding_round_trips(spark, rows):
    decoded = messages.decode_trades(
        messages.encode_trades(create_df(spark, TRADE_MESSAGE_SCHEMA, rows))
    )
    assert collect_dicts(decoded.select("symbol", "price", "trade_id")) == rows


@pytest.mark.parametrize(
    "ending", ["]", "] junk {", "],[{}", ",{}", ',{"_seal":"guess"}]']
)
def test_all_json_parsers_reject_trailing_content(spark, catalog, ending):
    frames = create_raw_payloads_df(
        spark, "trade_frames", json.dumps({"data": TRADE_PAYLOAD}) + ending
    )
    polls = create_raw_payloads_df(
        spark, "news_polls", json.dumps({"status": "ok", "articles": [{}]}) + ending
    )
    fetches = create_raw_payloads_df(
        spark,
        "macro_fetches",
        json.dumps(make_macro_payload(("2026-01-01", "1"))) + ending,
        series_id="JOBS",
    )
    assert values(payloads.inspect_trade_frames(frames), "reason") == [("bad_json",)]
    assert values(payloads.inspect_news_polls(polls), "reason") == [("bad_json",)]
    assert values(payloads.inspect_macro_fetches(fetches, catalog), "reason") == [
        ("bad_json",)
    ]

    def create_topic_df(text):
        return create_df(
            spark,
            "topic_records",
            [
                {
                    "topic": "trades_topic",
                    "appended_at": utc_time("12:00"),
                    "msg_value": text,
                }
            ],
        )

    malformed_df = create_topic_df('{"source": "feed"}' + ending)
    for decode in (messages.decode_trades, messages.decode_news, messages.decode_macro):
        assert values(decode(malformed_df), "source") == [(None,)]
    assert values(quality.detect_schema_drift(malformed_df)) == values(
        quality.detect_schema_drift(create_topic_df("not json"))
    )
