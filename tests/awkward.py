"""Generators for small input tables with many edge cases. All data, including the malformed JSON, is synthetic.

Events span midnight, timestamps fall on or near window boundaries and often tie, duplicate keys have
conflicting values, and every column that allows null or non-finite values contains some.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

MIDNIGHTS = [
    datetime(2026, 3, 30, tzinfo=UTC) + timedelta(days=days) for days in (0, 1, 3, 4, 8)
]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
SYMBOLS = ["BTCUSDT"] * 6 + ["ETHUSDT"] * 4 + ["SOLUSDT", "FLATUSDT"] * 2 + ["ADAUSDT"]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    "  ",
    "btcusdt",
    " ETHUSDT ",
    "market",
    "007",
    "a/b=c%2F",
    "straße",
    "\tTAB",
    "X" * 300,
]
OUTLETS = ["Quillmere Wire"] * 4 + [
    "Brindlow Post",
    "Orvane Markets",
    "Zährn",
    "unknown",
    " ",
    "",
    None,
]
TITLES = [
    "Bitcoin price GAINS",
    "bitcoin, price: gains!",
    "Ethereum's market losses mount",
    "BTC and Bitcoin update again",
    "Bitcoin markets rally to a record",
    "Sol sell-off: crash risk in trading 📉",
    "Flat Coin überrascht, 市场 2026",
    "bitcoin_price\u00a0drop",
    "?!",
    "",
    None,
]
DESCRIPTIONS = [
    None,
    None,
    "",
    'Volatility\nis "down"',
    "ETH surge",
    "filler " * 6000 + "bitcoin market bull",
]
SERIES = ["RATE", "RATE", "BASKET", "rate", 'Q"UOTE', "ÉCU", "UNLISTED", ""]
MACRO_VALUES = [0.0, 1.5, 1.5, -2.25, 61840.0, 12500000.0, 0.0005, 0.001, 1e7, 2e23]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "ping",
    "null",
    "5",
    '"text"',
    "[]",
    '[{"symbol": "A"}]',
    "{}",
    '{"symbol": "BTC',
]


class _RandomDataGenerator(random.Random):
    def spoil(
        self, value: object, *replacements: object, chance: float = 0.04
    ) -> object:
        return self.choice(replacements) if self.random() < chance else value

    def instant(self, max_offset_minutes: int = 45) -> datetime:
        micros = self.choice(
            [0, 0, 1000, 30_000_000, 59_999_000, self.randrange(60_000) * 1000]
        )
        return self.choice(MIDNIGHTS) + timedelta(
            minutes=self.randrange(-max_offset_minutes, max_offset_minutes),
            microseconds=micros,
        )

    def delay(self) -> timedelta:
        return timedelta(
            seconds=self.choice([0, 0, 1, 1, 0.000001, 30, 150, 180, -5, 900, 90_000])
        )


def _generate_trades(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(6000):
        symbol = rng.choice(SYMBOLS)
        event_time = rng.instant()
        price_offset = math.sin(event_time.timestamp() / 200) * (
            -3 if symbol == "SOLUSDT" else 3
        )
        price = (
            0.1
            if symbol == "FLATUSDT"
            else rng.spoil(
                round(100 + price_offset + rng.gauss(0, 0.1), 3), 104.7, 151.3
            )
        )
        rows.append(
            {
                "symbol": rng.spoil(symbol, *EDGE_CASE_SYMBOLS),
                "price": rng.spoil(price, 0.0, -1.0, *NOT_FINITE),
                "quantity": rng.spoil(
                    round(rng.lognormvariate(0, 1.5), 5), 0.0, -2.0, *NOT_FINITE
                ),
                "trade_id": rng.spoil(
                    rng.randrange(-2000, 2000) + rng.choice([0, 2**22, 2**43]),
                    None,
                    2**62,
                ),
                "event_time": rng.spoil(event_time, None, chance=0.01),
                "ingestion_time": rng.spoil(
                    event_time + rng.delay(), None, MIDNIGHTS[2]
                ),
                "source": rng.spoil("Exchange", None),
            }
        )
    redelivered = [{**row, "quantity": 7.0} for row in rng.sample(rows, 100)]
    return [*rows, *redelivered, *rng.sample(rows, 100), {}, {}]


def _generate_articles(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(350):
        published_at = rng.instant()
        rows.append(
            {
                "title": rng.choice(TITLES),
                "description": rng.spoil(
                    rng.choice(DESCRIPTIONS[:-1]), DESCRIPTIONS[-1], chance=0.01
                ),
                "url": rng.spoil(
                    f"https://news.example/{rng.randrange(400)}", None, "", " "
                ),
                "source": rng.choice(OUTLETS),
                "published_at": rng.spoil(published_at, None, *MIDNIGHTS, chance=0.15),
                "ingestion_time": rng.spoil(
                    published_at + rng.delay(), None, MIDNIGHTS[0], chance=0.15
                ),
            }
        )
    edited = [{**row, "title": rng.choice(TITLES)} for row in rng.sample(rows, 40)]
    return [*rows, *edited, *rng.choices(rows, k=60), {}]


def _generate_observations(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "series_id": rng.spoil(rng.choice(SERIES), None),
            "series_name": "As delivered",
            "date": rng.spoil(
                date(2025, 12, 30) + timedelta(days=rng.choice([0, 1, 2, 9])),
                None,
                chance=0.1,
            ),
            "value": rng.spoil(rng.choice(MACRO_VALUES), *NOT_FINITE, chance=0.3),
            "source": "Office",
            "ingestion_time": rng.spoil(rng.instant(10) + timedelta(days=1), None),
        }
        for _ in range(220)
    ]


def _generate_book_quotes(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "symbol": rng.spoil(rng.choice(SYMBOLS), "btcusdt", ""),
            "quote_time": rng.instant(),
            "bid_price": rng.spoil(
                rng.uniform(98, 100), 0.0, 104.7, 500.0, *NOT_FINITE, chance=0.2
            ),
            "ask_price": rng.spoil(
                rng.uniform(100, 102), 104.7, 104.7, *NOT_FINITE, chance=0.2
            ),
        }
        for update_id in range(700)
    ]
    return [*rows, *rng.sample(rows, 50)]


def _generate_holdings(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "lot_id": lot_id,
            "portfolio_id": rng.choice([1, rng.randrange(40)]),
            "symbol": rng.spoil(
                rng.choice(SYMBOLS), "btcusdt", "NEVERUSDT", "007", "", chance=0.25
            ),
            "quantity": rng.spoil(rng.uniform(-5, 9), 0.0, *NOT_FINITE, chance=0.15),
            "opened_at": rng.spoil(rng.instant(), *MIDNIGHTS, chance=0.2),
            "closed_at": rng.choice([None, rng.instant(), rng.choice(MIDNIGHTS)]),
        }
        for lot_id in range(160)
    ]


def _fuzz_json_value(rng: _RandomDataGenerator, value: object) -> object:
    """Return a JSON-compatible form of the value, occasionally substituting a malformed or wrongly typed one."""
    if isinstance(value, datetime):
        utc_iso = value.isoformat()
        offset_iso = (
            (value + timedelta(hours=5, minutes=30))
            .isoformat()
            .replace("+00:00", "+05:30")
        )
        return rng.spoil(
            rng.choice([utc_iso, utc_iso.replace("+00:00", "Z"), offset_iso]),
            "",
            "soon",
            "2026-02-30T00:00:00Z",
        )
    if isinstance(value, date):
        return rng.spoil(value.isoformat(), "2026-02-30", "pending", "2026-1-5")
    if isinstance(value, float | int):
        return (
            rng.spoil(value, str(value), True, {"a": 1}, [1])
            if math.isfinite(value)
            else json.dumps(value)
        )
    return value


def _fuzz_json_document(
    rng: _RandomDataGenerator, payload: dict, chance: float = 0.04
) -> str | None:
    text = json.dumps(
        payload, indent=rng.spoil(None, 2), ensure_ascii=rng.random() < 0.5
    )
    truncated = text[: rng.randrange(len(text))]
    doubled = text + text
    return rng.spoil(
        text,
        truncated,
        truncated,
        truncated,
        doubled,
        text + " x",
        f" {text}\n",
        *MALFORMED_JSON,
        chance=chance,
    )


def _fuzz_fields(rng: _RandomDataGenerator, record: dict) -> dict:
    """Occasionally rename a field (swap its case and append an underscore) so that the expected key is missing."""
    return {
        rng.spoil(name, name.swapcase() + "_", chance=0.01): value
        for name, value in record.items()
    }


def _generate_topic_records(
    rng: _RandomDataGenerator, feeds: dict[str, list[dict]]
) -> list[dict]:
    rows = []
    for topic, feed in feeds.items():
        for offset, row in enumerate(feed, start=len(rows)):
            message = _fuzz_fields(
                rng, {name: _fuzz_json_value(rng, value) for name, value in row.items()}
            )
            rows.append(
                {
                    "record_offset": offset,
                    "topic": rng.spoil(topic, "other_topic", chance=0.01),
                    "partition_id": offset % 3,
                    "appended_at": row.get("ingestion_time") or MIDNIGHTS[-1],
                    "msg_key": row.get("symbol"),
                    "msg_value": _fuzz_json_document(rng, message),
                }
            )
    duplicate_key_json = '{"note": 1, "note": "last", "": null, "Symbol": "X"}'
    return [*rows, {**rows[0], "record_offset": -1, "msg_value": duplicate_key_json}]


def _generate_trade_frames(rng: _RandomDataGenerator, trades: list[dict]) -> list[dict]:
    rows = []
    for frame_id, trade in enumerate(trades):
        event_time = trade.get("event_time") or MIDNIGHTS[0]
        price = rng.uniform(99, 103)
        millis = round(event_time.timestamp() * 1000)
        data = {
            "s": rng.spoil(trade.get("symbol"), 5, True, ["A"], chance=0.02),
            "p": rng.spoil(
                str(price),
                price,
                "1e2",
                ".5",
                "-1",
                0,
                "NaN",
                "1e999",
                "1d",
                "0x10",
                " 1",
                chance=0.1,
            ),
            "q": rng.spoil(
                "0.25", 3, 2.5e-7, "", "1,5", "Infinity", None, False, {}, "1\n"
            ),
            "t": rng.spoil(
                frame_id,
                str(frame_id),
                -1,
                2**63 - 1,
                2**63,
                1.5,
                2.0,
                "1.0",
                "7 ",
                None,
                chance=0.1,
            ),
            "T": rng.spoil(
                millis, str(millis), float(millis), -1, 253402300800000, 10**30, None
            ),
        }
        payload = rng.spoil(
            {"data": _fuzz_fields(rng, data)},
            {"data": None},
            {"data": [data]},
            {"Data": data},
        )
        rows.append(
            {
                "frame_id": frame_id,
                "received_at": event_time + rng.delay(),
                "payload": _fuzz_json_document(rng, payload),
            }
        )
    return rows


def _generate_news_polls(rng: _RandomDataGenerator, articles: list[dict]) -> list[dict]:
    def make_entry(article: dict) -> object:
        fields = {name: article.get(name) for name in ("title", "description", "url")}
        fields["source"] = rng.spoil(
            {"name": article.get("source")}, None, {}, "Wire", chance=0.1
        )
        fields["publishedAt"] = _fuzz_json_value(rng, article.get("published_at"))
        return rng.spoil(_fuzz_fields(rng, fields), None, "text", 5, [fields], {})

    rows = []
    for poll_id in range(120):
        entries = rng.spoil(
            [make_entry(a) for a in rng.sample(articles, rng.randrange(6))],
            None,
            {},
            "none",
        )
        payload = {
            "status": rng.spoil("ok", "OK", "error", None, 1, chance=0.1),
            "articles": entries,
        }
        rows.append(
            {
                "poll_id": poll_id,
                "received_at": rng.instant(),
                "payload": _fuzz_json_document(rng, payload, 0.1),
            }
        )
    return rows


def _generate_macro_fetches(rng: _RandomDataGenerator) -> list[dict]:
    def make_entry() -> object:
        value = rng.spoil(
            str(rng.choice(MACRO_VALUES)),
            ".",
            "",
            "NaN",
            "1,000.5",
            "1e999",
            None,
            2.5,
            chance=0.3,
        )
        period = rng.spoil(
            _fuzz_json_value(
                rng, date(2025, 12, 30) + timedelta(days=rng.randrange(5))
            ),
            None,
        )
        return rng.spoil(
            _fuzz_fields(rng, {"date": period, "value": value}), None, 5, "text", []
        )

    return [
        {
            "fetch_id": fetch_id,
            "series_id": rng.choice([*SERIES, " two\r\nlines, \\ ", "#hash"]),
            "received_at": rng.choice([*MIDNIGHTS, rng.instant()]),
            "payload": _fuzz_json_document(
                rng,
                {
                    "observations": rng.spoil(
                        [make_entry() for _ in range(rng.randrange(9))], None, {}
                    )
                },
                0.15,
            ),
        }
        for fetch_id in range(90)
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    trades = _generate_trades(rng)
    articles = _generate_articles(rng)
    observations = _generate_observations(rng)
    streamed_trades = rng.sample(_generate_trades(rng) + trades, 900)
    feeds = {
        "trades_topic": streamed_trades,
        "news_topic": articles,
        "fred_topic": observations,
    }
    catalog = [
        ("RATE", ' Rate, "short" ', 2),
        ("BASKET", "Basket – all", 1),
        ("ÉCU", "", 2),
        ('Q"UOTE', "a\\b", 3),
    ]
    instruments = [
        ("BTCUSDT", "BTC", "Bitcoin", "payments"),
        ("XBTUSDT", "XBT", "BITCOIN", "unknown"),
        ("ETHUSDT", "ETH", "Ethereum", "payments"),
        ("SOLUSDT", "SOL", "Sol", None),
        ("FLATUSDT", "FLT", "Flat Coin", "stable"),
        ("007", "2026", None, ""),
    ]
    labels = ["negative", "neutral", "positive", "Positive", ""]
    return {
        "trades": trades,
        "articles": articles,
        "observations": observations,
        "topic_records": _generate_topic_records(rng, feeds),
        "trade_frames": _generate_trade_frames(rng, rng.sample(trades, 900)),
        "news_polls": _generate_news_polls(rng, articles),
        "macro_fetches": _generate_macro_fetches(rng),
        "book_quotes": _generate_book_quotes(rng),
        "holdings": _generate_holdings(rng),
        "series_catalog": [
            dict(zip(("series_id", "series_name", "list_order"), row))
            for row in [*catalog, ("NEVER", "Never", 0)]
        ],
        "instruments": [
            dict(zip(("symbol", "base_asset", "asset_name", "sector"), row))
            for row in instruments
        ],
        "article_labels": [
            {"url": f"https://news.example/{n}", "label": rng.choice(labels)}
            for n in range(300)
        ],
    }
