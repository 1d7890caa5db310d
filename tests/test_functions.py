"""Test column expressions on edge-case values."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.helpers import utc_time, collect_dicts
from tickweave.functions import numbers, text, times
from tickweave.settings import Lexicon


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input value to its expected output."""

    def check_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"given {data_type}"
        )
        results = collect_dicts(
            input_df.select(expression(F.col("given")).alias("result"))
        )
        assert {
            value: row["result"] for value, row in zip(cases, results, strict=True)
        } == cases

    return check_cases


def test_keyword_score_counts_each_term_once_as_a_substring(check):
    cases = {
        "": 0,
        "GAINS": 2,
        "Losses mount": -2,
        "up up up": 1,
        "update again": 2,
        "rallies": 0,
        "sell-off": 0,
    }
    check(
        lambda col: text.keyword_score(lower(col)),
        {**cases, "record crash": 0, None: 0},
    )


def test_keyword_score_accepts_custom_lexicon(check):
    lexicon = Lexicon(positive=("moon", "100%"), negative=("rug.",))
    check(
        lambda col: text.keyword_score(col, lexicon),
        {"to the moon 100%": 2, "rugs": 0, "a rug.": -1},
    )


def test_words_extracts_alphanumeric_tokens(check):
    check(
        text.words,
        {
            "Bitcoin's über_2026 市场📉x": [
                "Bitcoin",
                "s",
                "über",
                "2026",
                "市场",
                "x",
            ],
            "?!": [],
        },
    )


def test_canonical_symbol_trims_spaces_and_uppercases_only_ascii(check):
    check(
        text.canonical_symbol,
        {" btcUsdt ": "BTCUSDT", " straße": "STRAßE", "\tsol": "\tSOL", None: None},
    )


def test_decimals_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1e999", "1d", "0x10", " 1", "1\n", "1,5", None]
    )
    check(
        numbers.parse_decimal,
        {"3.64": 3.64, "-.5": -0.5, "+2.": 2.0, "1E-3": 0.001, **invalid_cases},
    )


def test_integers_are_parsed_strictly(check):
    check(
        numbers.parse_integer,
        {
            "-7": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "1.0": None,
            "7 ": None,
        },
    )


def test_floor_division_is_exact_and_rounds_down(check):
    check(
        lambda col: numbers.floor_div(col, 60),
        {n: n // 60 for n in (-61, -60, -1, 0, 59, 2**62 + 1)},
        "bigint",
    )


def test_clamped_log_is_finite_after_overflow_and_underflow(check):
    check(
        lambda col: F.round(numbers.clamped_log(col)),
        {1.0: 0, math.inf: 710, 0.0: -744, None: None},
        "double",
    )


def test_doubles_are_formatted_with_shortest_representation(check):
    decimal_cases = {
        187.25: "187.25",
        61840.0: "61840.0",
        0.001: "0.001",
        0.0: "0.0",
        None: None,
    }
    scientific_cases = {
        1e7: "1.0E7",
        -1.25e7: "-1.25E7",
        0.0005: "5.0E-4",
        2e23: "2.0E23",
        1e100: "1.0E100",
    }
    check(numbers.shortest_text, {**decimal_cases, **scientific_cases}, "double")


def test_formatted_doubles_round_trip_exactly(check):
    rng = random.Random(1)
    samples = [
        math.ldexp(rng.uniform(-1, 1), rng.randrange(-80, 80)) for _ in range(300)
    ]
    check(
        lambda col: numbers.shortest_text(col).cast("double"),
        {value: value for value in samples},
        "double",
    )


def test_parse_instant_requires_timezone(check):
    valid_cases = {
        "2026-05-19T12:00:00Z": utc_time("12:00"),
        "2026-05-19T12:00Z": utc_time("12:00"),
        "2026-05-19T17:30:00.25+05:30": utc_time("12:00:00.25"),
        "2026-05-19T07:00:00-0500": utc_time("12:00"),
    }
    invalid_cases = dict.fromkeys(
        ["", "now", "2026-05-19", "2026-05-19T12:00:00", "2026-02-30T00:00:00Z", None]
    )
    check(times.parse_instant, {**valid_cases, **invalid_cases})


def test_parse_date_requires_valid_iso_date(check):
    check(
        times.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2026-02-29": None,
            "2026-1-5": None,
            "2026": None,
        },
    )


def test_iso_timestamps_have_six_fractional_digits_or_none(check):
    cases = {
        utc_time("12:00:00.123"): "2026-05-19T12:00:00.123000+00:00",
        utc_time("12:00"): "2026-05-19T12:00:00+00:00",
    }
    check(times.iso_text, cases, "timestamp")


def test_windows_and_days_use_utc_regardless_of_session_timezone(configure, check):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    before_epoch = datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)
    check(
        times.utc_day,
        {
            utc_time("23:59:59.999999"): date(2026, 5, 19),
            before_epoch: date(1969, 12, 31),
        },
        "timestamp",
    )
    hourly_cases = {
        utc_time("12:59"): utc_time("12:00"),
        before_epoch: utc_time("23:00", "1969-12-31"),
    }
    check(lambda col: times.window_start(col, times.HOUR), hourly_cases, "timestamp")
