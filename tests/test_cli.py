"""Test the CLI commands using the shared test Spark session."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from tests import examples
from tests.examples import CATALOG, frame_of, trade
from tests.helpers import utc_time, append_parquet_file, values, write_tables
from tickweave import cli
from tickweave.jobs.macro_history import MacroHistory
from tickweave.sources.topics import FolderBroker

MACRO_PAYLOAD = {
    "observations": [
        {"date": "2025-12-01", "value": "1.5"},
        {"date": "2026-01-01", "value": "2.5"},
    ]
}
FETCHES = [
    {
        "fetch_id": n,
        "series_id": series,
        "received_at": utc_time("06:00"),
        "payload": json.dumps(MACRO_PAYLOAD),
    }
    for n, series in enumerate(["JOBS", "UNLISTED"])
]
NEWS_ARTICLES = [
    {
        "title": title,
        "url": title,
        "source": {"name": outlet},
        "publishedAt": "2026-05-19T12:05:00Z",
    }
    for title, outlet in {
        "Bitcoin losses": "Wire",
        "Ether losses": "Wire",
        "Bitcoin crash risk": "Post",
    }.items()
]
POLLS = [
    {
        "poll_id": 1,
        "received_at": utc_time("12:06"),
        "payload": json.dumps({"status": "ok", "articles": NEWS_ARTICLES}),
    }
]


@pytest.fixture
def tickweave(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory and asserts success."""

    def run(command_line: str) -> None:
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
            == 0
        )

    return run


@pytest.fixture
def landed(tmp_path):
    frames = map(frame_of, examples.TRADES)
    write_tables(
        tmp_path / "in",
        trade_frames=frames,
        news_polls=POLLS,
        macro_fetches=FETCHES,
        series_catalog=CATALOG,
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: tickweave {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("publish-trades --topic-dir t --quarantine q --checkpoint c", "data_dir"),
        ("publish-news --data-dir d --topic-dir t --quarantine q", "checkpoint"),
        ("publish-news --terms sell-off", "single words"),
        ("publish-macro --data-dir d --quarantine q", "--kafka-servers or --topic-dir"),
        ("stream --kafka-servers broker.example:9092", "user, password"),
        (
            "stream --topic-dir t --cache-dir k --lake l --database-url jdbc:example",
            "user, password",
        ),
        ("stream --topic-dir t --lake l --checkpoint c", "--redis-host or --cache-dir"),
        (
            "backfill --data-dir d --lake l --first-day 2026-05-02 --last-day 2026-05-01",
            "first day",
        ),
        ("look-up history --lake l", "--symbol"),
    ],
)
def test_missing_settings_fail_before_spark_starts(
    line, complaint, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "session_from", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
    assert complaint in capsys.readouterr().err


def test_config_precedence_is_cli_then_environment_then_defaults(monkeypatch):
    monkeypatch.setenv("TICKWEAVE_CACHE_TTL", "60")
    monkeypatch.setenv("TICKWEAVE_LAKE", "from-environment")
    options = cli.build_parser().parse_args(["stream", "--lake", "from-option"])
    assert (options.lake, options.cache_ttl, options.cache_prefix) == (
        "from-option",
        60,
        "intelligence",
    )


@pytest.mark.usefixtures("landed")
def test_publishers_send_only_records_matching_filters(spark, tickweave, tmp_path):
    common_args = "--data-dir @in --topic-dir @topics --quarantine @rejects"
    tickweave(
        f"publish-trades {common_args} --checkpoint @a --mode drain --files-per-batch 1 --symbols adausdt"
    )
    tickweave(
        f"publish-news {common_args} --checkpoint @b --mode drain --terms bitcoin;losses,crash --outlets Wire"
    )
    tickweave(
        f"publish-macro {common_args} --day 2026-05-19 --series JOBS --periods-from 2026-01-01"
    )
    broker = FolderBroker(str(tmp_path / "topics"))
    keys = [
        values(broker.read(spark, topic), "msg_key")
        for topic in ("trades_topic", "news_topic", "fred_topic")
    ]
    assert keys == [[("ADAUSDT",)], [("Wire",)], [("JOBS",)]]


def test_standalone_signal_commands_consume_recorded_topics(
    spark, tickweave, tape, tmp_path
):
    tape.add(
        examples.TRADES,
        [examples.make_article("story", utc_time("12:00"), url="u")] * 2,
    )
    tickweave(
        f"signal sessions --recording {tape.folder} --checkpoint @a --mode drain --output @sessions"
    )
    sessions = values(
        spark.read.parquet(str(tmp_path / "sessions")), "symbol", "trade_count"
    )
    assert sessions == [("ADAUSDT", 1), ("BTCUSDT", 4), ("ETHUSDT", 1), ("ETHUSDT", 2)]
    tickweave(
        f"distinct-news --recording {tape.folder} --checkpoint @b --mode drain --output @news"
    )
    assert values(
        spark.read.parquet(str(tmp_path / "news"), recursiveFileLookup=True), "title"
    ) == [("story",)]


def test_incremental_commands_merge_new_daily_input(spark, tickweave, tmp_path):
    def append_trade(trade_id, ingestion_time):
        row = trade(
            "A", utc_time("12:00"), trade_id=trade_id, ingestion_time=ingestion_time
        )
        append_parquet_file(tmp_path / "in/trades.parquet", "trades", [row])

    append_trade(1, utc_time("12:00"))
    tickweave("load-trades --data-dir @in")
    tickweave("load-bars --data-dir @in --table @bars")
    append_trade(2, utc_time("09:00", examples.NEXT_DAY))
    tickweave("merge-trades --data-dir @in --first-day 2026-05-20")
    assert values(
        spark.read.parquet(str(tmp_path / "in/clean_trades.parquet")), "trade_id"
    ) == [(1,), (2,)]
    tickweave("repair-bars --data-dir @in --table @bars --last-day 2026-05-19")
    assert values(spark.read.parquet(str(tmp_path / "bars")), "trade_count") == [(2,)]

    append_parquet_file(
        tmp_path / "in/macro_fetches.parquet", "macro_fetches", FETCHES[:1]
    )
    tickweave("upsert-macro --data-dir @in --table @macro")
    assert values(MacroHistory(str(tmp_path / "macro")).read(spark), "value") == [
        (1.5,),
        (2.5,),
    ]


def test_named_query_writes_result_or_partitioned_table(
    spark, tickweave, example_dir, tmp_path
):
    tickweave(f"query market_alerts --data-dir {example_dir} --output @alerts")
    assert values(spark.read.parquet(str(tmp_path / "alerts")), "cause") == [
        ("sentiment",),
        ("volatility",),
    ]
    tickweave(f"query bar_rollups --data-dir {example_dir} --output @rollups")
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("rollups/width=*")
    ) == ["width=1d", "width=1h", "width=5m"]
