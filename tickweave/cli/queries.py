"""Commands that run a query and show the first rows of the result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickweave.cli import options as opt
from tickweave.jobs import endpoints
from tickweave.operators import serving
from tickweave.operators.alerts import alerts
from tickweave.plans import (
    learning,
    market,
    marts,
    newsroom,
    prices,
    risk,
    streams,
    upkeep,
)
from tickweave.settings import SettingsError, validate_date_range, require_settings

_SHOWN_ROWS, _SHOWN_CHARACTERS = 100, 60


def _add_view(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=["latest", "history", "alerts", "snapshot"])
    opt.add_option(parser, "symbol", "look at this symbol only; needed for history")
    opt.add_option(parser, "count", "rows to show", _SHOWN_ROWS, type=int)


def look_up(options: Namespace) -> opt.Job:
    """Query the lake for the latest rows, a symbol's history, recent alerts or the macro snapshot."""
    if options.view == "history" and options.symbol is None:
        raise SettingsError("history needs --symbol")
    validate_date_range(options.first_day, options.last_day)
    lake = opt.build_lake(options)
    rule = opt.build_alert_rule(options)
    build_view = {
        "latest": serving.latest_per_symbol,
        "history": lambda df: serving.get_symbol_history(
            df, options.symbol, options.count
        ),
        "alerts": lambda df: serving.get_recent_alerts(alerts(df, rule), options.count),
        "snapshot": lambda df: serving.get_latest_snapshot(
            df.select("window_start", "macro_snapshot").dropna()
        ),
    }[options.view]

    def job(spark: SparkSession) -> None:
        lake_df = lake.read(spark, options.symbol, options.first_day, options.last_day)
        build_view(lake_df).show(options.count, truncate=False)

    return job


def answer(options: Namespace) -> opt.Job:
    """Show an endpoint's response, read from its serving store: the cache, database or lake, or alerts topic."""
    if options.view in ("latest", "history") and options.symbol is None:
        raise SettingsError(f"{options.view} needs --symbol")
    if options.view == "latest":
        query_endpoint = partial(
            endpoints.latest, cache=opt.build_cache(options), symbol=options.symbol
        )
    elif options.view == "alerts":
        broker = opt.build_broker(options)
        topic = opt.build_topics(options).alerts
        query_endpoint = partial(
            endpoints.alerts, broker=broker, count=options.count, topic=topic
        )
    else:
        store = opt.build_database(options) or opt.build_lake(options)
        query_history = partial(
            endpoints.history, symbol=options.symbol, count=options.count
        )
        query_endpoint = partial(
            query_history if options.view == "history" else endpoints.macro, store=store
        )
    return lambda spark: query_endpoint(spark).show(options.count, truncate=False)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: query_fn
        for module in (market, streams, upkeep, prices, risk, newsroom, marts, learning)
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and query_fn.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_query(parser: ArgumentParser) -> None:
    summaries = {
        name: inspect.getdoc(query_fn).splitlines()[0]
        for name, query_fn in discover_queries().items()
    }
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{summary}" for name, summary in summaries.items()
    )
    parser.add_argument(
        "name", choices=list(summaries), metavar="NAME", help="one of the queries below"
    )
    opt.add_option(
        parser,
        "output",
        "folder for what the query stores, or else for its result as Parquet",
    )
    opt.add_option(
        parser,
        "clean-table",
        "table of load-trades to read in place of cleaning the trade archive",
    )


def query(options: Namespace) -> opt.Job:
    """Run a report, mart, export or model by name, and show its first rows."""
    require_settings("the query", data_dir=options.data_dir)
    query_fn = discover_queries()[options.name]
    parameters = inspect.signature(query_fn).parameters
    query_kwargs = {
        name: getattr(options, name)
        for name in ("output", "clean_table")
        if name in parameters
    }

    def job(spark: SparkSession) -> None:
        result_df = query_fn(spark, options.data_dir, **query_kwargs)
        if options.output and "output" not in query_kwargs:
            result_df.write.parquet(options.output)
            result_df = spark.read.parquet(options.output)
        result_df.show(_SHOWN_ROWS, truncate=_SHOWN_CHARACTERS)

    return job


COMMANDS = {
    "look-up": (look_up, [_add_view, opt.add_lake, opt.add_days, opt.add_rule]),
    "answer": (
        answer,
        [_add_view, opt.add_lake, opt.add_database, opt.add_broker, opt.add_cache],
    ),
    "query": (query, [_add_query, opt.add_data_dir]),
}
