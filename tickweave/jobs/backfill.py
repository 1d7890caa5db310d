"""Backfill the enriched lake from the archived feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tickweave.functions.times import DAY, is_in_date_range
from tickweave.operators.enrichment import enrich
from tickweave.settings import Lexicon, WindowDurations, validate_date_range
from tickweave.sinks.lake import Lake


def backfill(
    trades: DataFrame,
    articles: DataFrame,
    observations: DataFrame,
    lake: Lake,
    first_day: date | None = None,
    last_day: date | None = None,
    widths: WindowDurations = WindowDurations(),
    lexicon: Lexicon = Lexicon(),
    macro_pick: str = "earliest",
) -> None:
    """Recompute and overwrite the lake's enriched rows for an inclusive date range, by default all days with trades.

    Only those days are read from the feeds, and all other days in the lake are unchanged. Unlike the streaming
    job, a backfill includes records regardless of how late they arrived.
    """
    validate_date_range(first_day, last_day)

    def filter_date_range(df: DataFrame, time_col: str, width: timedelta) -> DataFrame:
        # A window whose duration does not divide a day evenly can span midnight.
        return df.where(
            is_in_date_range(
                time_col,
                first_day,
                last_day,
                margin=width if DAY % width else timedelta(0),
            )
        )

    enriched = enrich(
        filter_date_range(trades, "event_time", widths.bar),
        filter_date_range(articles, "published_at", widths.news),
        filter_date_range(observations, "ingestion_time", widths.macro),
        widths,
        lexicon,
        macro_pick,
    )
    lake.replace_days(enriched, first_day, last_day)
