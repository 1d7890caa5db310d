"""Reconcile record counts across the pipeline, from the landed payloads to the lake."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tickweave.functions.times import parse_instant, utc_day, window_start
from tickweave.operators import messages, payloads
from tickweave.sinks.lake import Lake
from tickweave.sources.tables import read_table
from tickweave.streaming.chain import LandingPipeline
from tickweave.streaming.publishers import Transform

_COUNT_COLUMNS = (
    "landed_count",
    "rejected_count",
    "unchosen_count",
    "published_count",
    "used_count",
)


def _count_landed(records: DataFrame, select_records: Transform) -> list[DataFrame]:
    """Return daily counts of landed, rejected and valid records, plus negated counts of the selected records.

    Summing the two DataFrames leaves the number of valid but unselected records in ``unchosen_count``.
    """
    day = utc_day("received_at").alias("day")
    counts = [count("*"), count("reason"), count_if(isnull("reason"))]
    negated_counts = (
        select_records(payloads.filter_accepted(records))
        .groupBy(day)
        .agg((-count("*")).alias("unchosen_count"))
    )
    return [
        records.groupBy(day).agg(*counts).toDF("day", *_COUNT_COLUMNS[:3]),
        negated_counts,
    ]


def _count_published(
    decoded: DataFrame, lake_df: DataFrame, width: timedelta
) -> DataFrame:
    """Count published messages per landing day and window. They also count as used if the window has a lake row."""
    lake_windows = lake_df.select(
        window_start("window_start", width).alias("window"), lit(1).alias("used")
    ).distinct()
    day = utc_day(parse_instant(col("ingestion_time"))).alias("day")
    return (
        decoded.groupBy(day, window_start("event_ts", width).alias("window"))
        .agg(count("*").alias("published_count"))
        .join(lake_windows, "window", "left")
        .select(
            "day",
            "published_count",
            (col("published_count") * col("used")).alias("used_count"),
        )
    )


def reconcile(spark: SparkSession, pipeline: LandingPipeline, lake: Lake) -> DataFrame:
    """Count records by outcome for each feed and landing day, after the pipeline has run.

    A record is a trade frame, an article from a successful poll, or an entry from a parseable fetch. The landed,
    rejected and unchosen counts come from the payloads; the published and used counts come from the topics and the
    lake. If landed differs from rejected + unchosen + published, the pipeline has lost or duplicated messages.
    """
    job = pipeline.job
    selection = pipeline.choice
    lake_df = lake.read(spark)
    frames, polls, fetches, catalog = (
        read_table(spark, pipeline.data_dir, name)
        for name in ("trade_frames", "news_polls", "macro_fetches", "series_catalog")
    )
    macro_entries = payloads.inspect_macro_fetches(fetches, catalog)
    macro_entries = macro_entries.where(
        isnull("reason") | ~col("reason").isin(*payloads.FETCH_REJECT_REASONS)
    )

    def count_topic_messages(
        topic: str, decode: Transform, width: timedelta
    ) -> DataFrame:
        return _count_published(decode(job.source.read(spark, topic)), lake_df, width)

    counts_by_feed = {
        "trades": [
            *_count_landed(payloads.inspect_trade_frames(frames), selection.trades),
            count_topic_messages(
                job.topics.trades, messages.decode_trades, job.widths.bar
            ),
        ],
        "news": [
            *_count_landed(
                payloads.filter_accepted(payloads.inspect_news_polls(polls)),
                selection.news,
            ),
            count_topic_messages(
                job.topics.news, messages.decode_news, job.widths.news
            ),
        ],
        "macro": [
            *_count_landed(macro_entries, pipeline.macro_choice(catalog)),
            count_topic_messages(
                job.topics.macro, messages.decode_macro, job.widths.macro
            ),
        ],
    }
    count_dfs = [
        df.withColumn("feed", lit(feed))
        for feed, feed_dfs in counts_by_feed.items()
        for df in feed_dfs
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return combined.groupBy("feed", "day").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )
