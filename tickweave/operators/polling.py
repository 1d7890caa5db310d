"""Detect possible gaps in polled feeds.

Neither vendor reports missed data: pages are silently truncated and failed fetches are not retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    struct,
)

from tickweave.functions.numbers import is_finite
from tickweave.functions.times import HOUR, utc_day, window_start
from tickweave.operators.payloads import filter_accepted, inspect_news_polls
from tickweave.operators.selection import configured_series


def compute_poll_yield(polls: DataFrame, page_size: int = 5) -> DataFrame:
    """Count news polls, new articles, and idle and overflowing polls per hour, to assess the polling interval.

    An idle poll returned no new articles. An overflowing poll returned a full page of new articles, so others
    may have been missed since the previous poll.
    """
    first_poll_per_url = (
        filter_accepted(inspect_news_polls(polls))
        .where(isnotnull("url"))
        .groupBy("url")
        .agg(F.min(struct("received_at", "poll_id")).alias("poll"))
    )
    new_article_counts = first_poll_per_url.groupBy("poll.poll_id").agg(
        count("*").alias("fresh")
    )
    return (
        polls.join(new_article_counts, "poll_id", "left")
        .fillna({"fresh": 0})
        .groupBy(window_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("poll_count"),
            F.sum("fresh").alias("new_articles"),
            count_if(col("fresh") == 0).alias("idle_polls"),
            count_if(col("fresh") >= page_size).alias("overflowing_polls"),
        )
    )


def find_fetch_gaps(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the date ranges in which a catalog series had no value ingested and is missing from the snapshots.

    The search covers the first through the last ingestion day across all observations.
    """
    day = utc_day("ingestion_time")
    fetched = configured_series(observations, catalog).where(
        is_finite("value") & isnotnull("ingestion_time")
    )
    exclusive_bounds = observations.agg(
        array(date_sub(F.min(day), 1), date_add(F.max(day), 1))
    ).scalar()
    boundary_rows = catalog.withColumn("ends", exclusive_bounds).select(
        "series_id", explode("ends").alias("day")
    )
    previous_day = lag("day").over(Window.partitionBy("series_id").orderBy("day"))
    return (
        fetched.select("series_id", day.alias("day"))
        .distinct()
        .unionByName(boundary_rows)
        .select(
            "series_id",
            date_add(previous_day, 1).alias("first_missing"),
            date_sub("day", 1).alias("last_missing"),
            (datediff("day", previous_day) - 1).alias("missing_days"),
        )
        .where(col("missing_days") > 0)
    )
