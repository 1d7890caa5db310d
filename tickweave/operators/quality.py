"""Data quality reports for the feeds: rule violations, schema drift, late arrivals and ingestion lag."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from tickweave.functions.documents import json_type
from tickweave.functions.numbers import is_finite
from tickweave.functions.text import is_blank
from tickweave.functions.times import (
    HOUR,
    seconds_between,
    shift,
    utc_day,
    window_start,
)
from tickweave.operators.cleaning import trade_validation_rules
from tickweave.operators.payloads import with_json_document
from tickweave.operators.sketches import quantiles
from tickweave.operators.slices import with_preceding_aggregates
from tickweave.settings import AllowedLateness, Topics, WindowDurations
from tickweave.sources.schemas import (
    MACRO_MESSAGE_SCHEMA,
    NEWS_MESSAGE_SCHEMA,
    TEXT,
    TRADE_MESSAGE_SCHEMA,
)


def count_rule_failures(
    df: DataFrame, feed: str, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count a feed's failing rows per ingestion day and rule, evaluating all rules in a single pass."""
    daily_counts = df.groupBy(utc_day("ingestion_time").alias("day")).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(rule)
            for rule, condition in failure_conditions.items()
        ),
    )
    per_rule = daily_counts.unpivot(
        ["day", "row_count"], list(failure_conditions), "rule", "failed_count"
    )
    return per_rule.select(
        lit(feed).alias("feed"), "day", "rule", "row_count", "failed_count"
    )


def build_quality_report(
    trades: DataFrame, articles: DataFrame, observations: DataFrame
) -> DataFrame:
    """Report failure counts for the basic validation rules of the three archived feeds."""
    ingestion_time = col("ingestion_time")
    trade_failures = {
        rule: ~is_valid.eqNullSafe(True)
        for rule, is_valid in trade_validation_rules().items()
    }
    trade_failures["future_time"] = col("event_time") > ingestion_time
    article_failures = {
        "no_url": is_blank("url"),
        "no_title": is_blank("title"),
        "no_source": is_blank("source"),
        "no_time": isnull("published_at"),
        "future_time": col("published_at") > ingestion_time,
    }
    observation_failures = {
        "no_series": is_blank("series_id"),
        "no_date": isnull("date"),
        "bad_value": ~is_finite("value").eqNullSafe(True),
    }
    return (
        count_rule_failures(trades, "trades", trade_failures)
        .unionByName(count_rule_failures(articles, "articles", article_failures))
        .unionByName(
            count_rule_failures(observations, "observations", observation_failures)
        )
    )


def detect_schema_drift(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """List every top-level field and JSON type seen on each topic, and flag whether it matches the topic's schema.

    Messages that are not JSON objects are reported with an empty field name and the type ``unreadable``.
    """
    field_name = col("field")
    field_type = col("json_type")
    is_expected = lit(False)
    topic_schemas = {
        topics.trades: TRADE_MESSAGE_SCHEMA,
        topics.news: NEWS_MESSAGE_SCHEMA,
        topics.macro: MACRO_MESSAGE_SCHEMA,
    }
    for topic, message_schema in topic_schemas.items():
        is_string_field = field_name.isin(
            [field.name for field in message_schema if field.dataType == TEXT]
        )
        type_matches = (field_type == "null") | (
            field_type == when(is_string_field, "string").otherwise("number")
        )
        is_expected |= (
            (col("topic") == topic)
            & field_name.isin(message_schema.names)
            & type_matches
        )

    exploded_fields = explode_outer(col("document").cast("map<string,variant>")).alias(
        "name", "value"
    )
    return (
        with_json_document(records, "msg_value")
        .withColumn("unreadable", isnull("document"))
        .select("topic", "appended_at", "unreadable", exploded_fields)
        .where(col("unreadable") | isnotnull("name"))
        .groupBy(
            "topic",
            coalesce("name", lit("")).alias("field"),
            coalesce(json_type(col("value")), lit("unreadable")).alias("json_type"),
        )
        .agg(
            count("*").alias("record_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def _union_arrival_times(trades: DataFrame, articles: DataFrame) -> DataFrame:
    """Return ``feed``, ``event_ts`` and ``ingestion_time`` for every trade and article that has both timestamps."""

    def select_timestamps(df: DataFrame, feed: str, time_col: str) -> DataFrame:
        timestamped = df.where(isnotnull(time_col) & isnotnull("ingestion_time"))
        return timestamped.select(
            lit(feed).alias("feed"), col(time_col).alias("event_ts"), "ingestion_time"
        )

    return select_timestamps(trades, "trades", "event_time").unionByName(
        select_timestamps(articles, "articles", "published_at")
    )


def count_late_arrivals(
    trades: DataFrame,
    articles: DataFrame,
    durations: WindowDurations = WindowDurations(),
    lateness: AllowedLateness = AllowedLateness(),
) -> DataFrame:
    """Count out-of-order rows, and rows that would be dropped under the allowed lateness, per feed and day.

    A row's ``front`` is its feed's high-water mark: the maximum event time of rows ingested strictly before it.
    """

    def is_too_late(width: timedelta, allowed_lateness: timedelta) -> Column:
        return shift(window_start("event_ts", width), width + allowed_lateness) <= col(
            "front"
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    arrivals = _union_arrival_times(trades, articles)
    arrival_counts = arrivals.groupBy(*arrivals.columns).agg(count("*").alias("copies"))
    # Referencing `copies` keeps column pruning identical for both passes over these rows, so they reuse one shuffle.
    events = arrival_counts.withColumn(
        "front", when(col("copies") > 0, col("event_ts"))
    )
    is_dropped = when(
        col("feed") == "trades", is_too_late(durations.bar, lateness.trades)
    ).otherwise(is_too_late(durations.news, lateness.news))
    return (
        with_preceding_aggregates(
            events,
            "feed",
            unix_micros("ingestion_time"),
            {"front": F.max},
            ["event_ts"],
            arrivals,
        )
        .groupBy("feed", utc_day("ingestion_time").alias("day"))
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(col("event_ts") < col("front")).alias(
                "out_of_order_count"
            ),
            count_rows_where(is_dropped).alias("dropped_count"),
            greatest(F.max(seconds_between("event_ts", "front")), lit(0.0)).alias(
                "max_lateness_seconds"
            ),
        )
    )


def compute_ingestion_lags(trades: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of ingestion lag in seconds, per feed and ingestion hour."""
    lag = seconds_between("event_ts", "ingestion_time")
    return (
        _union_arrival_times(trades, articles)
        .groupBy("feed", window_start("ingestion_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            F.max(lag).alias("max_lag"),
            *quantiles(lag, 50, 95, 99),
        )
    )
