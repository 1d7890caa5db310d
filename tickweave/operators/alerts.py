"""Alert rule evaluation, alert messages, and reports for tuning the thresholds.

Parameters named ``signals`` are bars joined with the columns of their news window, such as enriched rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    rank,
    struct,
    to_json,
    try_divide,
    when,
)

from tickweave.functions.numbers import clamped_log
from tickweave.functions.times import DAY, MINUTE, shift, utc_day, window_start
from tickweave.operators.blocks import value_at_offset, with_range_window
from tickweave.settings import AlertRule


def _alert_conditions(rule: AlertRule) -> tuple[Column, Column]:
    return (
        col("volatility") >= rule.volatility,
        F.abs("sentiment_score") >= rule.sentiment,
    )


def is_alert(rule: AlertRule = AlertRule()) -> Column:
    """Return a non-null boolean column that is true when a row meets either threshold."""
    volatility_alert, sentiment_alert = _alert_conditions(rule)
    return (volatility_alert | sentiment_alert).eqNullSafe(True)


def alerts(signals: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Filter to rows that meet either threshold and add ``cause``: volatility, sentiment or both.

    A null never meets its threshold, but the other value can still trigger an alert.
    """
    volatility_alert, sentiment_alert = _alert_conditions(rule)
    cause = (
        when(volatility_alert & sentiment_alert, "both")
        .when(volatility_alert, "volatility")
        .otherwise("sentiment")
    )
    return signals.where(volatility_alert | sentiment_alert).withColumn("cause", cause)


def build_alert_messages(
    signals: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Build one message per alert, with a key like ``BTCUSDT-2026-04-06 12:00:00`` and its non-null fields as JSON."""
    key = concat_ws("-", "symbol", date_format("window_start", "yyyy-MM-dd HH:mm:ss"))
    value = to_json(struct(*signals.columns), {"ignoreNullFields": "true"})
    return alerts(signals, rule).select(key.alias("msg_key"), value.alias("msg_value"))


def _merge_adjacent_spans(spans: DataFrame, block: Column) -> DataFrame:
    """Merge consecutive spans within each block and symbol where one ends exactly as the next starts."""
    window = Window.partitionBy("block", "symbol").orderBy("episode_start")
    is_new_run = ~col("episode_start").eqNullSafe(lag("episode_end").over(window))
    return (
        spans.withColumn("block", block)
        .withColumn("is_new", is_new_run)
        .withColumn("run", count_if("is_new").over(window))
        .groupBy("block", "symbol", "run")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("alert_count").alias("alert_count"),
            F.sum("trade_count").alias("trade_count"),
            F.max("peak_volatility").alias("peak_volatility"),
            when(F.min("cause") == F.max("cause"), F.min("cause"))
            .otherwise("both")
            .alias("cause"),
        )
        .drop("block", "run")
    )


def find_alert_episodes(alert_bars: DataFrame) -> DataFrame:
    """Sessionize alerts into episodes, returning one row per run of a symbol's consecutive alert minutes.

    Runs are first merged within each day. Only those that touch a day boundary, at most two per symbol and day,
    then share a partition to be merged across days.
    """
    minute_spans = alert_bars.where(isnotnull("symbol")).select(
        "symbol",
        col("window_start").alias("episode_start"),
        shift("window_start", MINUTE).alias("episode_end"),
        lit(1).alias("alert_count"),
        "trade_count",
        col("volatility").alias("peak_volatility"),
        "cause",
    )
    day = window_start("episode_start", DAY)
    is_within_day = (col("episode_start") > day) & (
        col("episode_end") < shift(day, DAY)
    )
    return _merge_adjacent_spans(
        _merge_adjacent_spans(minute_spans, day), when(is_within_day, day)
    )


def sweep_thresholds(
    signals: DataFrame,
    volatility_thresholds: Sequence[float] = (0.005, 0.01, 0.015, 0.02, 0.03),
    sentiment_thresholds: Sequence[float] = (1.0, 1.5, 2.0, 2.5, 3.0),
) -> DataFrame:
    """Count the alerts that each combination of thresholds would have raised.

    Bars are pre-aggregated by the highest thresholds they meet, so the grid is exploded over a few rows per
    symbol instead of the full history.
    """

    def highest_threshold_met(value: Column, thresholds: Sequence[float]) -> Column:
        return coalesce(
            *(
                when(value >= threshold, float(threshold))
                for threshold in sorted(thresholds)[::-1]
            )
        )

    bucket_counts = signals.groupBy(
        "symbol",
        highest_threshold_met(col("volatility"), volatility_thresholds).alias(
            "volatility"
        ),
        highest_threshold_met(F.abs("sentiment_score"), sentiment_thresholds).alias(
            "sentiment"
        ),
    ).agg(count("*").alias("bars"))
    # A zero-count placeholder row keeps the full grid in the report when the input is empty.
    placeholder = signals.sparkSession.range(0, 1, numPartitions=1).toDF("bars")
    grid = lit(
        [
            list(map(float, pair))
            for pair in product(volatility_thresholds, sentiment_thresholds)
        ]
    )
    volatility_alert = col("volatility") >= col("pair")[0]
    sentiment_alert = col("sentiment") >= col("pair")[1]
    alert_count = F.sum(
        when(volatility_alert | sentiment_alert, col("bars")).otherwise(0)
    )
    return (
        bucket_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("pair", explode(grid))
        .groupBy(
            col("pair")[0].alias("volatility_threshold"),
            col("pair")[1].alias("sentiment_threshold"),
        )
        .agg(
            alert_count.alias("alert_count"),
            F.sum(
                when(volatility_alert & sentiment_alert, col("bars")).otherwise(0)
            ).alias("both_count"),
            count_distinct(
                when(volatility_alert | sentiment_alert, col("symbol"))
            ).alias("symbol_count"),
            try_divide(alert_count, F.sum("bars")).alias("alert_rate"),
        )
    )


def compute_alert_outcomes(
    candles: DataFrame, alert_bars: DataFrame, horizons: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Summarize forward log returns by alert cause and horizon, with non-alert minutes as a baseline."""

    def forward_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            f"close_{horizon}": value_at_offset("close_price", horizon, window)
            for horizon in horizons
        }

    forward_returns = [
        struct(
            lit(horizon).alias("horizon_minutes"),
            clamped_log(col(f"close_{horizon}") / col("close_price")).alias("forward"),
        )
        for horizon in horizons
    ]
    return (
        with_range_window(candles, forward_closes, ahead=max(horizons))
        .join(
            alert_bars.select("symbol", "window_start", "cause"),
            ["symbol", "window_start"],
            "left",
        )
        .select(
            coalesce("cause", lit("none")).alias("cause"),
            inline(array(*forward_returns)),
        )
        .where(isnotnull("forward"))
        .groupBy("cause", "horizon_minutes")
        .agg(
            count("*").alias("candle_count"),
            avg("forward").alias("mean_return"),
            avg(F.abs("forward")).alias("mean_abs_return"),
            avg((col("forward") > 0).cast("int")).alias("up_share"),
        )
    )


def compute_daily_risk(signals: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Aggregate volatility and alert counts per symbol and day, ranking each day's symbols by alert count."""
    volatility_alert, sentiment_alert = _alert_conditions(rule)
    return (
        signals.where(isnotnull("symbol"))
        .groupBy("symbol", utc_day("window_start").alias("day"))
        .agg(
            count("*").alias("bar_count"),
            F.sum("trade_count").alias("trade_count"),
            avg("volatility").alias("avg_volatility"),
            F.max("volatility").alias("max_volatility"),
            count_if(volatility_alert).alias("volatility_alerts"),
            count_if(sentiment_alert).alias("sentiment_alerts"),
            count_if(volatility_alert | sentiment_alert).alias("alert_count"),
        )
        .withColumn(
            "risk_rank",
            rank().over(Window.partitionBy("day").orderBy(desc("alert_count"))),
        )
    )
