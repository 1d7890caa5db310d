"""Portfolio analytics: daily valuation, value at risk and alert exposure.

Lots are always aggregated into positions before being joined to prices or alerts, so join cost depends on the
symbols and days a portfolio spans rather than on its number of lots.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    exists,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    size,
    struct,
    unix_date,
    when,
)

from tickweave.functions.lookups import slice_sorted_range
from tickweave.functions.numbers import is_finite
from tickweave.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    shift,
    utc_day,
    window_index,
    window_start,
)
from tickweave.operators.candles import build_candles, get_daily_closes, price_change
from tickweave.operators.joins import balanced_join
from tickweave.scratch import materialize

_WEEK = 7 * DAY


def _collect_sorted_distinct(df: DataFrame, period_index: Column) -> np.ndarray:
    """Collect the sorted distinct day or week indices to the driver. The date range bounds the result size."""
    return np.array(sorted(df.agg(collect_set(period_index)).first()[0]), np.int32)


def _explode_trading_days(df: DataFrame, calendar: np.ndarray) -> DataFrame:
    """Explode each row into one per ``day`` of the calendar in ``[since, until)``. A null ``until`` is open-ended."""
    days = explode(slice_sorted_range(calendar, unix_date("since"), unix_date("until")))
    return (
        df.withColumn("day", days)
        .withColumn("day", date_from_unix_date("day"))
        .drop("since", "until")
    )


def compute_daily_valuation(holdings: DataFrame, clean_trades: DataFrame) -> DataFrame:
    """Compute each portfolio's net and gross value at the end of each trading day, using the last known prices."""
    closes = materialize(get_daily_closes(clean_trades), "closes")
    next_close_day = lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    prices = closes.withColumn("until", next_close_day).withColumnRenamed(
        "day", "since"
    )
    positions = (
        holdings.where(is_finite("quantity"))
        .withColumns({"since": utc_day("opened_at"), "until": utc_day("closed_at")})
        .groupBy("portfolio_id", "symbol", "since", "until")
        .agg(
            count("*").alias("lots"),
            F.sum("quantity").alias("net"),
            F.sum(F.abs("quantity")).alias("gross"),
        )
    )
    price = coalesce("close_price", lit(0.0))
    calendar = _collect_sorted_distinct(closes, unix_date("day"))
    return (
        _explode_trading_days(positions, calendar)
        .join(_explode_trading_days(prices, calendar), ["symbol", "day"], "left")
        .groupBy("portfolio_id", "day")
        .agg(
            F.sum("lots").alias("lot_count"),
            F.sum(when(isnull("close_price"), col("lots")).otherwise(0)).alias(
                "unpriced_lots"
            ),
            F.sum(col("net") * price).alias("net_value"),
            F.sum(col("gross") * price).alias("gross_value"),
        )
    )


def compute_value_at_risk(
    holdings: DataFrame, clean_trades: DataFrame, confidence_pct: int = 95
) -> DataFrame:
    """Compute value at risk for open positions by historical simulation, with one scenario per hour with trades."""
    hourly_returns = build_candles(clean_trades, HOUR).select(
        "symbol", "window_start", "close_price", price_change().alias("change")
    )
    hourly_returns = materialize(hourly_returns, "hourly-returns")
    scenario_count = hourly_returns.select("window_start").distinct().count()
    tail_length = scenario_count - math.ceil(confidence_pct * scenario_count / 100) + 1

    last_prices = hourly_returns.groupBy("symbol").agg(
        F.max("window_start").alias("last_hour"),
        max_by("close_price", "window_start").alias("last_price"),
    )
    exposures = (
        holdings.where(isnull("closed_at") & is_finite("quantity"))
        .groupBy("portfolio_id", "symbol")
        .agg(F.sum("quantity").alias("quantity"))
        .join(last_prices, "symbol")
        .withColumn("exposure", col("quantity") * col("last_price"))
    )
    exposure = col("exposure")
    scenarios = (
        balanced_join(
            exposures, hourly_returns.drop("close_price"), "symbol", ["portfolio_id"]
        )
        .groupBy("portfolio_id", "window_start")
        .agg(
            (0.0 - F.sum(exposure * col("change"))).alias("loss"),
            # Each position joins to its symbol's last hour exactly once, so sum exposure there to avoid double counting.
            F.sum(when(col("window_start") == col("last_hour"), exposure)).alias(
                "exposure"
            ),
        )
    )
    # Hours in which none of a portfolio's symbols traded are zero-loss scenarios. They have no rows, but still rank
    # above the portfolio's gains and fill any remaining slots in the tail.
    portfolio_window = Window.partitionBy("portfolio_id")
    loss = col("loss")
    rank_offset = when(
        loss < 0, scenario_count - count("*").over(portfolio_window)
    ).otherwise(0)
    rank = row_number().over(portfolio_window.orderBy(loss.desc())) + rank_offset
    ranked = scenarios.withColumn("tail_loss", when(rank <= tail_length, loss))
    implicit_zero_loss = when(count("tail_loss") < tail_length, 0.0)
    return ranked.groupBy("portfolio_id").agg(
        F.sum(exposure).alias("net_exposure"),
        least(F.min("tail_loss"), implicit_zero_loss).alias("value_at_risk"),
        (coalesce(F.sum("tail_loss"), implicit_zero_loss) / tail_length).alias(
            "expected_shortfall"
        ),
        greatest(F.max("tail_loss"), implicit_zero_loss).alias("worst_loss"),
        lit(scenario_count).cast("bigint").alias("scenario_count"),
    )


def _ceil_to_minute(time: str) -> Column:
    return window_start(shift(time, MINUTE - MICROSECOND), MINUTE)


def _summarize_alerts(alerts: Column) -> Column:
    return struct(
        size(alerts).alias("count"),
        array_min(alerts["window_start"]).alias("first"),
        array_max(alerts["volatility"]).alias("peak"),
    )


def _join_alert_days(holding_intervals: DataFrame, alert_days: DataFrame) -> DataFrame:
    """Join each holding interval to its symbol's alert days (``midnight``) in the weeks that it overlaps."""
    week = window_index("midnight", _WEEK).cast("int")
    alert_weeks = _collect_sorted_distinct(alert_days, week)
    overlapping_weeks = slice_sorted_range(
        alert_weeks, window_index("since", _WEEK), window_index("until", _WEEK) + 1
    )
    weekly_intervals = holding_intervals.withColumn("week", explode(overlapping_weeks))
    keyed_days = alert_days.select(
        struct("symbol", week.alias("week")).alias("key"), "midnight"
    )
    return balanced_join(
        weekly_intervals.withColumn("key", struct("symbol", "week")),
        keyed_days,
        "key",
        ["portfolio_id", "since"],
    )


def compute_alert_exposure(holdings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize, per portfolio and day, the alerts raised on symbols while they were held, counting each once.

    Alerts are pre-aggregated to one row per symbol and day before the join. Positions held all day use that day's
    summary. Individual alerts (at most 1,440 per day) are only scanned on days when a position opens or closes.
    """
    alert_days = (
        alerts.where(isnotnull("symbol"))
        .groupBy("symbol", window_start("window_start", DAY).alias("midnight"))
        .agg(collect_list(struct("window_start", "volatility")).alias("alerts"))
        .withColumn("whole_day", _summarize_alerts(col("alerts")))
    )
    alert_days = materialize(alert_days, "alert-days")

    # Merge lots that start on the same bar, since the longest holding interval contains the others.
    last_close = when(
        bool_and(isnotnull("closed_at")), F.max(_ceil_to_minute("closed_at"))
    )
    first_bar = _ceil_to_minute("opened_at").alias("since")
    holding_intervals = holdings.groupBy("portfolio_id", "symbol", first_bar).agg(
        last_close.alias("until")
    )

    midnight = col("midnight")
    next_midnight = shift("midnight", DAY)
    overlap_start = greatest("since", midnight)
    overlap_end = least("until", next_midnight)
    daily_holdings = (
        _join_alert_days(holding_intervals, alert_days)
        .where(overlap_start < overlap_end)
        .groupBy("portfolio_id", "symbol", "midnight")
        .agg(
            bool_or((overlap_start == midnight) & (overlap_end == next_midnight)).alias(
                "all_day"
            ),
            collect_set(
                struct(overlap_start.alias("since"), overlap_end.alias("until"))
            ).alias("spans"),
        )
    )

    def is_during_holding(alert: Column) -> Column:
        alert_time = alert["window_start"]
        return exists(
            "spans",
            lambda span: (span["since"] <= alert_time) & (alert_time < span["until"]),
        )

    alert_summary = when(col("all_day"), col("whole_day")).otherwise(
        _summarize_alerts(F.filter("alerts", is_during_holding))
    )
    return (
        daily_holdings.join(alert_days, ["symbol", "midnight"])
        .select(
            "portfolio_id", utc_day(midnight).alias("day"), inline(array(alert_summary))
        )
        .where(col("count") > 0)
        .groupBy("portfolio_id", "day")
        .agg(
            F.sum("count").alias("alert_count"),
            count("*").alias("symbol_count"),
            F.min("first").alias("first_alert"),
            F.max("peak").alias("peak_volatility"),
        )
    )
