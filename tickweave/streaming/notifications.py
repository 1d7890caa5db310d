"""Throttle the alert stream into rate-limited notifications."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickweave.functions.times import MINUTE, to_micros
from tickweave.operators.alerts import alerts
from tickweave.operators.messages import with_json_fields
from tickweave.settings import AlertRule
from tickweave.sources.schemas import DELIVERED_SCHEMA
from tickweave.streaming.runs import RunConfig, start, to_parquet

COOLDOWN = 15 * MINUTE

_STATE_SCHEMA = (
    "last_alert bigint, quiet_until bigint, notified bigint, suppressed bigint"
)
_OUTPUT_SCHEMA = "symbol string, instant bigint, cause string, sequence bigint, suppressed_before bigint"
_MIN_TIMESTAMP = -(2**63)


def decode_alerts(records: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Decode records from the alerts topic into enriched rows with a ``cause`` column."""
    return alerts(
        with_json_fields(records, DELIVERED_SCHEMA).select(*DELIVERED_SCHEMA.names),
        rule,
    )


def throttle_alerts(alerts_df: DataFrame, cooldown: timedelta = COOLDOWN) -> DataFrame:
    """Emit at most one alert per symbol per ``cooldown``, with a sequence number and the count suppressed before it.

    Suppressed alerts don't extend the cooldown. The state is four integers per symbol. Batches must arrive in
    increasing event-time order, as the main job's do; redelivered alerts are ignored.
    """
    cooldown_micros = max(to_micros(cooldown), 1)

    def throttle(
        key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_alert, quiet_until, notified, suppressed = (
            state.get if state.exists else (_MIN_TIMESTAMP, _MIN_TIMESTAMP, 0, 0)
        )
        new_alerts = pd.concat(
            chunk[chunk["instant"] > last_alert].drop_duplicates("instant")
            for chunk in chunks
        )
        new_alerts = new_alerts.drop_duplicates("instant").sort_values("instant")
        if new_alerts.empty:
            return
        timestamps = new_alerts["instant"].to_numpy()
        emit_indices = []
        while (index := int(timestamps.searchsorted(quiet_until))) < len(timestamps):
            emit_indices.append(index)
            quiet_until = int(timestamps[index]) + cooldown_micros
        boundaries = [-1 - suppressed, *emit_indices]
        state.update(
            (
                int(timestamps[-1]),
                quiet_until,
                notified + len(emit_indices),
                len(timestamps) - 1 - boundaries[-1],
            )
        )
        sequence = notified + 1 + np.arange(len(emit_indices))
        yield new_alerts.iloc[emit_indices].assign(
            sequence=sequence, suppressed_before=np.diff(boundaries) - 1
        )

    return (
        alerts_df.where(isnotnull("symbol") & isnotnull("window_start"))
        .select("symbol", unix_micros("window_start").alias("instant"), "cause")
        .groupBy("symbol")
        .applyInPandasWithState(
            throttle,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("instant", timestamp_micros("instant"))
        .withColumnRenamed("instant", "window_start")
    )


def write_notifications(
    alerts_df: DataFrame,
    path: str,
    run_config: RunConfig,
    cooldown: timedelta = COOLDOWN,
) -> StreamingQuery:
    """Throttle a stream of alerts and append the resulting notifications to a Parquet table exactly once."""
    return start(to_parquet(throttle_alerts(alerts_df, cooldown), path), run_config)
