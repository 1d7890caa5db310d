"""Daily aggregates, snapshots and revision history for macroeconomic series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    map_from_entries,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    window,
    xxhash64,
)

from tickweave.functions.aggregates import first_row, last_row
from tickweave.functions.numbers import is_finite, shortest_text
from tickweave.functions.times import (
    DAY,
    HOUR,
    to_interval_string,
    shift,
    window_index,
    window_start,
)
from tickweave.operators.blocks import with_running_aggregate
from tickweave.operators.windows import aggregate_by_window, window_bounds
from tickweave.session import get_shuffle_partitions
from tickweave.settings import SettingsError

# Skew detection counts observations per hash bucket of (series_id, date). A bucket is skewed if it exceeds twice the
# mean bucket size (1/8 of an average shuffle partition), unless it is small enough for any task to sort cheaply.
_BUCKETS_PER_PARTITION, _FEW_READINGS = 16, 4096


def value_column(pick: str) -> str:
    """Return the `aggregate_macro_daily` column name for the value of the ``earliest`` or ``latest`` period."""
    if pick not in ("earliest", "latest"):
        raise SettingsError(f"pick must be earliest or latest, not {pick!r}")
    return "macro_value" if pick == "earliest" else "latest_value"


def _daily_values(time: str) -> dict[str, Column]:
    order_cols = ("date", time, "value")
    has_value = is_finite("value")
    return {
        "macro_value": first_row(*order_cols, where=has_value)["value"],
        "latest_value": last_row(*order_cols, where=has_value)["value"],
    }


def aggregate_macro_daily(
    observations: DataFrame, width: timedelta = DAY, time: str = "ingestion_time"
) -> DataFrame:
    """Aggregate observations to one row per series and ingestion day.

    Every fetch returns the series' history again, so each day contains many periods. ``macro_value`` is the
    value of the earliest period and ``latest_value`` is the value of the most recent one.
    """
    with_series_id = observations.where(isnotnull("series_id"))
    aggregates = {**_daily_values(time), "observation_count": count("*")}
    return aggregate_by_window(with_series_id, time, width, ["series_id"], **aggregates)


def snapshot_aggregates(value_col: str = "macro_value") -> list[Column]:
    """Return aggregate expressions for a JSON snapshot and its series count.

    Expects one input row per series. The snapshot maps series ids to values as strings, sorted by key.
    """
    entries = sort_array(
        collect_list(struct("series_id", shortest_text(col(value_col))))
    )
    return [
        to_json(map_from_entries(entries)).alias("macro_snapshot"),
        count("*").alias("series_count"),
    ]


def macro_snapshots(
    observations: DataFrame,
    width: timedelta = DAY,
    time: str = "ingestion_time",
    pick: str = "earliest",
) -> DataFrame:
    """Build one snapshot per ingestion day from the series fetched that day, without forward filling.

    In streaming queries, the two aggregations are chained on the same window. ``pick="latest"`` reports each
    series' most recent period instead of its earliest.
    """
    return (
        observations.where(isnotnull("series_id"))
        .groupBy(window(time, to_interval_string(width)), "series_id")
        .agg(_daily_values(time)[value_column(pick)].alias("macro_value"))
        .groupBy("window")
        .agg(*snapshot_aggregates())
        .select(*window_bounds(), "macro_snapshot", "series_count")
    )


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null series id, date and ingestion time, and a finite value."""
    has_required_fields = (
        isnotnull("series_id") & isnotnull("date") & isnotnull("ingestion_time")
    )
    valid = observations.where(has_required_fields & is_finite("value"))
    return valid.select("series_id", "date", "ingestion_time", "value")


def merge_current_values(*tables: DataFrame) -> DataFrame:
    """Merge `get_current_values` results into one table. The merge is order-independent and idempotent."""
    merged, *others = tables
    for other in others:
        merged = merged.unionByName(other)
    return merged.groupBy("series_id", "date").agg(
        last_row("last_seen", "value")["value"].alias("value"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def get_current_values(observations: DataFrame) -> DataFrame:
    """Return the latest value and the first and last ingestion times for each series and period.

    Ties on ingestion time are broken by the largest value.
    """
    seen_cols = [
        col("ingestion_time").alias(name) for name in ("first_seen", "last_seen")
    ]
    return merge_current_values(
        filter_valid_observations(observations).select(
            "series_id", "date", "value", *seen_cols
        )
    )


def compute_period_changes(observations: DataFrame) -> DataFrame:
    """Compute the period-over-period change in each series' current values, regardless of its frequency."""
    series_window = Window.partitionBy("series_id").orderBy("date")
    previous_value = lag("value").over(series_window)
    change = col("value") - previous_value
    return get_current_values(observations).select(
        "series_id",
        "date",
        "value",
        lag("date").over(series_window).alias("previous_date"),
        change.alias("change"),
        try_divide(100 * change, F.abs(previous_value)).alias("pct_change"),
    )


def _find_changes_within_hours(observations: DataFrame) -> DataFrame:
    """Return each period's first fetch per ``hour`` (``step`` 0) and any value changes later in that hour."""
    hour_window = Window.partitionBy("series_id", "date", "hour").orderBy("valid_from")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_valid_observations(observations)
        .groupBy("series_id", "date", col("ingestion_time").alias("valid_from"))
        .agg(F.max("value").alias("value"))
        .withColumn("hour", window_index("valid_from", HOUR))
        .withColumn("previous", lag("value").over(hour_window))
        .where(~col("value").eqNullSafe(col("previous")))
        .withColumns(
            {
                "step": row_number().over(hour_window) - 1,
                "next_change": lead("valid_from").over(hour_window),
                "changes": count("*").over(full_hour_window) - 1,
                "last_value": last("value").over(full_hour_window),
            }
        )
    )


def _find_revisions_by_hour(observations: DataFrame) -> DataFrame:
    """Find revisions in hourly partitions, so the window over a period's full history has only one row per hour."""
    changes = _find_changes_within_hours(observations)
    join_keys = ["series_id", "date", "hour"]
    period_window = Window.partitionBy("series_id", "date").orderBy("hour")
    later_hours_window = period_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_new = ~col("value").eqNullSafe(col("previous"))
    first_change = when(is_new, col("valid_from")).otherwise(col("next_change"))
    hour_starts = (
        changes.where(col("step") == 0)
        .withColumn("previous", lag("last_value").over(period_window))
        .withColumn(
            "first_version",
            F.sum(is_new.cast("int") + col("changes")).over(period_window)
            - col("changes"),
        )
        .withColumn("later_change", F.min(first_change).over(later_hours_window))
    )
    intra_hour_changes = changes.where(col("step") > 0).join(
        hour_starts.where(col("changes") > 0).select(
            *join_keys, "first_version", "later_change"
        ),
        join_keys,
    )
    return (
        hour_starts.where(is_new)
        .unionByName(intra_hour_changes)
        .select(
            "series_id",
            "date",
            (col("first_version") + col("step")).cast("int").alias("version"),
            "value",
            "valid_from",
            coalesce("next_change", "later_change").alias("valid_to"),
            (col("value") - col("previous")).alias("change"),
        )
    )


def _find_revisions_by_period(observations: DataFrame) -> DataFrame:
    """Find revisions over each period's full history. All steps share one window, so one shuffle and sort suffice."""
    history_window = Window.partitionBy("series_id", "date").orderBy(
        "ingestion_time", desc("value")
    )

    def differs_from_previous(col_name: str) -> Column:
        return ~col(col_name).eqNullSafe(lag(col_name).over(history_window))

    return (
        filter_valid_observations(observations)
        .withColumn("is_greatest_of_instant", differs_from_previous("ingestion_time"))
        .where("is_greatest_of_instant")
        .withColumn("is_new", differs_from_previous("value"))
        .where("is_new")
        .select(
            "series_id",
            "date",
            row_number().over(history_window).alias("version"),
            "value",
            col("ingestion_time").alias("valid_from"),
            lead("ingestion_time").over(history_window).alias("valid_to"),
            (col("value") - lag("value").over(history_window)).alias("change"),
        )
    )


def _is_skewed_period(observations: DataFrame) -> Column:
    """Return a predicate for periods large enough to cause straggler tasks, plus any in the same hash bucket."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(
        observations.sparkSession
    )
    bucket = pmod(xxhash64("series_id", "date"), num_buckets)
    bucket_sizes = dict(
        filter_valid_observations(observations).groupBy(bucket).count().collect()
    )
    skew_threshold = max(2 * sum(bucket_sizes.values()) / num_buckets, _FEW_READINGS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def find_revisions(observations: DataFrame) -> DataFrame:
    """Return one row per version of a period's value, where a version is a run of fetches with the same value.

    Observations are counted first to detect skew. Only skewed periods are partitioned by hour, since that
    takes several shuffles.
    """
    is_skewed = _is_skewed_period(observations)
    unskewed_revisions = _find_revisions_by_period(observations.where(~is_skewed))
    return unskewed_revisions.unionByName(
        _find_revisions_by_hour(observations.where(is_skewed))
    )


def get_values_as_of(
    cutoffs: DataFrame, observations: DataFrame, catalog: DataFrame, step: timedelta
) -> DataFrame:
    """Return the point-in-time value of each catalog series strictly before each distinct ``cutoff``.

    ``observation_date`` and ``macro_value`` come from the latest observation of the most recent period, and are
    null if there is none. Cutoffs must be multiples of ``step``, since observations are pre-aggregated to it.
    """
    series = catalog.select("series_id", "list_order")
    latest_per_step = (
        filter_valid_observations(observations)
        .join(series, "series_id")
        .groupBy(
            *series.columns,
            shift(window_start("ingestion_time", step), step).alias("cutoff"),
        )
        .agg(last_row("date", "ingestion_time", "value").alias("reading"))
    )
    # The catalog is a short configuration list, so it fits in one array. The result has a row for each entry.
    series_array = series.agg(collect_list(struct(*series.columns))).scalar()
    lookups = cutoffs.select("cutoff").distinct().withColumn("listed", series_array)
    timeline = lookups.select("cutoff", inline("listed")).unionByName(
        latest_per_step, allowMissingColumns=True
    )
    block = window_index("cutoff", 1024 * step)
    forward_filled = with_running_aggregate(
        timeline, ["series_id"], "cutoff", block, F.max, "reading", "known"
    )
    return forward_filled.where(isnull("reading")).select(
        "cutoff",
        *series.columns,
        col("known.date").alias("observation_date"),
        col("known.value").alias("macro_value"),
    )
