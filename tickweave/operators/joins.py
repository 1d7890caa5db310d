"""Null-safe and skew-resistant join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
)

from tickweave.session import get_shuffle_partitions

# A million rows with a symbol and a few numeric columns take up tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
_MAX_SALTS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the key columns from ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_on_bar_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``window_start`` and ``symbol`` using null-safe equality, so null symbols match each other."""
    return join_null_safe(left, right, ["window_start", "symbol"], how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a large lookup table that has few rows per key.

    Rows are salted by a hash of ``salt_columns``, and each lookup row is replicated only for the salts that occur
    for its key, so rare keys add no overhead. ``df`` is read twice; ``how`` must be "inner" or "left".
    """
    salted = df.withColumn(
        "_salt", pmod(F.hash(*salt_columns), get_shuffle_partitions(df.sparkSession))
    )
    salts_per_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated = lookup.join(salts_per_key, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def balanced_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``df`` to a narrow lookup table, distributing the work by ``salt_columns`` to avoid key skew.

    Spark's built-in skew handling is based on input size and cannot detect join fan-out. The strategy is chosen
    by counting the lookup, which should be cheap. Up to ``broadcast_rows`` rows, it is broadcast. Otherwise,
    ``df`` is salted and the lookup is replicated for every salt.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if lookup.count() <= broadcast_rows:
        return df.repartition(num_partitions, *salt_columns).join(
            broadcast(lookup), key
        )
    num_salts = min(num_partitions, _MAX_SALTS)
    salted = df.withColumn("_salt", pmod(F.hash(*salt_columns), num_salts)).repartition(
        num_partitions, key, "_salt"
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")
