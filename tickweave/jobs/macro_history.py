"""Maintain the table of current macro values from refetched and revised series histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators.macro import get_current_values, merge_current_values
from tickweave.sinks.tables import SnapshotTable
from tickweave.sources.schemas import DATE, DOUBLE, INSTANT, TEXT, schema

_STORAGE_SCHEMA = schema(
    series_id=TEXT, date=DATE, value=DOUBLE, first_seen=INSTANT, last_seen=INSTANT
)


@dataclass(frozen=True)
class MacroHistory:
    """Table with one row per series and period. Fetches contain full histories, so an upsert rewrites the table."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        return SnapshotTable(self.path, _STORAGE_SCHEMA).read(spark)

    def upsert(self, observations: DataFrame) -> None:
        """Insert new periods and update revised ones. Invalid observations never delete existing values."""
        merged = merge_current_values(
            self.read(observations.sparkSession), get_current_values(observations)
        )
        SnapshotTable(self.path, _STORAGE_SCHEMA).write(merged)
