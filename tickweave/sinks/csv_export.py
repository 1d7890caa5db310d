"""CSV export of the macro table, in a dialect that is compatible with other tools and round-trips losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.sources.schemas import MACRO_TABLE_SCHEMA

# RFC 4180 quoting; whitespace and line breaks within values are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_macro_csv(macro_df: DataFrame, path: str) -> None:
    """Export the macro table to a new directory of CSV files, each with a header."""
    macro_df.select(*MACRO_TABLE_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(path)


def read_macro_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export using the macro table schema."""
    macro_df = (
        spark.read.schema(MACRO_TABLE_SCHEMA)
        .options(mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )
    # The CSV reader converts empty strings to null, but the series ID and name are never null.
    return macro_df.fillna("", ["series_id", "series_name"])
