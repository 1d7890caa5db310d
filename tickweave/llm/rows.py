"""Helpers for adding columns to a DataFrame with an arbitrary schema, without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add working columns, which then cannot collide with the input columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `pack_row`. The given columns overwrite those with the same name, or are appended."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, overwriting any with the same names.

    The ``explode`` blocks predicate pushdown, which would otherwise cause the struct to be evaluated twice.
    """
    packed = pack_row(rows, fields=explode(array(struct)))
    return unpack_row(
        packed,
        **{
            name: col("fields")[name] for name in packed.schema["fields"].dataType.names
        },
    )
