"""Input table readers. Each table is stored in the data directory as ``NAME.parquet``, a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickweave import files
from tickweave.session import configure_session
from tickweave.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file or directory. Without a rate limit, all pending files form one micro-batch."""
    if files.is_file(spark, path):
        # The file stream source only accepts directories and glob patterns, so turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_existing(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet data from the paths that exist, returning an empty DataFrame if none do."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return empty_dataframe(spark, schema)
    return (
        configure_session(spark)
        .read.schema(schema)
        .options(**options)
        .parquet(*existing_paths)
        .select(*schema.names)
    )
