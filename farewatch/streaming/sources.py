"""Streaming sources: a Parquet file source and a tick source for polling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores files that are more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, reading at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return (
        reader.option("maxFilesPerTrigger", max_files)
        if max_files and max_files > 0
        else reader
    ).parquet(location)


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that compare a directory with their ledger.

    Spark's file source would skip empty files, names that start with '_' or '.', and rewritten files.
    """
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
