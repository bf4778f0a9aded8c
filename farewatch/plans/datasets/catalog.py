"""Catalog of the files in the data folder. Listings have the columns (path, size_bytes, modified_at)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lit, substr

from farewatch.functions.dates import format_local_timestamp
from farewatch.functions.files import (
    FILE_KINDS,
    get_dataset_path,
    get_file_kind,
    name_starts_with,
    size_kb,
)
from farewatch.operators.ordering import with_running_total
from farewatch.rules import LOCAL_ZONE

DATA_FOLDER = "data"


def filter_data_files(
    listing_df: DataFrame,
    folder_name: str = DATA_FOLDER,
    kinds: Sequence[str] = FILE_KINDS,
    prefix: str = "",
) -> DataFrame:
    """Return the files at any depth under the folder that match `kinds` and the name `prefix`, adding `kind`."""
    path = col("path")
    filtered_df = listing_df.where(
        path.startswith(f"{folder_name}/")
        & name_starts_with(get_dataset_path(path), prefix)
    )
    return filtered_df.withColumn("kind", get_file_kind(path, kinds)).where(
        col("kind").isNotNull()
    )


def inventory(
    listing_df: DataFrame,
    folder_name: str = DATA_FOLDER,
    kinds: Sequence[str] = FILE_KINDS,
    prefix: str = "",
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """List the matching files with their local modification time, size and `position` per kind, newest first."""
    files_df = filter_data_files(
        listing_df.select("path", "size_bytes", "modified_at"),
        folder_name,
        kinds,
        prefix,
    )
    return with_running_total(
        files_df, ["kind"], [desc("modified_at"), "path"], lit(1)
    ).select(
        substr("path", lit(len(folder_name) + 2)).alias("relative_path"),
        "kind",
        format_local_timestamp(col("modified_at"), zone).alias("modified_local"),
        size_kb(col("size_bytes")).alias("size_kb"),
        (col("before") + 1).alias("position"),
    )


def schema_drift(inspected_df: DataFrame) -> DataFrame:
    """Count files, rows and nulls per column name and kind in the readable files, and flag type conflicts.

    Accepts `TabularFiles.inspected` or the result of `inspect_contents`.
    """
    columns_df = inspected_df.where(col("error").isNull()).select(
        "path", "n_rows", inline("columns")
    )
    variants_df = columns_df.groupBy(col("name").alias("column_name"), "kind").agg(
        count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_nulls").alias("n_nulls"),
        F.min("path").alias("first_path"),
    )
    return variants_df.withColumn(
        "conflicting", count("*").over(Window.partitionBy("column_name")) > 1
    )
