"""Reports on the data folder and untyped sheets, computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farewatch.functions.files import name_starts_with
from farewatch.operators.inference import (
    list_converted_cells,
    profile_columns,
    cast_text_columns,
    text_column_variants,
)
from farewatch.plans.datasets.catalog import filter_data_files, inventory, schema_drift
from farewatch.plans.datasets.mirror import build_mirror_plan, sync_mirror
from farewatch.plans.defaults import RUN_ID
from farewatch.schemas import REPORT_CELL_COLUMNS
from farewatch.sources.inspection import inspect_contents
from farewatch.sources.journal import Journal
from farewatch.sources.tables import read_table, repartition_small_scan
from farewatch.sources.workspace import new_work_folder, write_and_read

SEARCH_TEXT = " Ofertas "


def file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the data folder inventory, flagging files whose names match the run file prefix.

    Files of each kind are ranked newest first, which makes a stalled feed easy to spot.
    """
    files_df = inventory(read_table(spark, tables_dir, "data_files"))
    return files_df.withColumn(
        "name_matches", name_starts_with(col("relative_path"), SEARCH_TEXT)
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the columns and data types found across the Parquet files.

    Run this before a merge to see which columns would be widened or cast to string.
    """
    files_df = filter_data_files(
        repartition_small_scan(read_table(spark, tables_dir, "data_files"), "path"),
        kinds=["parquet"],
    )
    return schema_drift(inspect_contents(files_df))


def sync_data_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of remote data files to fetch, and return each file's sync state.

    File sizes are compared to avoid downloading files that are already present locally.
    """
    plan_df = build_mirror_plan(
        read_table(spark, tables_dir, "remote_tree"),
        read_table(spark, tables_dir, "data_files"),
    )
    return sync_mirror(
        Journal(spark, new_work_folder(spark, "mirror")), plan_df, RUN_ID
    )


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the type and role of each sheet column from its values.

    The counts explain each result, e.g. when a few non-numeric values prevent a column from being a measure.
    """
    df = repartition_small_scan(read_table(spark, tables_dir, "report_rows"), "row_id")
    return profile_columns(df, text_column_variants(REPORT_CELL_COLUMNS)).drop(
        "n_whole"
    )


def promote_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sheets as a typed table. Its schema depends on the data, so return one row per converted cell."""
    df = repartition_small_scan(read_table(spark, tables_dir, "report_rows"), "row_id")
    typed_df = write_and_read(
        cast_text_columns(df, REPORT_CELL_COLUMNS), new_work_folder(spark, "typed")
    )
    return list_converted_cells(typed_df, "row_id", REPORT_CELL_COLUMNS)
