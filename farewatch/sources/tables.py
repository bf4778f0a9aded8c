"""Readers for the input tables, stored as one Parquet file or folder per table under a common folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farewatch import schemas
from farewatch.rules import DEFAULT_RULES, Rules

TABLE_SCHEMAS = {
    "captures": schemas.CAPTURES_SCHEMA,
    "capture_files": schemas.RAW_FILES_SCHEMA,
    "seller_names": schemas.SELLER_NAMES_SCHEMA,
    "file_ledger": schemas.FILE_LEDGER_SCHEMA,
    "offer_history": schemas.OFFER_HISTORY_SCHEMA,
    "error_history": schemas.ERROR_HISTORY_SCHEMA,
    "upload_manifest": schemas.UPLOAD_MANIFEST_SCHEMA,
    "id_ledger": schemas.ID_LEDGER_SCHEMA,
    "data_files": schemas.RAW_FILES_SCHEMA,
    "remote_tree": schemas.REMOTE_TREE_SCHEMA,
    "report_rows": schemas.REPORT_ROWS_SCHEMA,
}

# The value Spark uses for null in a 'column=value' partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Typical maximum size of a Parquet row group.
_ROW_GROUP_BYTES = 128 * 2**20


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the offer history."""
    return read_table(spark, tables_dir, "offer_history")


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the decoded captures, partitioned so that parsing uses all cores."""
    return repartition_small_scan(read_table(spark, tables_dir, "captures"), "path")


def read_rules(spark: SparkSession, tables_dir: str) -> Rules:
    """Return the default rules with the sellers and airlines from the `seller_names` table."""
    return DEFAULT_RULES.with_sellers(read_table(spark, tables_dir, "seller_names"))


def repartition_small_scan(scan_df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are not shuffled.

    Spark cannot split a row group, and text compresses so well that a single one can take minutes to parse.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    # The JVM already has the size and file list from planning the scan; no file names are transferred to Python.
    size_bytes = int(
        str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    if (
        size_bytes >= cores * _ROW_GROUP_BYTES
        or len(scan_df._jdf.inputFiles()) >= cores
    ):
        return scan_df
    return scan_df.repartition(cores, unique_key)


def read_parquet_folders(
    spark: SparkSession, locations: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    locations = list(locations)
    return (
        spark.read.schema(schema).parquet(*locations)
        if locations
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .selectExpr("row.*")
        .limit(0)
    )
