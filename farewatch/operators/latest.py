"""Deduplication that keeps the latest rows per key. Keys are compared with exact, null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from farewatch.functions.columns import column
from farewatch.operators.skew import LookupTable


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by `order`.

    Using an aggregation reduces each task to one candidate per key before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = max_by(struct(*map(column, value_cols)), struct(*order)).alias("_last")
    deduplicated_df = rows.groupBy(*map(column, keys)).agg(last_row)
    return deduplicated_df.select(*map(column, keys), "_last.*").select(
        *map(column, rows.columns)
    )


def keep_latest_version(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows that have the highest `version_col` value for their key.

    Only keys with multiple versions are joined back, which avoids shuffling the rows when such keys are few.
    Spark uses sort-based aggregation for non-numeric versions, so the (key, version) pairs are deduplicated first.
    """
    versions_df = rows.select(*keys, version_col).distinct()
    version_ranges_df = versions_df.groupBy(*keys).agg(
        F.min(version_col).alias("_oldest"), F.max(version_col).alias("_latest")
    )
    latest_version_lookup = LookupTable(
        version_ranges_df.where(col("_oldest") != col("_latest")).drop("_oldest"), keys
    )
    joined_df = latest_version_lookup.join(rows, "left")
    return joined_df.where(
        col("_latest").isNull() | (col(version_col) == col("_latest"))
    ).drop("_latest")
