"""Row numbers, running totals and ranks that avoid moving a whole table or hot key into a single partition."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nanvl, spark_partition_id
from pyspark.sql.types import DoubleType, FloatType

from farewatch.functions.columns import column
from farewatch.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_skew_aware,
    join_null_safe,
)
from farewatch.sources.workspace import materialize

# Spark pads part file numbers to five digits; beyond that, file name order no longer matches partition order.
_MAX_SORTED_FILES = 100_000

_FILE = "_metadata.file_name"
_INDEX = "_metadata.row_index"


def asc_nulls_last_keys(df: DataFrame, col_names: Sequence[str]) -> list[Column]:
    """Return ascending sort keys for the given columns, with nulls and NaNs last."""

    def sort_key(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
        return nanvl(column(name), lit(None)) if is_float else column(name)

    return [sort_key(name).asc_nulls_last() for name in col_names]


def sort_for_writing(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort so that reading the output files in name order returns the rows in `order`."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_SORTED_FILES
    ):
        return df.orderBy(*order)
    return df.repartitionByRange(_MAX_SORTED_FILES, *order).sortWithinPartitions(*order)


def with_stored_row_number(
    scan_df: DataFrame, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number to a scan of a single Parquet directory, ordered by file name and row index."""
    start_positions = _get_file_start_positions(scan_df)
    offsets_df = scan_df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(start_positions.keys(), pa.string()),
                "_first": pa.array(start_positions.values(), pa.int64()),
            }
        )
    )
    indexed_df = scan_df.select(
        "*", col(_FILE).alias("_file"), col(_INDEX).alias("_index")
    )
    row_number = (col("_first") + col("_index")).alias(output_col)
    return indexed_df.join(broadcast(offsets_df), "_file").select(
        *map(column, scan_df.columns), row_number
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number following `order`, which should have no ties."""
    return with_stored_row_number(
        materialize(sort_for_writing(df, order), "sorted"), output_col
    )


def limit_sorted_rows(
    df: DataFrame, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows by `order` from a materialized table. Spark's `limit` would run in a single task."""
    sorted_df = materialize(sort_for_writing(df, order), "sorted")
    included_files = (
        (file, start)
        for file, start in _get_file_start_positions(sorted_df).items()
        if start <= n
    )
    last_file, last_file_start = max(included_files, default=("", 1))
    return sorted_df.where(
        (col(_FILE) < last_file)
        | (col(_FILE) == last_file) & (col(_INDEX) <= n - last_file_start)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `before`, the sum of the integer `weight` over a group's preceding rows, and `total`, the whole group's sum.

    `order` must have no ties within a group. Regular keys use a single window; hot keys are range-partitioned
    and summed per partition. With no `keys`, the whole table is treated as one hot group.
    """
    if not keys:
        return _running_total_by_range_partition(df, keys, order, weight)
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return _running_total_by_window(df, keys, order, weight)
    regular_df = _running_total_by_window(
        df.where(~hot_keys.matches()), keys, order, weight
    )
    return regular_df.unionByName(
        _running_total_by_range_partition(
            df.where(hot_keys.matches()), keys, order, weight
        )
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's ascending rank by `value_col` within its group, as in SQL RANK. Rows with a null value are dropped."""
    df = df.where(col(value_col).isNotNull())
    hot_keys = find_hot_keys(df, keys)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(value_col)).cast("bigint")
    if not hot_keys:
        return df.withColumn(output_col, rank)
    hot_df = df.where(hot_keys.matches())
    ranks_df = _running_total_by_range_partition(
        hot_df.groupBy(*keys, value_col).count(), keys, [value_col], col("count")
    )
    ranks_df = ranks_df.select(*keys, value_col, (col("before") + 1).alias(output_col))
    regular_df = df.where(~hot_keys.matches()).withColumn(output_col, rank)
    return regular_df.unionByName(
        join_skew_aware(hot_df, ranks_df, [*keys, value_col], hot=hot_keys)
    )


def _get_file_start_positions(scan_df: DataFrame) -> dict[str, int]:
    """Map each file to the position of its first row. Collecting is safe, as there is one file per writer partition."""
    row_counts = dict(sorted(scan_df.groupBy(_FILE).count().collect()))
    return dict(zip(row_counts, accumulate(row_counts.values(), initial=1)))


def _running_total_by_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "before": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
        }
    )


def _running_total_by_range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Compute running totals for a small number of arbitrarily large groups.

    Range boundaries are sampled, so each row's partition ID is materialized to keep it consistent across both uses.
    The collected subtotals have at most one row per partition plus one per group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    subtotals = (
        partitioned_df.groupBy("_range", *keys)
        .agg(F.sum(weight).alias("_weight"))
        .toArrow()
        .sort_by("_range")
    )
    totals = Counter()
    group_keys = []
    prefix_sums = []
    for subtotal in subtotals.to_pylist():
        group_key = tuple(subtotal[key] for key in keys)
        group_keys.append(group_key)
        prefix_sums.append(totals[group_key])
        totals[group_key] += subtotal["_weight"]
    offsets_df = df.sparkSession.createDataFrame(
        subtotals.drop_columns("_weight")
        .append_column("_carried", pa.array(prefix_sums, pa.int64()))
        .append_column(
            "_total",
            pa.array([totals[group_key] for group_key in group_keys], pa.int64()),
        )
    )
    local_totals_df = _running_total_by_window(
        partitioned_df, ["_range", *keys], order, weight
    )
    return (
        join_null_safe(local_totals_df, broadcast(offsets_df), ["_range", *keys])
        .withColumns(
            {"before": col("before") + col("_carried"), "total": col("_total")}
        )
        .drop("_range", "_carried", "_total")
    )
