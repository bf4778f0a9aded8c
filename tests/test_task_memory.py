"""Test that task memory stays bounded as the number of input rows or files grows."""

import numpy as np

from farewatch.schemas import DATE, TEXT, table
from farewatch.session import temporary_settings
from farewatch.sources.folders import Folder
from farewatch.sources.journal import Journal
from farewatch.sources.upserts import DatePartitionedTable
from tests.prints import parquet_bytes, write_files
from tests.task_metrics import assert_bounded_write_memory
from tests.test_storage_faults import read_all


def test_small_csv_scan_partition_count_is_bounded_by_parallelism(spark, tmp_path):
    write_files(tmp_path / "data", {f"{i}.csv": b"a,b\n1,2\n" for i in range(800)})
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        rows = (
            read_all(spark, Folder.at(spark, str(tmp_path / "data"))).rows().collect()
        )
    # The upper bits of the row ID encode the scan partition ID.
    partition_ids = {row["_row"] >> 33 for row in rows}
    assert (
        len(rows) == 800
        and len(partition_ids) <= 2 * spark.sparkContext.defaultParallelism
    )


def test_scan_spreads_large_files_across_tasks_when_file_sizes_are_skewed(
    spark, tmp_path
):
    large_file, small_file = (
        parquet_bytes({"x": np.random.default_rng(1).random(n_rows)})
        for n_rows in (100_000, 1)
    )
    write_files(
        tmp_path / "data",
        {f"{i}.parquet": large_file if i < 6 else small_file for i in range(306)},
    )
    df = read_all(spark, Folder.at(spark, str(tmp_path / "data"))).rows()
    # Each scan task wrote its own file, so row counts per file equal row counts per task.
    rows_per_task = [
        n_rows
        for _, n_rows in df.selectExpr("input_file_name() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 600_300 and max(rows_per_task) < 250_000


def test_merge_writes_date_partitions_with_bounded_memory(spark, tmp_path):
    weekly_table = DatePartitionedTable(
        Journal(spark, tmp_path / "journal"), "days", table(day=DATE, text=TEXT), "day"
    )

    def merge(df):
        weekly_table.merge(
            "all",
            df.selectExpr("date_from_unix_date(id % 20) AS day", "text"),
            lambda old, new: new,
        )

    assert_bounded_write_memory(spark, tmp_path, merge)
    assert weekly_table.read().count() == 150_000


def test_merge_with_many_date_partitions_writes_one_file_per_partition(spark, tmp_path):
    daily_table = DatePartitionedTable(
        Journal(spark, tmp_path), "days", table(day=DATE), "day", period_days=1
    )
    df = spark.range(160, numPartitions=4).selectExpr(
        "date_from_unix_date(id % 40) AS day"
    )
    daily_table.merge("all", df, lambda old, new: new)
    assert (daily_table.read().count(), len(daily_table.read().inputFiles())) == (
        160,
        40,
    )
