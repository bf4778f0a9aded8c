"""Helpers for measuring task execution memory from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def make_wide_rows(spark: SparkSession, n_rows: int) -> DataFrame:
    """Build a single-partition DataFrame with an `id` column and a 1,000-byte `text` column."""
    return spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "repeat(string(id % 10), 1000) AS text"
    )


def measure_peak_task_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run `action` and return its tasks' maximum peak execution memory. Creates `log_dir` for the event log."""
    log_dir.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        spark_context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def assert_bounded_write_memory(
    spark: SparkSession, log_dir: Path, write: Callable[[DataFrame], object]
) -> None:
    """Assert that writing 150 MB of `make_wide_rows` data takes at most 1 MiB more task memory than 100 rows."""
    small_peak_bytes = measure_peak_task_bytes(
        spark, log_dir / "few", lambda: write(make_wide_rows(spark, 100))
    )
    large_peak_bytes = measure_peak_task_bytes(
        spark, log_dir / "many", lambda: write(make_wide_rows(spark, 150_000))
    )
    assert large_peak_bytes <= small_peak_bytes + 2**20
