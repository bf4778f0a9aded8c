"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farewatch.session import temporary_settings
from farewatch.sources.location import Location

# Maximum number of Parquet files a task may have open at once, since each has its own buffers.
MAX_OPEN_FILES = 32

# The folders allocated by `new_scratch_folder` inside the innermost `scratch_space` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a local session may do without the setting. It gets a temporary folder that lasts as long as the process.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="farewatch-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under a per-application parent folder, which can be expired once the application ends."""
    return f"{get_checkpoint_dir(spark)}/farewatch-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate tables, which is deleted when the enclosing `scratch_space` block exits."""
    folder = new_work_folder(spark, prefix)
    _scratch_folders.get([]).append(folder)
    return folder


def write_and_read(df: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_partitioned(
    df: DataFrame, partition_column: str, max_partitions: int, location: str
) -> None:
    """Write a new Parquet table partitioned by `partition_column`, which has at most `max_partitions` distinct values.

    By default, each task sorts all its rows by that column, and uncompressed they take about 30 times their stored
    size. Here each task streams rows to one open file per partition. With too many partitions, rows are shuffled first.
    """
    if max_partitions > MAX_OPEN_FILES:
        df = df.hint("rebalance", partition_column)
    # Spark falls back to sorting as soon as the number of open files reaches this setting.
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)},
    ):
        df.write.partitionBy(partition_column).parquet(location)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute the DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage, freezes the result of sampling or of listing a changing folder, and gives the
    optimizer accurate size statistics for choosing a join strategy. Inside a `scratch_space` block, the table
    is deleted when the block exits.
    """
    return write_and_read(df, new_scratch_folder(df.sparkSession, prefix))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in the block on exit, so that a long-running job does not fill the disk.

    Only scratch folders created inside the block are removed. Any data needed afterwards
    must be written elsewhere.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for location in (Location(spark, folder) for folder in folders):
            location.file_system.delete(location.path, True)
