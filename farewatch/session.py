"""SparkSession setup and configuration tuned for the library's jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Limit memory use: the JVM and a Python worker each hold several copies of an Arrow batch (64 MB by default).
    "spark.sql.execution.arrow.maxBytesPerBatch": "1792k",
    # Recording a Python call site for every column operation makes building expressions several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches repeat the same query plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return parallelism settings for a single machine. Spark's defaults assume a cluster."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
    }


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on the cluster the job was submitted to, or in local mode with `cores` threads.

    Any other session also works, since results do not depend on these settings.
    """
    conf = {**SETTINGS, **(local_settings(cores) if cores else {}), **(settings or {})}
    return SparkSession.builder.appName("farewatch").config(map=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within the block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps the cluster utilized while straggler tasks finish. All actions complete before any error is raised.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
