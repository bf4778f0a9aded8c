"""Helpers to limit Python worker memory, which is allocated in addition to the executor heap."""

import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes of text processed per chunk. Intermediate arrays take roughly 50 times as much memory.
CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks, so each pool would otherwise stay at its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at about one chunk, unless already configured, and return `df` unchanged.

    The JVM and Python each hold several copies of a batch, which defaults to 64 MB. The setting does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, str(CHUNK_BYTES * 7 // 8))
    return df
