"""Streaming query over a store initialized from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farewatch.plans.defaults import (
    RUN_ID,
    create_store_with_history,
    create_table_extractor,
)
from farewatch.sources.journal import Journal
from farewatch.sources.workspace import new_work_folder
from farewatch.streaming.health import ErrorFlags


def stream_store_error_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the error flags after streaming the master tables' history and then resuming for one more run."""
    store = create_store_with_history(spark, tables_dir)
    flags = ErrorFlags(Journal(spark, new_work_folder(spark, "flags")))
    flags.follow(store).awaitTermination()
    create_table_extractor(store, tables_dir, outputs=None).run(RUN_ID)
    flags.follow(store).awaitTermination()
    return flags.read()
