"""Collector queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farewatch.plans.collect.collector import collect
from farewatch.plans.collect.uploads import daily_pull_metrics, ingest_lag
from farewatch.plans.defaults import RUN_ID, WATCH, create_store
from farewatch.sources.tables import read_table


def collect_new_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector against the given id ledger and return the persisted fetch list.

    The list gives the fetch order and local file name of each upload that has not been fetched yet.
    """
    store = create_store(spark, tables_dir, id_ledger="id_ledger")
    return collect(
        store, read_table(spark, tables_dir, "upload_manifest"), WATCH, RUN_ID
    ).fetch_list


def pull_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily counts of listed, matching and unfetched uploads.

    A day with many listed uploads but few matches suggests that bots are uploading to the wrong location.
    """
    manifest_df, id_ledger_df = (
        read_table(spark, tables_dir, name) for name in ("upload_manifest", "id_ledger")
    )
    return daily_pull_metrics(manifest_df, id_ledger_df, WATCH)


def upload_to_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each upload to the first extractor run that follows it.

    The result shows how stale offers are at ingestion, and which fetched files were never extracted.
    """
    input_dfs = (
        read_table(spark, tables_dir, name)
        for name in ("upload_manifest", "id_ledger", "file_ledger")
    )
    return ingest_lag(*input_dfs, WATCH)
