"""Detect new and changed files by comparing their metadata with the ledger of processed files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farewatch.functions.files import signature
from farewatch.operators.latest import keep_last
from farewatch.plans.store import FILE_LOG_ORDER, Store
from farewatch.schemas import FILE_LEDGER_SCHEMA


def get_latest_signatures(ledger: DataFrame) -> DataFrame:
    """Return the latest (path, signature, run_id) for each path in the ledger."""
    order_cols = [name for name in FILE_LOG_ORDER if name in ledger.columns]
    return keep_last(ledger, ["path"], order_cols).select(*FILE_LEDGER_SCHEMA.names)


def with_signature(listing: DataFrame) -> DataFrame:
    """Add a `signature` column computed from each file's size and modification time."""
    return listing.withColumn(
        "signature", signature(col("size_bytes"), col("modified_at"))
    )


def find_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files whose `signature` differs from their latest ledger entry, added as `previous_signature`."""
    previous = get_latest_signatures(ledger).select(
        "path", col("signature").alias("previous_signature")
    )
    return (
        with_signature(listing)
        .join(previous, "path", "left")
        .where(~col("signature").eqNullSafe(col("previous_signature")))
        .withColumn(
            "reason",
            when(col("previous_signature").isNull(), "new").otherwise("changed"),
        )
    )


def mark_processed(store: Store, listing: DataFrame, run_id: str) -> None:
    """Upsert the listed files' signatures without extracting them. Only new and changed paths are written."""
    with store.master.begin(run_id) as draft:
        store.record_files(
            draft, run_id, find_pending_files(listing, store.file_ledger())
        )
