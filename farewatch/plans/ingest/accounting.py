"""Row counts per run and per file, used to reconcile the stored tables and detect missing or duplicate rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, upper

from farewatch.functions.files import signature
from farewatch.operators.ordering import with_global_row_number
from farewatch.plans.ingest.ledger import get_latest_signatures
from farewatch.plans.store import Store


def run_totals(store: Store) -> DataFrame:
    """Return file, offer and error counts for each run committed by this store, numbered from 1."""
    files = (
        store.file_ledger()
        .where(col("commit_no").isNotNull())
        .select("run_id", "commit_no", "path")
    )
    run_counts = (
        _union_with_master_rows(files, store, "run_id")
        .groupBy("run_id")
        .agg(
            F.min("commit_no").alias("commit_no"),
            count("path").alias("n_files"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
            count("offer").alias("n_offers"),
            count("error").alias("n_errors"),
        )
    )
    numbered = with_global_row_number(
        run_counts.where(col("n_files") > 0), ["commit_no"], "run_no"
    )
    return numbered.select(
        col("run_no").cast("int"),
        "n_files",
        "first_path",
        "last_path",
        "n_offers",
        "n_errors",
    )


def file_totals(store: Store, captures: DataFrame) -> DataFrame:
    """Count up-to-date ledger entries, stored offers and stored errors per uppercased file name in `captures`."""
    is_up_to_date = signature(col("size_bytes"), col("modified_at")).eqNullSafe(
        col("signature")
    )
    listing = captures.select("path", "file_name", "size_bytes", "modified_at")
    files = listing.join(
        get_latest_signatures(store.file_ledger()), "path", "left"
    ).select(upper("file_name").alias("file_name"), is_up_to_date.alias("recorded"))
    file_counts = (
        _union_with_master_rows(files, store, "file_name")
        .groupBy("file_name")
        .agg(
            F.sum(col("recorded").cast("int")).alias("n_files"),
            count("offer").alias("n_offers"),
            count("error").alias("n_errors"),
        )
    )
    return file_counts.where(col("n_files").isNotNull())


def _union_with_master_rows(df: DataFrame, store: Store, key_col: str) -> DataFrame:
    """Union `df` with one row per stored offer and error, marked by an `offer` or `error` flag."""
    offers = store.offers().select(key_col, lit(True).alias("offer"))
    errors = store.errors().select(key_col, lit(True).alias("error"))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [df, offers, errors],
    )
