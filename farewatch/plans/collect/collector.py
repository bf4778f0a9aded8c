"""Runs the collector from an upload manifest or from the fetch queue."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType

from farewatch.operators.membership import bloom_prefilter
from farewatch.operators.skew import HotKeys, find_hot_keys, join_skew_aware
from farewatch.plans.collect.uploads import (
    Watch,
    with_fetch_order,
    filter_unfetched_uploads,
    with_kept_flag,
)
from farewatch.plans.store import QUEUED_UPLOAD_SCHEMA, UPLOAD_SCHEMA, Store
from farewatch.schemas import TEXT, table
from farewatch.session import run_concurrently
from farewatch.sources.folders import (
    FILES_PER_TASK,
    Folder,
    TransferFn,
    attempt,
    copy_file,
    transfer_files,
)
from farewatch.sources.workspace import materialize

log = logging.getLogger(__name__)

# Up to this rank, Spark's window group limit lets each task drop a name's remaining uploads before the shuffle.
MAX_ATTEMPTS_PER_PASS = 1000


@dataclass(frozen=True)
class CollectReport:
    """Result of a collector run: the counts of matching manifest rows and new uploads, and the persisted fetch list."""

    n_found: int
    n_new: int
    fetch_list: DataFrame


class FetchFailed(RuntimeError):
    """Raised when some uploads fail to fetch. Completed ones are in the ledger, and the next run retries the rest."""


def copy_by_id(remote: Folder, inbox: Folder) -> TransferFn:
    """Return a fetch function for a folder or bucket that stores uploads by id. Superseded uploads are skipped."""

    def fetch(upload: dict) -> None:
        if upload["kept"]:
            copy_file(
                remote,
                f"{remote.name}/{upload['file_id']}",
                inbox,
                f"{inbox.name}/{upload['local_name']}",
            )

    return fetch


def collect(
    store: Store,
    manifest_df: DataFrame,
    watch_config: Watch,
    run_id: str,
    fetch_fn: TransferFn | None = None,
) -> CollectReport:
    """Write the list of new uploads, fetch them, and record their ids in the ledger.

    `fetch_fn` runs on the executors, once per row of the fetch list. If it is omitted, an external process is
    expected to transfer the listed files. Nothing is written when there are no new uploads.
    """
    draft = store.uploads.begin(run_id)
    matched_df = manifest_df.where(watch_config.matches())
    unfetched_df = filter_unfetched_uploads(
        manifest_df, store.id_ledger(), watch_config
    )
    n_found, ordered_df = run_concurrently(
        store.spark, [matched_df.count, lambda: with_fetch_order(unfetched_df)]
    )
    n_new = ordered_df.count()
    fetch_list_df = with_kept_flag(ordered_df)
    log.info("Collector run %s: %d found, %d new", run_id, n_found, n_new)
    if not n_new:
        return CollectReport(n_found, n_new, fetch_list_df)

    n_failed = 0
    with draft:
        completed_df = fetch_list_df = draft.append("fetch_list", fetch_list_df)
        if fetch_fn:
            attempts_df = transfer_files(fetch_list_df, fetch_fn)
            n_failed = draft.append(
                "fetch_failures", attempts_df.where(col("error").isNotNull())
            ).count()
            completed_df = (
                _uploads_before_first_failure(attempts_df)
                if n_failed
                else fetch_list_df
            )
        store.record_uploads(draft, run_id, completed_df)
    store.tidy(draft)
    if n_failed:
        raise FetchFailed(
            f"{n_failed} of {n_new} uploads failed; see {draft.location('fetch_failures')}"
        )
    return CollectReport(n_found, n_new, fetch_list_df)


def upload_sort_key() -> Column:
    """Return the sort key that orders uploads by creation time, with file id as the tiebreaker."""
    return struct("created_at", "file_id")


def fetch_queued(
    store: Store,
    run_id: str,
    fetch_fn: TransferFn,
    tries_per_pass: int = MAX_ATTEMPTS_PER_PASS,
) -> int:
    """Fetch the pending uploads in the queue and return the number of failures.

    Uploads with the same name are tried newest first until one succeeds, and skipped if the inbox has a newer one.
    An id is recorded in the ledger once that upload, or a newer one with the same name, has been fetched. The rest
    stay queued, with their errors in the `queue_failures` table. Runs are incremental: each reads only those
    failures and the rows added to the queue and ledger since the previous run.
    """
    draft = store.uploads.begin(run_id)
    new_df, ledger_df = store.uploads_after(draft.facts.get("queued", 0), draft.earlier)
    queued_df = new_df.union(
        store.uploads.read("queue_failures", QUEUED_UPLOAD_SCHEMA, draft.earlier)
    )
    if queued_df.isEmpty():
        return 0
    unrecorded_df = queued_df.distinct().join(
        bloom_prefilter(ledger_df, queued_df, "file_id"), "file_id", "left_anti"
    )
    inbox_df = bloom_prefilter(ledger_df.where("kept"), queued_df, "local_name")
    hot_keys = find_hot_keys(queued_df, ["local_name"])
    pending_df = materialize(
        mark_superseded(unrecorded_df, inbox_df, hot_keys), "waiting"
    )
    attempts_df = _fetch_latest(
        pending_df.where("NOT superseded"), fetch_fn, tries_per_pass
    )
    fetched_df = attempts_df.where("error IS NULL")
    superseded_df = (
        mark_superseded(pending_df, fetched_df, hot_keys)
        .where("superseded")
        .withColumn("kept", lit(False))
    )
    with draft:
        draft.facts["queued"] = draft.entry.number
        write_failures = partial(
            draft.overwrite,
            "queue_failures",
            attempts_df.where("error IS NOT NULL").drop("kept"),
        )
        update_ledger = partial(
            store.record_uploads,
            draft,
            run_id,
            fetched_df.unionByName(superseded_df, allowMissingColumns=True),
        )
        n_failed = run_concurrently(store.spark, [write_failures, update_ledger])[
            0
        ].count()
    store.tidy(draft)
    if n_failed:
        log.warning(
            "%d upload(s) failed and stay queued; see %s",
            n_failed,
            draft.location("queue_failures"),
        )
    return n_failed


def mark_superseded(
    uploads_df: DataFrame, fetched_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Set `superseded` where `fetched_df` has a newer upload with the same name, preserving flags already set."""
    latest_df = fetched_df.groupBy("local_name").agg(
        F.max(upload_sort_key()).alias("latest")
    )
    is_superseded = (
        col("superseded") | (upload_sort_key() < col("latest"))
    ).eqNullSafe(True)
    return (
        join_skew_aware(uploads_df, latest_df, ["local_name"], "left", hot)
        .withColumn("superseded", is_superseded)
        .drop("latest")
    )


def _fetch_latest(
    uploads_df: DataFrame, fetch_fn: TransferFn, tries_per_pass: int
) -> DataFrame:
    """Try each name's uploads newest first until one succeeds, and return every attempt with its `error`.

    Attempts for one name must run sequentially, so each pass sends only its latest `tries_per_pass` uploads to a
    task. Another pass is needed only for names where all of those fail.
    """
    latest_first = [desc("created_at"), desc("file_id")]
    result_schema = table(
        UPLOAD_SCHEMA, kept=BooleanType(), turn=IntegerType(), error=TEXT
    )
    arrow_schema = to_arrow_schema(result_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_fetched_name = None
        for batch in batches:
            attempts = []
            for upload in batch.to_pylist():
                if upload["local_name"] != last_fetched_name:
                    attempts.append(upload | {"error": attempt(fetch_fn, upload)})
                    last_fetched_name = (
                        None if attempts[-1]["error"] else upload["local_name"]
                    )
            yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

    uploads_df = uploads_df.select(*UPLOAD_SCHEMA.names, lit(True).alias("kept"))
    pass_results = []
    n_partitions = max(
        uploads_df.sparkSession.sparkContext.defaultParallelism,
        uploads_df.count() // FILES_PER_TASK,
    )
    while True:
        ranked_df = uploads_df.withColumn(
            "turn",
            row_number().over(Window.partitionBy("local_name").orderBy(latest_first)),
        )
        partitioned_df = ranked_df.where(col("turn") <= tries_per_pass).repartition(
            n_partitions, "local_name"
        )
        attempts_df = partitioned_df.sortWithinPartitions(
            "local_name", "turn"
        ).mapInArrow(fetch_partition, result_schema)
        pass_results.append(materialize(attempts_df, "transfers"))
        exhausted_df = pass_results[-1].where(
            f"turn = {tries_per_pass} AND error IS NOT NULL"
        )
        if exhausted_df.isEmpty():
            return reduce(DataFrame.union, pass_results).drop("turn")
        with_cursor_df = join_skew_aware(
            uploads_df,
            exhausted_df.select("local_name", upload_sort_key().alias("reached")),
            ["local_name"],
        )
        uploads_df = materialize(
            with_cursor_df.where(upload_sort_key() < col("reached")).drop("reached"),
            "untried",
        )


def _uploads_before_first_failure(attempts_df: DataFrame) -> DataFrame:
    """Return the uploads that precede the first failure for their name, in fetch order.

    Later uploads must be fetched again on retry; otherwise the retried older upload would overwrite them.
    """
    failed_df = attempts_df.where(col("error").isNotNull())
    first_failures_df = failed_df.groupBy("local_name").agg(
        F.min("fetch_order").alias("failed")
    )
    joined_df = join_skew_aware(attempts_df, first_failures_df, ["local_name"], "left")
    return joined_df.where(
        col("failed").isNull() | (col("fetch_order") < col("failed"))
    )
