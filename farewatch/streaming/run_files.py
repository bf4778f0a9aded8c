"""Streaming version of the merger, which incrementally ingests new and modified run files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from farewatch.functions.files import path_sort_key
from farewatch.operators.latest import keep_last
from farewatch.operators.ordering import limit_sorted_rows
from farewatch.operators.skew import join_null_safe
from farewatch.plans.datasets.merger import (
    MERGED_OFFER_SCHEMA,
    OFFER_KEY,
    RUN_FILE_PATTERN,
    list_run_files,
    read_with_schema,
    exclude_output_path,
)
from farewatch.schemas import LISTING_SCHEMA, LONG, TEXT, table
from farewatch.session import run_concurrently
from farewatch.sources.folders import Folder
from farewatch.sources.headers import header_of
from farewatch.sources.journal import Draft, Journal, get_compaction_start
from farewatch.sources.tabular import TabularFiles
from farewatch.sources.upserts import KeyedTable
from farewatch.sources.workspace import materialize
from farewatch.streaming.runner import Schedule, for_each_batch
from farewatch.streaming.sources import create_tick_stream

_DEDUP_KEY = ["file_name", "seller"]
_INGESTED_FILES_SCHEMA = table(LISTING_SCHEMA, n_rows=LONG, error=TEXT, commit_no=LONG)
_BATCHES_PER_PART = 16


class MergedRunFiles:
    """Merge run files, deduplicating by file name and seller.

    For each key, keep the last row from the run file whose path sorts last, regardless of arrival order.
    """

    SCHEMA = table(table(source_path=TEXT), MERGED_OFFER_SCHEMA)

    def __init__(
        self, journal: Journal, location: str, pattern: str = RUN_FILE_PATTERN
    ):
        self._journal = journal
        self._location = location
        self._pattern = pattern
        order_by = [path_sort_key(col("source_path")), "_commit"]
        self._offers = KeyedTable(
            journal,
            "offers",
            self.SCHEMA,
            _DEDUP_KEY,
            lambda df: keep_last(df, _DEDUP_KEY, order_by),
        )

    def start(
        self, schedule: Schedule = Schedule(), max_files: int | None = None
    ) -> StreamingQuery:
        """Start or resume watching the directory recursively, ingesting at most `max_files` files per batch.

        Every trigger compares each file's size and modification time with those recorded when it was last read. Hidden
        subdirectories are therefore included, and a partially written file is read again once it has grown.
        """

        def on_tick(tick_df: DataFrame, batch_id: int) -> None:
            while (
                self._merge_arrivals(f"batch-{batch_id}", max_files)
                and max_files
                and schedule.once
            ):
                pass

        return for_each_batch(
            create_tick_stream(self._journal.spark),
            f"{self._journal.root}/_ticks",
            on_tick,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return the current merged dataset."""
        return self._offers.read()

    def files(self) -> DataFrame:
        """Return each file's latest ingestion record: its listing metadata, `n_rows` or `error`, and `commit_no`."""
        return keep_last(
            self._journal.read("files", _INGESTED_FILES_SCHEMA), ["path"], ["commit_no"]
        )

    def skipped(self) -> DataFrame:
        """Return (path, error) for the files whose most recent read failed."""
        return self.files().where("error IS NOT NULL").select("path", "error")

    def _merge_arrivals(self, label: str, max_files: int | None) -> bool:
        """Merge and commit new or modified files, and return whether there were any."""
        journal = self._journal
        spark = self._journal.spark
        draft = self._journal.begin(label)
        matching_files = list_run_files(
            spark, self._location, self._pattern, recursive=True
        )
        listing = exclude_output_path(matching_files, self._location, journal.root)
        ingested_files = self.files().selectExpr(
            "path",
            "(size_bytes, modified_at) AS version",
            "error IS NULL AS was_merged",
        )
        changed_files = listing.join(ingested_files, "path", "left").where(
            "NOT version <=> (size_bytes, modified_at)"
        )
        batch_files = (
            limit_sorted_rows(changed_files, ["path"], max_files)
            if max_files
            else materialize(changed_files, "arrivals")
        )
        n_files, n_rewritten = batch_files.selectExpr(
            "count(*)", "count_if(was_merged)"
        ).first()
        if not n_files:
            return False
        files, offers = self._read(batch_files)
        with draft:
            if n_rewritten:
                offers = self._without_withdrawn(offers, batch_files, listing, draft)
            file_versions = files.checked.withColumn(
                "commit_no", lit(draft.entry.number).cast(LONG)
            ).select(*_INGESTED_FILES_SCHEMA.names)
            run_concurrently(
                spark,
                [
                    lambda: self._offers.upsert(offers, draft),
                    lambda: draft.append("files", file_versions),
                ],
            )
        if compaction_start := get_compaction_start(
            draft.entry.number, _BATCHES_PER_PART
        ):
            journal.begin_compaction(
                "files", _INGESTED_FILES_SCHEMA, since=compaction_start
            )()
        return True

    def _read(self, listing: DataFrame) -> tuple[TabularFiles, DataFrame]:
        folder = Folder.at(self._journal.spark, self._location)
        files = TabularFiles(
            folder, listing, headers=list(map(header_of, self.SCHEMA.names))
        )
        return files, read_with_schema(files, self.SCHEMA, OFFER_KEY)

    def _without_withdrawn(
        self,
        offers: DataFrame,
        batch_files: DataFrame,
        listing: DataFrame,
        draft: Draft,
    ) -> DataFrame:
        """Return the rows to upsert when previously merged files have been rewritten.

        A rewritten file usually retains all its keys, so its new rows simply overwrite the old ones. A key removed from
        it must fall back to the other files, whose superseded rows are not stored. Only in that case are those files
        read again and the whole dataset replaced.
        """
        stored_offers = self.read()
        rewritten_paths = batch_files.selectExpr("path AS source_path")
        replacements = offers.select(
            *_DEDUP_KEY, path_sort_key(col("source_path")).alias("successor")
        )
        stale_offers = join_null_safe(
            stored_offers.join(rewritten_paths, "source_path", "left_semi"),
            replacements,
            _DEDUP_KEY,
            "left",
        )
        is_replaced = (
            col("successor") >= path_sort_key(col("source_path"))
        ).eqNullSafe(True)
        orphaned_keys = materialize(
            stale_offers.where(~is_replaced).select(*_DEDUP_KEY), "orphans"
        )
        if orphaned_keys.isEmpty():
            return offers
        other_files = (
            self.files().where("error IS NULL").join(batch_files, "path", "left_anti")
        )
        _, fallback_offers = self._read(listing.join(other_files, "path", "left_semi"))
        draft.clear(self._offers.name)
        unchanged_offers = stored_offers.join(
            rewritten_paths, "source_path", "left_anti"
        )
        return unchanged_offers.unionByName(offers).unionByName(
            join_null_safe(fallback_offers, orphaned_keys, _DEDUP_KEY, "left_semi")
        )
