"""The scheduled workflow: collect, extract, publish."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farewatch.operators.latest import keep_last
from farewatch.operators.membership import bloom_prefilter
from farewatch.plans.collect.collector import CollectReport, FetchFailed, collect
from farewatch.plans.collect.uploads import Watch, inbox_path
from farewatch.plans.ingest.extractor import Extractor, RunReport
from farewatch.plans.store import Store
from farewatch.sources.captures import is_capture_name
from farewatch.sources.folders import TransferFn


@dataclass(frozen=True)
class FetchedCaptures:
    """A capture source that lists the inbox from the ID ledger and loads page text from a table of decoded captures.

    Each file name resolves to the most recently fetched upload, whose `file_id` is propagated to its offers.
    Listing from the ledger lets a run pick up files that were fetched by an interrupted run.
    """

    store: Store
    captures: DataFrame
    lineage: tuple[str, ...] = ("file_id",)

    def listing(self) -> DataFrame:
        fetched = self.store.id_ledger().where(
            col("kept") & is_capture_name(col("local_name"))
        )
        inbox = keep_last(fetched, ["local_name"], ["commit_no"]).select(
            inbox_path(col("local_name")).alias("path"),
            col("local_name").alias("file_name"),
            col("created_at").alias("modified_at"),
            "file_id",
        )
        return inbox.join(self.captures.select("path", "size_bytes"), "path", "left")

    def load(self, files: DataFrame) -> DataFrame:
        candidates = bloom_prefilter(
            self.captures.select("path", "file_name", "pages"), files, "path"
        )
        decoded = candidates.join(files.select("path", "file_id"), "path")
        missing = files.where(col("size_bytes").isNull()).select(
            "path", "file_name", "file_id"
        )
        return decoded.unionByName(missing, allowMissingColumns=True)


def collect_and_extract(
    extractor: Extractor,
    manifest: DataFrame,
    watch_config: Watch,
    run_id: str,
    fetch: TransferFn | None = None,
    limit: int | None = None,
) -> tuple[CollectReport, RunReport]:
    """Run the collector and then the extractor against the same store, extracting at most `limit` files.

    If some fetches fail, the successfully fetched uploads are still extracted before `FetchFailed` is re-raised.
    """
    try:
        collect_report = collect(extractor.store, manifest, watch_config, run_id, fetch)
    except FetchFailed:
        extractor.run(run_id, limit)
        raise
    return collect_report, extractor.run(run_id, limit)
