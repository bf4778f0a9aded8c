"""Refreshes the explorer dashboard: syncs the mirror and reloads the files only if they have changed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farewatch.functions.files import FILE_KINDS
from farewatch.plans.datasets.catalog import filter_data_files
from farewatch.plans.datasets.explorer import (
    TABULAR_KINDS,
    Explorer,
    folder_metrics,
    compute_rankings,
    build_summary,
)
from farewatch.plans.datasets.mirror import SyncFailed, build_mirror_plan, sync_mirror
from farewatch.schemas import TEXT, table
from farewatch.sources.folders import (
    Folder,
    TransferFn,
    format_error,
    fingerprint_listing,
    list_files,
)
from farewatch.sources.journal import Draft, Journal
from farewatch.sources.workspace import scratch_space

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Remote:
    """Callbacks to list the remote repository as (path, entry_type, size_bytes) and to fetch a file into the mirror."""

    tree: Callable[[], DataFrame]
    fetch: TransferFn


@dataclass(frozen=True)
class DashboardResult:
    """Result of a refresh: the persisted summary, its source, whether files were reloaded, and any sync error."""

    summary: DataFrame
    source: Literal["local", "mirror"]
    reloaded: bool
    sync_error: str | None


@dataclass(frozen=True)
class Dashboard:
    """Serves the `local` folder until the first successful sync, and then the `mirror`, even if a later sync fails.

    The mirror has the same name as the remote data folder. All state is persisted in the journal, so any process
    can run the next refresh.
    """

    journal: Journal
    local: str
    mirror: str | None = None
    kinds: Sequence[str] = FILE_KINDS
    prefix: str = ""

    def visit(
        self, remote: Remote | None = None, label: str = "visit"
    ) -> DashboardResult:
        """Sync if a remote is given, reload if needed, and build the summary. Results always match a full reload.

        No Parquet or CSV file is opened if all paths, sizes and modification times are unchanged. Otherwise all
        files are reloaded, because a single new value can change the inferred type of a column.
        """
        spark = self.journal.spark
        with scratch_space(spark), self.journal.begin(label) as draft:
            sync_error = self._sync(remote, draft) if remote and self.mirror else None
            source = "mirror" if self.mirror and draft.facts.get("synced") else "local"
            folder = Folder.at(spark, self.mirror if source == "mirror" else self.local)
            listing_df = list_files(spark, folder, recursive=True)
            catalog_df = filter_data_files(
                listing_df, folder.name, self.kinds, self.prefix
            )
            cache_key = f"{source} {folder.location} {fingerprint_listing(catalog_df.where(col('kind').isin(*TABULAR_KINDS)))}"
            if reloaded := draft.facts.get("loaded") != cache_key:
                rankings_df = self._load(
                    Explorer(spark, folder, self.kinds, self.prefix, listing_df), draft
                )
            else:
                rankings_df = spark.read.parquet(self.journal.latest("summary")).where(
                    "section <> 'metrics'"
                )
            draft.facts["loaded"] = cache_key
            summary_df = draft.overwrite(
                "summary",
                build_summary(
                    folder_metrics(catalog_df, draft.facts["n_rows"]), rankings_df
                ),
            )
        return DashboardResult(summary_df, source, reloaded, sync_error)

    def combined(self) -> DataFrame:
        """Return the combined, typed table as of the latest refresh."""
        return self.journal.spark.read.parquet(self.journal.latest("combined"))

    def skipped(self) -> DataFrame:
        """Return (path, error) for the files excluded from the combined table."""
        return self.journal.read("skipped", table(path=TEXT, error=TEXT))

    def _sync(self, remote: Remote, draft: Draft) -> str | None:
        """Sync the mirror and record success in the draft, or return the error. Files already fetched are kept."""
        spark = self.journal.spark
        mirror = Folder.at(self.journal.spark, self.mirror)
        sync_journal = Journal(spark, f"{self.journal.root}/_syncs")
        mirror_listing_df = list_files(spark, mirror, recursive=True)
        try:
            plan_df = build_mirror_plan(remote.tree(), mirror_listing_df, mirror.name)
            if sync_mirror(
                sync_journal, plan_df, draft.entry.label, remote.fetch
            ).isEmpty():
                raise SyncFailed(f"The remote lists no data file under {mirror.name}/")
        except Exception as error:
            log.warning("The mirror could not be synced: %s", format_error(error))
            return format_error(error)
        draft.facts["synced"] = draft.entry.number
        return None

    @staticmethod
    def _load(explorer: Explorer, draft: Draft) -> DataFrame:
        draft.facts["n_rows"] = explorer.files.n_rows
        return compute_rankings(explorer.write(draft))
