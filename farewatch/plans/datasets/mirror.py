"""Sync the local data folder from the remote repository. Local files are never deleted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farewatch.plans.datasets.catalog import DATA_FOLDER, filter_data_files
from farewatch.schemas import LONG, TEXT, table
from farewatch.sources.folders import Folder, TransferFn, copy_file, transfer_files
from farewatch.sources.journal import Journal


class SyncFailed(RuntimeError):
    """Raised when a fetch fails for a reason other than a missing file. Successfully fetched files are kept."""


def build_mirror_plan(
    remote_tree: DataFrame, local_files: DataFrame, folder_name: str = DATA_FOLDER
) -> DataFrame:
    """Return each remote data file with its remote and local sizes, its `state` and a `to_fetch` flag."""
    blobs_df = filter_data_files(
        remote_tree.where(col("entry_type") == "blob"), folder_name
    )
    sizes_df = blobs_df.select("path", col("size_bytes").alias("remote_size")).join(
        local_files.select("path", col("size_bytes").alias("local_size")),
        "path",
        "left",
    )
    state = (
        when(col("local_size").isNull(), "missing")
        .when(col("remote_size").isNull(), "unknown_size")
        .when(col("remote_size") != col("local_size"), "resized")
        .otherwise("current")
    )
    return sizes_df.withColumn("state", state).withColumn(
        "to_fetch", col("state") != "current"
    )


def copy_by_path(remote: Folder, local: Folder) -> TransferFn:
    """Return a transfer function that copies a file from `remote` to the same relative path under `local`."""

    def fetch(file: dict) -> None:
        relative_path = file["path"].partition("/")[2]
        if not remote.info(f"{remote.name}/{relative_path}").is_file:
            raise FileNotFoundError(f"The remote has no file {relative_path}")
        copy_file(
            remote,
            f"{remote.name}/{relative_path}",
            local,
            f"{local.name}/{relative_path}",
        )

    return fetch


def sync_mirror(
    journal: Journal, plan_df: DataFrame, label: str, fetch: TransferFn | None = None
) -> DataFrame:
    """Commit a mirror plan and its fetch list, and return the stored plan.

    If `fetch` is given, the executors also fetch the files, and the fetch list records each `outcome` and `error`.
    Files for which `fetch` raises FileNotFoundError are skipped. Any other error raises `SyncFailed` after all files
    have been attempted.
    """
    with journal.begin(label) as draft:
        stored_plan_df = draft.overwrite("plan", plan_df)
        fetch_list_df = stored_plan_df.where("to_fetch").select("path", "remote_size")
        if fetch:
            is_not_found = col("error").startswith(f"{FileNotFoundError.__name__}:")
            outcome = (
                when(col("error").isNull(), "fetched")
                .when(is_not_found, "not_found")
                .otherwise("failed")
            )
            fetch_list_df = transfer_files(fetch_list_df, fetch).withColumn(
                "outcome", outcome
            )
        attempts_df = draft.overwrite("fetch_list", fetch_list_df)
    if fetch and (n_failed := attempts_df.where(col("outcome") == "failed").count()):
        raise SyncFailed(
            f"{n_failed} file(s) could not be fetched; see {draft.location('fetch_list')}"
        )
    return stored_plan_df


def sync_outcomes(journal: Journal, local_files: DataFrame) -> DataFrame:
    """Return each remote file's last sync `outcome` (current, fetched, not_found or failed) and listed local size."""
    plan_df = journal.read("plan", table(path=TEXT, remote_size=LONG))
    attempts_df = journal.read("fetch_list", table(path=TEXT, outcome=TEXT, error=TEXT))
    sizes_df = local_files.select("path", col("size_bytes").alias("local_size"))
    outcomes_df = (
        plan_df.join(attempts_df, "path", "left")
        .fillna("current", ["outcome"])
        .join(sizes_df, "path", "left")
    )
    return outcomes_df.select("path", "remote_size", "outcome", "local_size", "error")
