"""Selects the uploads to fetch from the remote store's manifest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from farewatch.functions.dates import (
    parse_local_datetime,
    parse_run_label,
    to_local_timestamp,
)
from farewatch.functions.files import safe_name
from farewatch.operators.asof import join_next_event
from farewatch.operators.ordering import with_global_row_number
from farewatch.rules import LOCAL_ZONE

INBOX = "inbox"


@dataclass(frozen=True)
class Watch:
    """The remote folder to collect from, and the local cutoff time before which uploads are ignored."""

    folder_id: str
    cutoff: str = "2025-08-26T14:00:00"
    zone: str = LOCAL_ZONE
    mime_type: str = "application/pdf"

    def matches(self) -> Column:
        """Return a predicate for non-trashed files of this MIME type in the folder, created at or after the cutoff."""
        return (
            array_contains("parents", self.folder_id)
            & ~col("trashed")
            & (col("mime_type") == self.mime_type)
            & (col("created_at") >= lit(parse_local_datetime(self.cutoff, self.zone)))
        )


def inbox_path(local_name: Column) -> Column:
    """Return the path that the extractor uses to identify a fetched file."""
    return concat(lit(f"{INBOX}/"), local_name)


def filter_watched_uploads(manifest_df: DataFrame, watch_config: Watch) -> DataFrame:
    """Return (file_id, created_at, local_name) per watched id, keeping its earliest row with ties broken by name."""
    earliest_df = (
        manifest_df.where(watch_config.matches())
        .groupBy("file_id")
        .agg(F.min(struct("created_at", "name")).alias("first"))
    )
    return earliest_df.select(
        "file_id", "first.created_at", safe_name(col("first.name")).alias("local_name")
    )


def filter_unfetched_uploads(
    manifest_df: DataFrame, id_ledger_df: DataFrame, watch_config: Watch
) -> DataFrame:
    """Return the watched uploads that have not been fetched."""
    return filter_watched_uploads(manifest_df, watch_config).join(
        id_ledger_df.select("file_id"), "file_id", "left_anti"
    )


def with_fetch_order(uploads_df: DataFrame) -> DataFrame:
    """Add `fetch_order`, a 1-based row number with the oldest upload first."""
    return with_global_row_number(uploads_df, ["created_at", "file_id"], "fetch_order")


def with_kept_flag(ordered_df: DataFrame) -> DataFrame:
    """Add `kept`, which is true for the last upload fetched under each name, the one that stays in the inbox."""
    latest_df = (
        ordered_df.groupBy("local_name")
        .agg(F.max("fetch_order").alias("last"))
        .select("last")
    )
    joined_df = ordered_df.join(latest_df, col("fetch_order") == col("last"), "left")
    return joined_df.select(*ordered_df.columns, col("last").isNotNull().alias("kept"))


def daily_pull_metrics(
    manifest_df: DataFrame, id_ledger_df: DataFrame, watch_config: Watch
) -> DataFrame:
    """Count manifest rows, rows matching the watch config, and distinct unfetched ids per local day."""
    upload_day = (
        to_local_timestamp(col("created_at"), watch_config.zone)
        .cast("date")
        .alias("upload_day")
    )
    listed_counts_df = manifest_df.groupBy(upload_day).agg(
        count("*").alias("n_listed"), count_if(watch_config.matches()).alias("n_found")
    )
    new_counts_df = (
        filter_unfetched_uploads(manifest_df, id_ledger_df, watch_config)
        .groupBy(upload_day)
        .agg(count("*").alias("n_new"))
    )
    return listed_counts_df.join(new_counts_df, "upload_day", "left").fillna(
        0, ["n_new"]
    )


def ingest_lag(
    manifest_df: DataFrame,
    id_ledger_df: DataFrame,
    file_ledger_df: DataFrame,
    watch_config: Watch,
) -> DataFrame:
    """Return each watched upload's `state` and, if extracted, the first run after the upload and the lag in seconds."""
    fetched_df = id_ledger_df.select("file_id", lit(True).alias("fetched"))
    uploads_df = filter_watched_uploads(manifest_df, watch_config).join(
        fetched_df, "file_id", "left"
    )
    runs_df = file_ledger_df.select(
        "path",
        parse_run_label(col("run_id"), watch_config.zone).alias("run_at"),
        "run_id",
    )
    with_path_df = uploads_df.withColumn("path", inbox_path(col("local_name")))
    with_next_run_df = join_next_event(
        with_path_df, runs_df, key="path", row_time="created_at", event_time="run_at"
    )
    lag_micros = unix_micros("run_at") - unix_micros("created_at")
    state = when(col("fetched").isNull(), "not_fetched").when(
        col("run_id").isNull(), "waiting"
    )
    return with_next_run_df.select(
        "file_id",
        "local_name",
        "created_at",
        state.otherwise("extracted").alias("state"),
        when(col("fetched"), col("run_id")).alias("run_id"),
        when(col("fetched"), floor(lag_micros / 1_000_000)).alias("lag_seconds"),
    )
