"""Helpers to start and resume streaming queries and commit each micro-batch to a journal exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from farewatch.functions.dates import format_run_label
from farewatch.rules import LOCAL_ZONE
from farewatch.session import temporary_settings
from farewatch.sources.journal import Draft, Journal
from farewatch.sources.workspace import scratch_space

# Defaults that the session config can override. State never expires here, so store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: process all available data and stop (`once`), or poll every `interval_seconds`.

    `state_partitions` is fixed when a stream first starts and defaults to the session's shuffle partition count.
    """

    once: bool = True
    interval_seconds: int = 600
    state_partitions: int | None = None
    zone: str = LOCAL_ZONE


def begin_unless_committed(journal: Journal, label: str) -> Draft | None:
    """Begin the journal's next commit, or return None if `label` is already committed, as when Spark replays a batch."""
    draft = journal.begin(label)
    return None if any(commit.label == label for commit in draft.earlier) else draft


def start_stream(
    stream_df: DataFrame,
    journal: Journal,
    write_batch: Callable[[DataFrame, Draft], object],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream that writes each micro-batch to the journal with `write_batch`.

    Spark replays a batch after a failure. If that batch is already committed, it is evaluated against the noop sink,
    which restores the state of stateful operators without writing duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if draft := begin_unless_committed(journal, f"batch-{batch_id}"):
            with draft:
                write_batch(batch_df, draft)
        else:
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(
        stream_df, f"{journal.root}/_progress", process_batch, schedule, output_mode
    )


def for_each_run(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_run: Callable[[DataFrame, str], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Like `for_each_batch`, but skip empty batches and pass a run ID built from the batch's local time and ID.

    Spark checkpoints the batch timestamp with the offsets, so a replayed batch gets the same run ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if row := batch_df.select("_planned_at").first():
            batch_time = datetime.fromtimestamp(row[0], timezone.utc)
            process_run(
                batch_df.drop("_planned_at"),
                f"{format_run_label(batch_time, schedule.zone)}_batch-{batch_id:06d}",
            )

    timestamped_df = stream_df.withColumn(
        "_planned_at", unix_seconds(current_timestamp())
    )
    return for_each_batch(timestamped_df, checkpoint_dir, process_batch, schedule)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it from `checkpoint_dir`. `process_batch` must be idempotent."""
    spark = stream_df.sparkSession
    settings = {
        key: value
        for key, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if schedule.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
    trigger = (
        {"availableNow": True}
        if schedule.once
        else {"processingTime": f"{schedule.interval_seconds} seconds"}
    )

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    with temporary_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint_dir)
