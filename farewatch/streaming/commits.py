"""Stream a journal's commits to keep live views in sync with the master tables.

Watching a table's folder is unsafe: files appear one by one before their run is committed, and crashed runs leave
orphaned files. Instead, the stream reads the commit markers, and each micro-batch scans the parts they reference.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farewatch.sources.journal import Draft, Journal
from farewatch.sources.location import Location
from farewatch.streaming.runner import Schedule, start_stream
from farewatch.streaming.sources import NO_FILE_AGE_LIMIT_OPTIONS

# Takes a table name and schema, and reads the rows that a batch of commits added to that table.
NewRowsReader = Callable[[str, StructType], DataFrame]


def start_commit_stream(
    source: Journal,
    view: Journal,
    write_batch: Callable[[NewRowsReader, Draft], object],
    schedule: Schedule,
) -> StreamingQuery:
    """Start or resume a stream that passes each commit of `source` to `write_batch` whole, exactly once and in order."""

    def process_markers(markers_df: DataFrame, draft: Draft) -> None:
        (latest_commit,), last_processed = markers_df.agg(
            F.max("number")
        ).first(), draft.facts.get("followed", 0)
        if latest_commit and latest_commit > last_processed:
            write_batch(
                partial(
                    source.read, commits=source.commits()[last_processed:latest_commit]
                ),
                draft,
            )
            draft.facts["followed"] = latest_commit

    Location(source.spark, source.markers).make_folder()
    commit_number = (
        substring_index("_metadata.file_name", "_", 1).try_cast("long").alias("number")
    )
    markers_df = (
        source.spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .text(source.markers)
        .select(commit_number)
    )
    return start_stream(markers_df, view, process_markers, schedule)
