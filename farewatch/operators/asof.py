"""An as-of join that avoids both a per-key cross join and sorting all rows of a key in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    bool_or,
    col,
    collect_set,
    desc,
    floor,
    struct,
    unix_seconds,
)

from farewatch.operators.skew import join_skew_aware
from farewatch.sources.workspace import materialize


def join_next_event(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Add the columns of the earliest event with the same key at or after each row's time, or nulls if there is none.

    Timestamps are bucketed. Each (key, bucket) collects its own distinct events plus the earliest event from any
    later bucket, which covers every possible match for its rows. The window runs over buckets rather than rows.
    """
    event_cols = [
        event_time,
        *(name for name in events_df.columns if name not in (key, event_time)),
    ]

    def time_bucket(time_col: str) -> Column:
        return floor(unix_seconds(time_col) / bucket_seconds).alias("_slot")

    bucketed_df = materialize(df.select("*", time_bucket(row_time)), "slotted-rows")
    valid_events_df = events_df.where(col(event_time).isNotNull())
    bucketed_events_df = valid_events_df.select(
        key, time_bucket(event_time), struct(*event_cols).alias("event")
    )
    later_buckets = (
        Window.partitionBy(key)
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates_df = (
        bucketed_events_df.unionByName(
            bucketed_df.select(key, "_slot"), allowMissingColumns=True
        )
        .groupBy(key, "_slot")
        .agg(
            collect_set("event").alias("own"),
            bool_or(col("event").isNull()).alias("has_rows"),
        )
        .withColumn(
            "_candidates",
            array_append("own", F.min(array_min("own")).over(later_buckets)),
        )
        .where("has_rows")
        .select(key, "_slot", "_candidates")
    )
    next_event = array_min(
        F.filter("_candidates", lambda event: event[event_time] >= col(row_time))
    )
    joined_df = join_skew_aware(bucketed_df, candidates_df, [key, "_slot"]).withColumn(
        "_first", next_event
    )
    return joined_df.select(*df.columns, "_first.*")
