"""Streaming version of the collector, whose per-batch cost is independent of the size of the ID ledger.

Spark's keyed state tracks every upload ID and the latest upload in the inbox for each file name. Batch runs write to
the same ledger, so the state is seeded from the store: on first start and then every few commits, new entries are
written to a seed directory that the stream reads alongside the listing. Each micro-batch looks up its own keys in
the state and scans only the commits that have not been seeded yet.
"""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from farewatch.functions.columns import record
from farewatch.functions.dates import format_run_label
from farewatch.functions.files import safe_name
from farewatch.operators.conform import conform_to_schema
from farewatch.plans.collect.collector import (
    fetch_queued,
    mark_superseded,
    upload_sort_key,
)
from farewatch.plans.collect.uploads import Watch
from farewatch.plans.store import Store
from farewatch.schemas import INSTANT, LONG, TEXT, table
from farewatch.sources.folders import TransferFn
from farewatch.sources.journal import Draft
from farewatch.sources.location import Location
from farewatch.sources.workspace import materialize
from farewatch.streaming.runner import Schedule, for_each_batch, begin_unless_committed
from farewatch.streaming.sources import create_tick_stream, read_parquet_stream

COMMITS_PER_SEED = 16

# There are three kinds of state key: an upload 'id', an inbox file 'name', and a single 'clock'. The clock row's
# `through` is the last fully seeded commit. Seed rows have a `seen_at` of 0.
_SEED_SCHEMA = table(
    kind=TEXT, key=TEXT, held=table(created_at=INSTANT, file_id=TEXT), through=LONG
)
_IS_NEW_CONDITION = "kind = 'id' AND first_seen = last_seen"


def start_collector(
    listing: DataFrame,
    store: Store,
    watch: Watch,
    schedule: Schedule = Schedule(),
    fetch: TransferFn | None = None,
    commits_per_seed: int = COMMITS_PER_SEED,
) -> StreamingQuery:
    """Add each new upload to the fetch queue exactly once, even if it is listed repeatedly or late.

    If `fetch` is given, every trigger and every start ends by processing the queue, even when nothing was listed, so a
    failed transfer is retried one interval later. IDs are added to the ledger only in this fetch step.
    """
    root = f"{store.uploads.root}/_collector"
    write_seed_if_due = partial(
        _write_seed_if_due, store, f"{root}/seeds", commits_per_seed
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must be evaluated exactly once.
        state_updates = materialize(batch_df, "sightings")
        batch_micros, seeded_through, n_new = state_updates.selectExpr(
            "max(last_seen)", "max(through)", f"count_if({_IS_NEW_CONDITION})"
        ).first()
        batch_time = datetime.fromtimestamp((batch_micros or 0) // 10**6, timezone.utc)
        run_id = f"{format_run_label(batch_time, schedule.zone)}_batch-{batch_id:06d}"
        if n_new and (draft := begin_unless_committed(store.uploads, run_id)):
            with draft:
                store.queue_uploads(
                    draft,
                    _find_new_uploads(state_updates, store, draft, seeded_through or 0),
                )
            store.tidy(draft)
        if fetch:
            fetch_queued(store, f"{run_id}.fetch", fetch)
        write_seed_if_due()

    write_seed_if_due()
    state_stream = _track_key_state(
        listing.where(watch.matches()),
        read_parquet_stream(store.spark, f"{root}/seeds", _SEED_SCHEMA),
    )
    return for_each_batch(
        state_stream, f"{root}/progress", process_batch, schedule, "update"
    )


def _track_key_state(listing: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the state of the clock and of the keys listed in each batch. Each task pre-aggregates its rows by key."""
    keys_by_kind = {
        "id": col("file_id"),
        "name": safe_name(col("name")),
        "clock": lit(""),
    }
    lookup_keys = inline(
        array(*(record(kind=lit(kind), key=key) for kind, key in keys_by_kind.items()))
    )
    lookups = listing.select(lookup_keys, "created_at", "name")
    lookups = lookups.selectExpr(
        "kind", "key", "IF(kind = 'id', struct(created_at, name), NULL) AS listed"
    )
    clock = create_tick_stream(listing.sparkSession).selectExpr(
        "'clock' AS kind", "'' AS key"
    )
    # Spark checkpoints this timestamp with the batch's offsets, so a replayed batch identifies the same uploads as new.
    now = unix_micros(current_timestamp())
    events = (
        df.withColumn("seen_at", seen_at)
        for df, seen_at in ((lookups, now), (clock, now), (seeds, lit(0)))
    )
    state = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)
        .groupBy("kind", "key")
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.min("listed").alias("listed"),
            F.max("held").alias("held"),
            F.max("through").alias("through"),
        )
    )
    return state.where("last_seen > 0")


def _find_new_uploads(
    state_updates: DataFrame, store: Store, draft: Draft, seeded_through: int
) -> DataFrame:
    """Return uploads absent from both the state and unseeded commits, flagging those superseded by a newer inbox file."""
    queue, ledger = store.uploads_after(seeded_through, draft.earlier)
    new_uploads = state_updates.where(_IS_NEW_CONDITION).selectExpr(
        "key AS file_id", "listed.*"
    )
    new_uploads = new_uploads.join(
        queue.select("file_id").union(ledger.select("file_id")), "file_id", "left_anti"
    )
    seeded_files = state_updates.where("kind = 'name' AND held IS NOT NULL").selectExpr(
        "key AS local_name", "held.*"
    )
    inbox_files = seeded_files.union(ledger.where("kept").select(*seeded_files.columns))
    named_uploads = new_uploads.withColumns(
        {"local_name": safe_name(col("name")), "superseded": lit(False)}
    )
    return mark_superseded(named_uploads, inbox_files)


def _write_seed_if_due(store: Store, folder: str, commits_per_seed: int) -> None:
    """Write the next seed if one is due. The clock row is written last, and repeated writes do not change the state."""
    seed_dir = Location(store.spark, folder)
    commits = store.uploads.commits()
    seed_dir.make_folder()
    seeded_through = max(
        (
            int(name.removeprefix("clock-"))
            for name in seed_dir.names()
            if name.startswith("clock-")
        ),
        default=0,
    )
    if len(commits) - seeded_through < (commits_per_seed if seeded_through else 1):
        return
    queue, ledger = store.uploads_after(seeded_through, commits)
    ids = (
        queue.select("file_id")
        .union(ledger.select("file_id"))
        .selectExpr("'id' AS kind", "file_id AS key")
    )
    names = (
        ledger.where("kept")
        .withColumn("held", upload_sort_key())
        .selectExpr("'name' kind", "local_name key", "held")
    )
    clock = store.spark.sql(
        f"SELECT 'clock' AS kind, '' AS key, {len(commits)} AS through"
    )
    for prefix, df in (
        "keys",
        conform_to_schema(ids, _SEED_SCHEMA).union(
            conform_to_schema(names, _SEED_SCHEMA)
        ),
    ), ("clock", conform_to_schema(clock, _SEED_SCHEMA)):
        df.write.mode("append").parquet(f"{folder}/{prefix}-{len(commits)}")
