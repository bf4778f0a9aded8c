"""Streaming version of the extractor, which writes to the same store format as batch runs."""

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farewatch.plans.ingest.extractor import Extractor, RunReport, extract_into
from farewatch.plans.ingest.publishing import (
    Outputs,
    deliver_snapshots,
    stage_publication,
)
from farewatch.plans.store import Store
from farewatch.rules import DEFAULT_RULES, Rules
from farewatch.streaming.runner import Schedule, for_each_run, begin_unless_committed
from farewatch.streaming.sources import create_tick_stream

log = logging.getLogger(__name__)


def start_extractor(
    captures: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    schedule: Schedule = Schedule(),
    outputs: Outputs | None = None,
) -> StreamingQuery:
    """Extract offers and errors from incoming captures and append them to the store exactly once.

    Each offer includes its capture's path. Each micro-batch is one run, which is published if `outputs` is given.
    The stream's checkpoint replaces the file ledger, so the cost of a batch does not grow with the history.
    """

    def process_run(batch_df: DataFrame, run_id: str) -> None:
        if draft := begin_unless_committed(store.master, run_id):
            with draft:
                extracted = extract_into(
                    store, draft, batch_df, rules, lineage=["path"]
                )
                if outputs:
                    stage_publication(
                        store, draft, extracted.offers, extracted.errors, outputs
                    )
            store.tidy(draft)
        if outputs:
            deliver_snapshots(store.published, outputs)

    return for_each_run(
        captures, f"{store.master.root}/_progress", process_run, schedule
    )


def start_inbox_polling(
    extractor: Extractor,
    schedule: Schedule = Schedule(),
    limit: int | None = None,
    after_cycle: Callable[[RunReport | Exception], object] | None = None,
) -> StreamingQuery:
    """Compare the whole inbox with the file ledger on every trigger and extract up to `limit` pending files per run.

    This selects the same files as a batch run, so batch runs can use the same store before or after it.
    A failed cycle is logged and commits nothing, and the next cycle retries its files. `after_cycle` receives each
    cycle's report or exception. With `schedule.once`, the job processes the entire backlog and raises any error.
    """

    def process_backlog(tick_df: DataFrame, run_id: str) -> None:
        extractor.run_backlog((f"{run_id}.{step:04d}" for step in count(1)), limit)

    def run_cycle(tick_df: DataFrame, run_id: str) -> None:
        try:
            result = extractor.run(run_id, limit)
        except Exception as error:
            log.exception("Run %s failed; its files stay pending", run_id)
            result = error
        if after_cycle:
            after_cycle(result)

    checkpoint_dir = f"{extractor.store.master.root}/_polling_progress"
    return for_each_run(
        create_tick_stream(extractor.store.spark),
        checkpoint_dir,
        process_backlog if schedule.once else run_cycle,
        schedule,
    )
