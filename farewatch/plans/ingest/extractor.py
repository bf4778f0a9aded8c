"""Incremental, exactly-once extraction of offers and errors from pending captures."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit

from farewatch.functions.dates import format_run_label
from farewatch.operators.ordering import limit_sorted_rows
from farewatch.plans.extract.findings import (
    select_accepted_offers,
    parse_and_validate,
    get_extra_time_columns,
    explode_errors,
    select_rejected_offers,
)
from farewatch.plans.ingest.ledger import find_pending_files, with_signature
from farewatch.plans.ingest.publishing import (
    Outputs,
    deliver_snapshots,
    stage_publication,
)
from farewatch.plans.store import Store
from farewatch.rules import DEFAULT_RULES, LOCAL_ZONE, Rules
from farewatch.session import run_concurrently
from farewatch.sources.captures import CaptureSource
from farewatch.sources.journal import Draft
from farewatch.sources.workspace import materialize, scratch_space

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Counts of the files a run processed and the offers (across all routes) and errors it produced."""

    run_id: str
    n_files: int = 0
    n_offers: int = 0
    n_errors: int = 0


@dataclass(frozen=True)
class RunRows:
    """The offers and errors written by a run, as stored."""

    report: RunReport
    offers: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class StagedRun:
    """A run whose rows and outputs are written but not yet committed."""

    draft: Draft
    files: DataFrame
    rows: RunRows


@dataclass(frozen=True)
class Extractor:
    """Extracts captures from a source into a store. Publishing is disabled when `outputs` is None."""

    store: Store
    source: CaptureSource
    rules: Rules = DEFAULT_RULES
    outputs: Outputs | None = Outputs()

    def run(
        self, run_id: str, limit: int | None = None, candidates: DataFrame | None = None
    ) -> RunReport:
        """Extract the pending captures, or only the first `limit` by path if `limit` is positive.

        `candidates` restricts the run to a subset of the source listing. Rows from a changed file are
        appended alongside its existing rows. Nothing is written if no files are pending.
        """
        with scratch_space(self.store.spark):
            return self._conclude(run_id, self.stage(run_id, limit, candidates))

    def reextract(self, run_id: str, files: DataFrame) -> RunReport:
        """Re-extract a subset of the source listing regardless of the ledger, e.g. after a rule change.

        The new rows are appended alongside the existing ones, as for a changed file.
        """
        with scratch_space(self.store.spark):
            draft = self.store.master.begin(run_id)
            return self._conclude(
                run_id, self._write(draft, materialize(with_signature(files), "chosen"))
            )

    def run_backlog(self, run_ids: Iterable[str], limit: int | None) -> list[RunReport]:
        """Process the backlog in batches of `limit` files, one per run ID, until no files are pending."""
        reports = []
        for run_id in run_ids:
            report = self.run(run_id, limit)
            if report.n_files:
                reports.append(report)
            if not report.n_files or report.n_files != limit:
                break
        return reports

    def pending(self, candidates: DataFrame | None = None) -> DataFrame:
        """Return new or changed captures. If `candidates` is given, check only those against their ledger rows."""
        ledger = self.store.file_ledger()
        if candidates is None:
            return find_pending_files(self.source.listing(), ledger)
        return find_pending_files(
            candidates, ledger.join(candidates, "path", "left_semi")
        )

    def stage(
        self, run_id: str, limit: int | None = None, candidates: DataFrame | None = None
    ) -> StagedRun | None:
        """Write the rows and outputs for the pending captures without committing them."""
        # Begin the transaction before reading the ledger, so the commit fails if another run commits in between.
        draft = self.store.master.begin(run_id)
        files = self.pending(candidates)
        files = (
            limit_sorted_rows(files, ["path"], limit)
            if limit and limit > 0
            else materialize(files, "pending")
        )
        return self._write(draft, files)

    def finish(self, staged: StagedRun) -> RunReport:
        """Record a staged run's files in the ledger and commit, making its rows and outputs visible atomically."""
        self.store.record_files(staged.draft, staged.rows.report.run_id, staged.files)
        staged.draft.commit()
        self.store.tidy(staged.draft)
        return staged.rows.report

    def _write(self, draft: Draft, files: DataFrame) -> StagedRun | None:
        if files.isEmpty():
            return None
        rows = extract_into(
            self.store, draft, self.source.load(files), self.rules, self.source.lineage
        )
        if self.outputs:
            stage_publication(self.store, draft, rows.offers, rows.errors, self.outputs)
        return StagedRun(draft, files, rows)

    def _conclude(self, run_id: str, staged: StagedRun | None) -> RunReport:
        report = self.finish(staged) if staged else RunReport(run_id)
        if self.outputs:
            deliver_snapshots(self.store.published, self.outputs)
        log.info("Run %s: %d files, %d new offers, %d new errors", *astuple(report))
        return report


def extract_into(
    store: Store,
    draft: Draft,
    captures: DataFrame,
    rules: Rules,
    lineage: Sequence[str] = (),
) -> RunRows:
    """Parse each capture once and append its offers, rejects and errors to `draft`, whose label is the run ID.

    The existing history schema takes precedence: it determines how many time columns the offers keep.
    """
    run_id = draft.entry.label
    history_schema = store.offer_schema(draft)
    extra_time_cols = get_extra_time_columns(
        history_schema.names if history_schema else ()
    )
    input_df = captures.select(*dict.fromkeys(["path", "file_name", "pages", *lineage]))
    parsed = materialize(
        parse_and_validate(input_df, rules, extra_time_cols), "findings"
    )
    count_exprs = [
        coalesce(F.sum(array_size(name)), lit(0)) for name in ("accepted", "errors")
    ]
    counts, offers, errors, _ = run_concurrently(
        store.spark,
        [
            parsed.agg(F.count("*"), *count_exprs).first,
            lambda: store.append_offers(
                draft,
                run_id,
                select_accepted_offers(parsed, [*lineage, *extra_time_cols]),
                history_schema,
            ),
            lambda: store.append_errors(draft, run_id, explode_errors(parsed)),
            lambda: store.append_rejects(draft, run_id, select_rejected_offers(parsed)),
        ],
    )
    return RunRows(RunReport(run_id, *counts), offers, errors)


def generate_run_labels(start: datetime, zone: str = LOCAL_ZONE) -> Iterator[str]:
    """Generate run labels one second apart, for back-to-back runs."""
    return (
        format_run_label(start + timedelta(seconds=offset), zone) for offset in count()
    )
