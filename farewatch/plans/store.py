"""Persistent state of the collector and the extractor, stored under one root directory."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.types import BooleanType, StructType

from farewatch.functions.columns import column
from farewatch.operators.conform import conform_to_schema
from farewatch.operators.latest import keep_last
from farewatch.schemas import (
    DOUBLE,
    ERROR_HISTORY_SCHEMA,
    FILE_LEDGER_SCHEMA,
    ID_LEDGER_SCHEMA,
    INSTANT,
    LONG,
    OFFER_HISTORY_SCHEMA,
    TEXT,
    table,
)
from farewatch.session import run_concurrently
from farewatch.sources.journal import (
    Commit,
    ConcurrentWriteError,
    Draft,
    Journal,
    get_compaction_start,
)
from farewatch.sources.tables import read_parquet_folders

UPLOAD_SCHEMA = table(ID_LEDGER_SCHEMA, created_at=INSTANT, local_name=TEXT)
# An upload is queued as `superseded` if the inbox is known to contain a newer upload with the same name.
QUEUED_UPLOAD_SCHEMA = table(UPLOAD_SCHEMA, superseded=BooleanType())
# `commit_no` orders ledger rows even when run labels do not sort chronologically. It is null for adopted rows.
FILE_LOG_SCHEMA = table(FILE_LEDGER_SCHEMA, commit_no=LONG)
FILE_LOG_ORDER = ("commit_no", "run_id", "signature")
UPLOAD_LOG_SCHEMA = table(
    UPLOAD_SCHEMA, kept=BooleanType(), commit_no=LONG, run_id=TEXT
)
ERROR_LOG_SCHEMA = table(ERROR_HISTORY_SCHEMA, path=TEXT)
REJECTS_SCHEMA = table(
    path=TEXT,
    line_no=LONG,
    seller=TEXT,
    price=DOUBLE,
    price_rank=LONG,
    reason=TEXT,
    run_id=TEXT,
)

_ROW_ID_SCHEMA = table(row_id=LONG)


class Store:
    """State store of three journals: `master` (offers, errors, file ledger), `uploads` (queue, id ledger), `published`.

    A run's offers, errors, ledger rows and publications are committed atomically.
    Tables that were never written read as empty. Parts are compacted into one every `runs_per_part` runs.
    """

    def __init__(self, spark: SparkSession, root: str, runs_per_part: int = 64):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.runs_per_part = runs_per_part
        self.master = Journal(spark, f"{self.root}/master")
        self.uploads = Journal(spark, f"{self.root}/uploads")
        self.published = Journal(spark, f"{self.root}/published", leader=self.master)

    def adopt(
        self,
        offers: str | None = None,
        errors: str | None = None,
        file_ledger: str | None = None,
        id_ledger: str | None = None,
    ) -> "Store":
        """Bootstrap the store from existing Parquet tables, which are read in place and never modified."""
        master_tables = {"offers": offers, "errors": errors, "file_ledger": file_ledger}
        for journal, tables in (
            (self.master, master_tables),
            (self.uploads, {"id_ledger": id_ledger}),
        ):
            locations = {
                name: location for name, location in tables.items() if location
            }
            if locations and journal.commits():
                raise ValueError(
                    f"{journal.root} has history already, so it cannot adopt other tables"
                )
            if locations:
                with journal.begin("adopted") as draft:
                    for name, location in locations.items():
                        draft.link(name, location)
        return self

    def offers(self) -> DataFrame:
        """Read the master offers table for all routes. Its schema is that of its oldest part."""
        return self.master.read("offers", self.offer_schema() or OFFER_HISTORY_SCHEMA)

    def errors(self) -> DataFrame:
        """Read the master table of failed captures. Its schema is that of its oldest rows."""
        return self.master.read("errors", self.error_schema() or ERROR_LOG_SCHEMA)

    def rejects(self) -> DataFrame:
        """Read the quarantine table of offers that failed validation, each with its rejection reason."""
        return self.master.read("rejects", REJECTS_SCHEMA)

    def file_ledger(self) -> DataFrame:
        """Read the ledger of all processed file versions."""
        return self.master.read("file_ledger", FILE_LOG_SCHEMA)

    def id_ledger(self) -> DataFrame:
        """Read the ledger of uploads that were fetched, or superseded (not `kept`) by a newer one of the same name."""
        return self.uploads.read("id_ledger", UPLOAD_LOG_SCHEMA)

    def fetch_queue(self) -> DataFrame:
        """Read all uploads ever queued. Those missing from the id ledger are still pending."""
        return self.uploads.read("queue", UPLOAD_SCHEMA)

    def uploads_after(
        self, n_commits: int, commits: Sequence[Commit]
    ) -> tuple[DataFrame, DataFrame]:
        """Read the queue and id ledger rows added after the first `n_commits` commits.

        Falls back to a full read of both tables if those parts have expired.
        """
        schemas = {"queue": QUEUED_UPLOAD_SCHEMA, "id_ledger": UPLOAD_LOG_SCHEMA}
        try:
            return tuple(
                self.uploads.read(*spec, commits[n_commits:])
                for spec in schemas.items()
            )
        except FileNotFoundError:
            return tuple(self.uploads.read(*spec, commits) for spec in schemas.items())

    def offer_schema(self, draft: Draft | None = None) -> StructType | None:
        """Return the offer history's schema, if any. Each part conforms to the previous one, so all share it."""
        return self._stored_schema("offers", draft)

    def error_schema(self, draft: Draft | None = None) -> StructType | None:
        """Return the error history's schema, if any. A non-default schema is ignored if the table is empty."""
        schema = self._stored_schema("errors", draft)
        if schema is None or schema.names == ERROR_LOG_SCHEMA.names:
            return schema
        return (
            None
            if self.master.read("errors", schema, draft and draft.earlier).isEmpty()
            else schema
        )

    def append_offers(
        self,
        draft: Draft,
        run_id: str,
        offers: DataFrame,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Append offers to a master commit, conformed to the history's `schema`, and return the stored rows.

        `row_id` increases in append order, with gaps. An input `row_id` ordering or `run_id` is preserved.
        """
        last_row_id = self._last_row_id(draft)
        position = (
            col("row_id")
            if "row_id" in offers.columns
            else monotonically_increasing_id() + 1
        )
        data_cols = (
            column(name) for name in offers.columns if name not in ("row_id", "run_id")
        )
        df = offers.select(
            (position + last_row_id).alias("row_id"),
            _resolve_run_id(offers, run_id).alias("run_id"),
            *data_cols,
        )
        stored_df = draft.append(
            "offers",
            conform_to_schema(df, schema or self.offer_schema(draft) or df.schema),
        )
        draft.facts["last_row_id"] = (
            self._greatest_row_id(draft.location("offers")) or last_row_id
        )
        return stored_df

    def append_errors(
        self,
        draft: Draft,
        run_id: str,
        errors: DataFrame,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Append errors to a master commit and return the stored rows. Rebalances to avoid small files."""
        df = errors.withColumn("run_id", _resolve_run_id(errors, run_id))
        return draft.append(
            "errors",
            conform_to_schema(
                df, schema or self.error_schema(draft) or ERROR_LOG_SCHEMA
            ).hint("rebalance"),
        )

    def append_rejects(self, draft: Draft, run_id: str, rejects: DataFrame) -> None:
        """Append rejected offers to a master commit. Rebalances to avoid small files."""
        draft.append(
            "rejects",
            conform_to_schema(_stamped(rejects, draft, run_id), REJECTS_SCHEMA).hint(
                "rebalance"
            ),
        )

    def record_files(self, draft: Draft, run_id: str, files: DataFrame) -> None:
        """Record (path, signature) pairs as processed in a master commit."""
        draft.append(
            "file_ledger",
            conform_to_schema(_stamped(files, draft, run_id), FILE_LOG_SCHEMA),
        )

    def record_uploads(self, draft: Draft, run_id: str, uploads: DataFrame) -> None:
        """Record uploads as fetched or superseded in an uploads commit."""
        draft.append(
            "id_ledger",
            conform_to_schema(_stamped(uploads, draft, run_id), UPLOAD_LOG_SCHEMA),
        )

    def queue_uploads(self, draft: Draft, uploads: DataFrame) -> None:
        """Add uploads to the fetch queue in an uploads commit."""
        draft.append("queue", conform_to_schema(uploads, QUEUED_UPLOAD_SCHEMA))

    def tidy(self, committed_draft: Draft) -> None:
        """Compact the small parts of recent runs if due after this commit. Skipped on a concurrent write conflict."""
        if since := get_compaction_start(
            committed_draft.entry.number, self.runs_per_part
        ):
            with suppress(ConcurrentWriteError):
                self.begin_compaction(committed_draft.journal, since)()

    def begin_compaction(
        self, journal: Journal, since: int = 0
    ) -> Callable[[], object]:
        """Write compacted parts for a journal's append-only tables and return a callback that commits them.

        No rows change, and runs may keep appending between the two steps.
        """
        schemas = {"id_ledger": UPLOAD_LOG_SCHEMA, "queue": QUEUED_UPLOAD_SCHEMA}
        if journal.root == self.master.root:
            history_schemas = {
                "offers": self.offer_schema(),
                "errors": self.error_schema() or ERROR_LOG_SCHEMA,
            }
            schemas = {
                **history_schemas,
                "rejects": REJECTS_SCHEMA,
                "file_ledger": FILE_LOG_SCHEMA,
            }
        commit_fns = run_concurrently(
            self.spark,
            [
                partial(journal.begin_compaction, *spec, since=since)
                for spec in schemas.items()
            ],
        )
        return lambda: [commit_fn() for commit_fn in commit_fns]

    def compact_ledgers(self) -> None:
        """Compact each ledger to one part, keeping the latest row per path or id. Pending files are unaffected."""
        latest_per_path = partial(keep_last, keys=["path"], order=FILE_LOG_ORDER)
        latest_per_id = partial(keep_last, keys=["file_id"], order=["commit_no"])
        self.master.begin_compaction("file_ledger", FILE_LOG_SCHEMA, latest_per_path)()
        self.uploads.begin_compaction("id_ledger", UPLOAD_LOG_SCHEMA, latest_per_id)()

    def _stored_schema(self, name: str, draft: Draft | None) -> StructType | None:
        parts = self.master.parts(name, draft and draft.earlier)
        return self.spark.read.parquet(parts[-1].location).schema if parts else None

    def _last_row_id(self, draft: Draft) -> int:
        """Return the last `row_id`. Commit metadata carries it, so only the first run after `adopt` scans for it."""
        if "last_row_id" in draft.facts:
            return draft.facts["last_row_id"]
        max_row_ids = (
            self._greatest_row_id(part.location)
            for part in reversed(self.master.parts("offers", draft.earlier))
        )
        return next(filter(None, max_row_ids), 0)

    def _greatest_row_id(self, location: str) -> int | None:
        return (
            read_parquet_folders(self.spark, [location], _ROW_ID_SCHEMA)
            .agg(F.max("row_id"))
            .first()[0]
        )


def _resolve_run_id(df: DataFrame, run_id: str) -> Column:
    return coalesce("run_id", lit(run_id)) if "run_id" in df.columns else lit(run_id)


def _stamped(df: DataFrame, draft: Draft, run_id: str) -> DataFrame:
    return df.withColumns({"run_id": lit(run_id), "commit_no": lit(draft.entry.number)})
