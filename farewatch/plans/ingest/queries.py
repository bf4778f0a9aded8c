"""Ingestion queries over a directory of input tables. Each run uses a new store and returns the data it wrote."""

import math

from pyspark.sql import DataFrame, SparkSession

from farewatch.operators.ordering import with_global_row_number
from farewatch.plans.defaults import (
    RUN_ID,
    RUN_MOMENT,
    WATCH,
    create_store,
    create_store_with_history,
    create_table_extractor,
)
from farewatch.plans.extract.trials import collect_plausible_sellers
from farewatch.plans.ingest import publishing
from farewatch.plans.ingest.accounting import run_totals
from farewatch.plans.ingest.backfill import backfill_sellers
from farewatch.plans.ingest.consolidation import flag_errors
from farewatch.plans.ingest.extractor import Extractor, generate_run_labels
from farewatch.plans.ingest.ledger import (
    get_latest_signatures,
    mark_processed,
    find_pending_files,
)
from farewatch.plans.ingest.publishing import Outputs
from farewatch.plans.ingest.sheets import append_sheets
from farewatch.plans.ingest.workflow import FetchedCaptures, collect_and_extract
from farewatch.plans.store import Store
from farewatch.schemas import ID_LEDGER_SCHEMA, OFFER, OFFER_COLUMNS, table
from farewatch.sources.journal import Journal
from farewatch.sources.tables import read_captures, read_offers, read_rules, read_table
from farewatch.sources.workspace import new_work_folder

BACKLOG_RUNS = 4


def pending_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return new or changed captures, numbered in path order.

    The next run would process these files. They are detected by size and modification time without reading any pages.
    """
    pending = find_pending_files(
        read_table(spark, tables_dir, "captures"),
        read_table(spark, tables_dir, "file_ledger"),
    )
    return with_global_row_number(
        pending.select("path", "signature", "previous_signature", "reason"), ["path"]
    )


def upsert_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark all captures as processed and return the latest file ledger entry for each path.

    Use this to skip a backlog that is not worth extracting.
    """
    store = create_store(spark, tables_dir, file_ledger="file_ledger")
    mark_processed(store, read_table(spark, tables_dir, "captures"), RUN_ID)
    return get_latest_signatures(store.file_ledger())


def ingest_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one incremental ingest on the existing history, publish all outputs and return the master offers.

    Only new and changed captures are parsed. Their rows are appended, and existing rows are never overwritten.
    """
    return (
        _create_store_after_one_run(spark, tables_dir, Outputs())
        .offers()
        .select("run_id", *OFFER_COLUMNS)
    )


def ingest_cycle_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the published error log after one run, falling back to the master tables if nothing was published.

    The flag distinguishes captures with no offers from those that still produced offers, in the same or a later run.
    """
    store = _create_store_after_one_run(
        spark, tables_dir, Outputs(snapshot=None, report=False)
    )
    if store.published.latest("errors"):
        return publishing.read_published_errors(store.published)
    return flag_errors(store.errors(), store.offers()).select(
        *publishing.PUBLISHED_ERROR_SCHEMA.names
    )


def ingest_delta_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the delta snapshot of one run. It holds only that run's offers, so its cost is independent of history size."""
    store = _create_store_after_one_run(
        spark, tables_dir, Outputs(consolidated=False, snapshot="delta", report=False)
    )
    return publishing.read_run_snapshot(store.published, RUN_ID)


def ingest_backlog_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the pending captures in batches of a quarter of the backlog and return per-run totals.

    When catching up after an outage, capping the batch size limits the work lost to a single failure.
    """
    extractor = create_table_extractor(
        create_store(spark, tables_dir, file_ledger="file_ledger"),
        tables_dir,
        outputs=None,
    )
    extractor.run_backlog(
        generate_run_labels(RUN_MOMENT),
        limit=math.ceil(extractor.pending().count() / BACKLOG_RUNS),
    )
    return run_totals(extractor.store)


def error_log_after_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the backlog into the existing history a quarter at a time and return the published error log.

    Each run publishes incrementally on top of the previous one, but still updates the flags of all earlier errors for its files.
    """
    store = create_store_with_history(spark, tables_dir)
    outputs = Outputs(snapshot=None, report=False)
    publishing.publish_store(store, "adopted", outputs)
    extractor = create_table_extractor(store, tables_dir, outputs)
    extractor.run_backlog(
        generate_run_labels(RUN_MOMENT),
        limit=math.ceil(extractor.pending().count() / BACKLOG_RUNS),
    )
    return publishing.read_published_errors(
        store.published, publishing.FLAGGED_ERROR_SCHEMA
    )


def backfill_new_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the history from captures that mention a plausible unlisted seller and return the master offers.

    Regular runs skip captures already in the ledger. This query treats every name that passes the plausibility checks as approved.
    """
    captures = read_captures(spark, tables_dir)
    rules = read_rules(spark, tables_dir)
    store = create_store_with_history(spark, tables_dir)
    backfill_sellers(
        store, captures, rules, collect_plausible_sellers(captures, rules), RUN_ID
    )
    return store.offers().select("run_id", *OFFER_COLUMNS)


def collect_extract_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch and extract new uploads, then return the published offers with their upload IDs.

    This runs the pipeline end to end, as a scheduler would.
    """
    store = create_store(spark, tables_dir, id_ledger="id_ledger")
    inbox = FetchedCaptures(store, read_captures(spark, tables_dir))
    extractor = Extractor(store, inbox, read_rules(spark, tables_dir))
    collect_and_extract(
        extractor, read_table(spark, tables_dir, "upload_manifest"), WATCH, RUN_ID
    )
    return publishing.read_published_offers(
        store.published, table(ID_LEDGER_SCHEMA, OFFER)
    )


def append_reports_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append manually maintained spreadsheet rows to the offer history and return the appended rows.

    Manually entered prices are parsed, ranked and validated so that reports can combine them with extracted offers.
    """
    store = create_store(spark, tables_dir, offers="offer_history")
    return append_sheets(
        store, read_table(spark, tables_dir, "report_rows"), RUN_ID
    ).select(*OFFER_COLUMNS)


def flag_errors_with_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each logged error by whether its file also produced offers.

    Only errors from files with no offers indicate missing data.
    """
    return flag_errors(
        read_table(spark, tables_dir, "error_history"), read_offers(spark, tables_dir)
    )


def publish_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history along with a snapshot and return the consolidated offers.

    The published output contains only monitored routes and uses the column headers that analysts expect.
    """
    return publishing.read_published_offers(
        _publish_history(spark, tables_dir, Outputs(report=False))
    )


def export_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the spreadsheet report and read back its offers table.

    The round trip verifies that the export preserves quotes, accents and line breaks.
    """
    return publishing.read_run_report(
        _publish_history(spark, tables_dir, Outputs(consolidated=False, snapshot=None)),
        RUN_ID,
    )


def _create_store_after_one_run(
    spark: SparkSession, tables_dir: str, outputs: Outputs
) -> Store:
    store = create_store_with_history(spark, tables_dir)
    create_table_extractor(store, tables_dir, outputs).run(RUN_ID)
    return store


def _publish_history(spark: SparkSession, tables_dir: str, outputs: Outputs) -> Journal:
    journal = Journal(spark, new_work_folder(spark, "published"))
    errors = read_table(spark, tables_dir, "error_history")
    publishing.publish(journal, read_offers(spark, tables_dir), errors, RUN_ID, outputs)
    return journal
