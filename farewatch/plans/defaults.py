"""Default settings and initial state for the built-in queries, fixed so that results are reproducible."""

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from farewatch.functions.dates import format_run_label
from farewatch.plans.collect.uploads import Watch
from farewatch.plans.ingest.extractor import Extractor
from farewatch.plans.ingest.publishing import Outputs
from farewatch.plans.store import Store
from farewatch.sources.captures import CaptureTable
from farewatch.sources.tables import read_captures, read_rules, table_path
from farewatch.sources.workspace import new_work_folder

RUN_MOMENT = datetime(2026, 1, 5, 9, tzinfo=timezone.utc)
RUN_ID = format_run_label(RUN_MOMENT)
WATCH = Watch("fld_capturas")
HOLDOUT_FROM = date(2025, 11, 20)


def create_store(spark: SparkSession, tables_dir: str, **seed_tables: str) -> Store:
    """Create a store in the shared work folder, seeded from the named input tables, e.g. `offers="offer_history"`."""
    locations = {
        store_table: table_path(tables_dir, input_table)
        for store_table, input_table in seed_tables.items()
    }
    return Store(spark, new_work_folder(spark, "store")).adopt(**locations)


def create_store_with_history(spark: SparkSession, tables_dir: str) -> Store:
    """Create a store seeded from the offer history, error history and file ledger input tables."""
    return create_store(
        spark,
        tables_dir,
        offers="offer_history",
        errors="error_history",
        file_ledger="file_ledger",
    )


def create_table_extractor(
    store: Store, tables_dir: str, outputs: Outputs | None
) -> Extractor:
    """Create an extractor that reads the `captures` table and uses the sellers in the `seller_names` table."""
    source = CaptureTable(read_captures(store.spark, tables_dir))
    return Extractor(store, source, read_rules(store.spark, tables_dir), outputs)
