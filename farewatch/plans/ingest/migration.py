"""Migrate from a legacy single-machine setup that stored its tables as Parquet and its state as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from farewatch.plans.datasets.merger import load_run_files
from farewatch.plans.ingest.discovery import read_with_extra_columns
from farewatch.plans.store import Store
from farewatch.schemas import ERROR_HISTORY_SCHEMA, OFFER, TEXT, table
from farewatch.sources.json_state import read_entries, read_list_values
from farewatch.sources.tabular import ORIGIN_COLUMNS


def migrate(
    store: Store,
    run_id: str,
    offers: str | None = None,
    errors_path: str | None = None,
    signatures_path: str | None = None,
    fetched_ids_path: str | None = None,
) -> None:
    """Import legacy tables and state into the store as a single run.

    `offers` and `errors_path` point to Parquet files with the Portuguese headers; the last path component may be
    a glob pattern. `signatures_path` points to a JSON object mapping paths to signatures, and `fetched_ids_path` to
    one with lists of upload IDs. Unlike in a merge, an unreadable file fails the job, as history must be complete.

    The master tables keep every source column, so later runs also populate extras such as `Horário4`. Only
    `EM_AMBAS` is dropped, as it is derived when publishing. The files are rejected if they have a column that is
    missing from the store's existing history schema.
    """
    spark = store.spark
    with store.master.begin(run_id) as draft:
        if offers:
            df = _read_history(
                spark, offers, table(OFFER, run_id=TEXT), reserved="row_id"
            )
            store.append_offers(
                draft, run_id, df, _widen_history_schema(store.offer_schema(draft), df)
            )
        if errors_path:
            df = _read_history(
                spark, errors_path, ERROR_HISTORY_SCHEMA, reserved="path"
            ).drop("in_both")
            schema = _widen_history_schema(store.error_schema(draft), df) or table(
                df.schema, path=TEXT
            )
            store.append_errors(draft, run_id, df, schema)
        if signatures_path:
            entries = read_entries(spark, signatures_path).toDF("path", "signature")
            store.record_files(
                draft,
                run_id,
                entries.withColumn("path", substring_index("path", "/", -2)),
            )
        if fetched_ids_path:
            file_ids = read_list_values(spark, fetched_ids_path).toDF("file_id")
            with store.uploads.begin(run_id) as uploads_draft:
                store.record_uploads(
                    uploads_draft,
                    run_id,
                    file_ids.subtract(store.id_ledger().select("file_id")),
                )


def _read_history(
    spark: SparkSession, location: str, base_schema: StructType, reserved: str
) -> DataFrame:
    folder, _, pattern = location.rpartition("/")
    files = load_run_files(spark, folder or ".", pattern)
    if unreadable := files.skipped().first():
        raise ValueError(f"Cannot read {unreadable.path}: {unreadable.error}")
    if not files.variants:
        raise FileNotFoundError(f"No file matches {location}")
    return read_with_extra_columns(files, base_schema, [reserved]).drop(*ORIGIN_COLUMNS)


def _widen_history_schema(
    history_schema: StructType | None, df: DataFrame
) -> StructType | None:
    if history_schema and (
        extra_cols := [
            name for name in df.columns if name not in (*history_schema.names, "run_id")
        ]
    ):
        raise ValueError(
            f"The store's history has no room for the column(s) {extra_cols}"
        )
    return history_schema
