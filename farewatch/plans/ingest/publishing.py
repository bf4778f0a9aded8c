"""Publish a run's outputs: the consolidated tables, a snapshot, and a CSV report for spreadsheets.

All outputs use the history columns with the Portuguese headers. Publishing is part of the run's commit, so the
consolidated and master tables are updated atomically, a failed run publishes nothing, and earlier snapshots are
unchanged. A store publishes incrementally: all three outputs reuse the parts of their previous versions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, expr, to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from farewatch.functions.columns import column
from farewatch.operators.conform import conform_to_schema
from farewatch.plans.ingest.consolidation import (
    Consolidator,
    flag_errors,
    flagged_error_schema,
    filter_monitored_offers,
)
from farewatch.plans.store import Store
from farewatch.rules import MONITORED_ROUTES
from farewatch.schemas import DATE, ERROR, OFFER, TEXT, table
from farewatch.session import run_concurrently
from farewatch.sources.delivery import (
    Replacement,
    list_pending_replacements,
    new_staging_folder,
)
from farewatch.sources.headers import from_headers, rename_to_headers
from farewatch.sources.journal import Draft, Journal
from farewatch.sources.location import Location
from farewatch.sources.tables import create_empty_df

OFFER_SHEET = "OFERTAS"
ERROR_SHEET = "ERRO_MONITORAMENTO"
FLAGGED_ERROR_SCHEMA = table(ERROR, in_both=TEXT)
PUBLISHED_ERROR_SCHEMA = table(table(run_id=TEXT), FLAGGED_ERROR_SCHEMA)

# Use standard CSV quoting and preserve whitespace and line breaks inside cells.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Sidecar file that stores a sheet's schema next to its CSV files.
_SHEET_SCHEMA_FILE = "_columns.json"


@dataclass(frozen=True)
class Outputs:
    """Configures which outputs to publish.

    If `data_folder` is set, the snapshot is moved there as 'OFERTAS_<run>.parquet' instead of staying in the store,
    so the merger and the explorer find it with the other run files. The folder must be on the store's file system.
    Snapshots there must be self-contained, so a cumulative snapshot is a full copy.
    """

    routes: Sequence[str] = MONITORED_ROUTES
    consolidated: bool = True
    snapshot: Literal["cumulative", "delta"] | None = "cumulative"
    report: bool = True
    data_folder: str | None = None


def publish(
    journal: Journal,
    offers: DataFrame,
    errors: DataFrame,
    run_id: str,
    outputs: Outputs = Outputs(),
) -> None:
    """Publish the given tables in full under `run_id`: offers for the monitored routes and errors for all routes."""
    monitored = filter_monitored_offers(offers, outputs.routes)
    draft = journal.begin(run_id)

    def write_errors() -> None:
        flagged = conform_to_schema(
            flag_errors(errors, offers), flagged_error_schema(errors.schema)
        )
        if outputs.consolidated and not errors.isEmpty():
            flagged = draft.overwrite("errors", rename_to_headers(flagged)).toDF(
                *flagged.columns
            )
        if outputs.report:
            _write_sheet(flagged, draft.location(ERROR_SHEET))

    with draft:
        write_tasks = [write_errors] if outputs.consolidated or outputs.report else []
        if outputs.consolidated:
            write_tasks.append(
                partial(draft.overwrite, "offers", rename_to_headers(monitored))
            )
        if outputs.report:
            write_tasks.append(
                partial(_write_sheet, monitored, draft.location(OFFER_SHEET))
            )
        if (
            outputs.snapshot == "cumulative"
            and outputs.consolidated
            and not outputs.data_folder
        ):
            draft.link("snapshots", draft.location("offers"))
        elif outputs.snapshot:
            snapshot_offers = (
                offers.where(col("run_id") == run_id)
                if outputs.snapshot == "delta"
                else offers
            )
            write_tasks.append(
                partial(
                    _write_snapshot,
                    draft,
                    filter_monitored_offers(snapshot_offers, outputs.routes),
                    outputs,
                )
            )
        run_concurrently(journal.spark, write_tasks)
    deliver_snapshots(journal, outputs)


def publish_store(store: Store, run_id: str, outputs: Outputs = Outputs()) -> None:
    """Sync a store's outputs with its master tables, reading only the rows added since the last publication.

    A delta snapshot contains the offers of `run_id`, so it requires a scan of the history.
    """
    with store.published.begin(run_id) as draft:
        offers = store.offers()
        delta = (
            offers.where(col("run_id") == run_id)
            if outputs.snapshot == "delta"
            else None
        )
        _append_to_outputs(
            store,
            draft,
            {"offers": offers.limit(0), "errors": store.errors().limit(0)},
            delta,
            outputs,
        )
    deliver_snapshots(store.published, outputs)


def stage_publication(
    store: Store,
    run_draft: Draft,
    new_offers: DataFrame,
    new_errors: DataFrame,
    outputs: Outputs,
) -> None:
    """Stage the outputs for the store's history plus a run's new rows as part of that run's commit.

    A run with no new rows publishes nothing once the history has both offers and errors. If the only output is a
    delta snapshot, the history files are not listed.
    """
    if (
        new_offers.isEmpty()
        and new_errors.isEmpty()
        and not (store.offers().isEmpty() or store.errors().isEmpty())
    ):
        return
    new_rows = {"offers": new_offers, "errors": new_errors}
    _append_to_outputs(
        store,
        replace(run_draft, journal=store.published),
        new_rows,
        new_offers,
        outputs,
    )


def deliver_snapshots(journal: Journal, outputs: Outputs) -> None:
    """Move committed snapshots to the data folder, including any left undelivered by an interrupted run."""
    spark, folder = journal.spark, outputs.data_folder
    if not folder:
        return
    outbox_dir, data_dir = (
        Location(spark, location).qualified()
        for location in (f"{journal.root}/outbox", folder)
    )
    for replacement in list_pending_replacements(spark, data_dir):
        if replacement.written.startswith(f"{outbox_dir}/"):
            replacement.complete(spark)
    for part in journal.parts("outbox"):
        source = Location(spark, part.location).qualified()
        target = f"{data_dir}/OFERTAS_{part.label}.parquet"
        Replacement(source, target, new_staging_folder(spark, data_dir)).record(
            spark
        ).complete(spark)


def get_published_folders(
    journal: Journal, name: str, run_id: str | None = None
) -> list[str]:
    """Return the folders that make up an output, as of `run_id` or else the latest publication that includes it.

    `name` is 'offers', 'errors', 'snapshots' or a sheet name. Any Parquet or CSV reader can open the folders.
    """
    parts_per_commit = (
        journal.parts(name, [commit])
        for commit in reversed(journal.commits())
        if commit.label == run_id
    )
    parts = next(filter(None, parts_per_commit), []) if run_id else journal.parts(name)
    return [part.location for part in parts if part.last == parts[-1].last]


def read_published_offers(journal: Journal, schema: StructType = OFFER) -> DataFrame:
    """Read the consolidated offers."""
    return _read(journal, get_published_folders(journal, "offers"), schema)


def read_published_errors(
    journal: Journal, schema: StructType = PUBLISHED_ERROR_SCHEMA
) -> DataFrame:
    """Read the consolidated errors, including `run_id` and the `in_both` flag."""
    return _read(journal, get_published_folders(journal, "errors"), schema)


def read_run_snapshot(
    journal: Journal, run_id: str, schema: StructType = OFFER
) -> DataFrame:
    """Read a run's snapshot from the store, or return an empty DataFrame if there is none."""
    return _read(journal, get_published_folders(journal, "snapshots", run_id), schema)


def read_run_report(
    journal: Journal, run_id: str, sheet: str = OFFER_SHEET
) -> DataFrame:
    """Read one sheet of a run's report with all its columns. Dates are dd/MM/yyyy strings, and empty cells are null."""
    spark = journal.spark
    folders = get_published_folders(journal, sheet, run_id)
    if not folders:
        return _format_as_sheet(
            create_empty_df(
                spark, OFFER if sheet == OFFER_SHEET else FLAGGED_ERROR_SCHEMA
            )
        )
    schema = StructType.fromJson(
        json.loads(Location(spark, f"{folders[0]}/{_SHEET_SCHEMA_FILE}").read())
    )
    csv_schema = rename_to_headers(create_empty_df(spark, schema)).schema
    return (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS)
        .csv(folders)
        .toDF(*schema.names)
    )


def publication_totals(journal: Journal) -> DataFrame:
    """Aggregate the consolidated offers by route and errors by flag into (kind, label, n_rows, n_files, price_sum)."""
    finite_price = "IF(abs(price) < double('inf'), price, NULL) AS price"
    offers = read_published_offers(journal).selectExpr(
        "'offer' AS kind", "upper(route) AS label", "file_name", finite_price
    )
    combined = offers.union(
        read_published_errors(journal).selectExpr(
            "'error'", "in_both", "file_name", "NULL"
        )
    )
    agg_exprs = (
        "count(*) AS n_rows",
        "count(DISTINCT file_name) AS n_files",
        "sum(price) AS price_sum",
    )
    return combined.groupBy("kind", "label").agg(*map(expr, agg_exprs))


def _append_to_outputs(
    store: Store,
    draft: Draft,
    new_rows: Mapping[str, DataFrame],
    delta: DataFrame | None,
    outputs: Outputs,
) -> None:
    consolidator = Consolidator(store, draft, new_rows)

    def append_offers() -> None:
        offers = consolidator.offers(outputs.routes)
        if outputs.consolidated:
            offers.show_as("offers")
        if outputs.report:
            draft.link(OFFER_SHEET, *offers.render("offer_sheet_parts", _write_sheet))
        if outputs.snapshot == "cumulative" and outputs.data_folder:
            _write_snapshot(draft, offers.read(), outputs)
        elif outputs.snapshot == "cumulative":
            draft.link("snapshots", *offers.parts)

    def append_errors() -> None:
        errors = consolidator.errors()
        if outputs.consolidated and not errors.read().isEmpty():
            errors.show_as("errors")
        if outputs.report:
            draft.link(ERROR_SHEET, *errors.render("error_sheet_parts", _write_sheet))

    write_tasks = [append_errors] if outputs.consolidated or outputs.report else []
    if write_tasks or outputs.snapshot == "cumulative":
        write_tasks.append(append_offers)
    if outputs.snapshot == "delta":
        write_tasks.append(
            partial(
                _write_snapshot,
                draft,
                filter_monitored_offers(delta, outputs.routes),
                outputs,
            )
        )
    run_concurrently(store.spark, write_tasks)


def _write_snapshot(draft: Draft, offers: DataFrame, outputs: Outputs) -> None:
    """Write a snapshot. For a data folder, cast dates to midnight timestamps to match the other run files."""
    if outputs.data_folder:
        date_cols = (field.name for field in offers.schema if field.dataType == DATE)
        offers = offers.withColumns(
            {name: column(name).cast("timestamp_ntz") for name in date_cols}
        )
    draft.append(
        "outbox" if outputs.data_folder else "snapshots", rename_to_headers(offers)
    )


def _format_as_sheet(rows: DataFrame) -> DataFrame:
    def format_column(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return to_json(value)
        return date_format(value, "dd/MM/yyyy") if field.dataType == DATE else value

    return rows.select(
        *(
            format_column(field).alias(field.name)
            for field in rows.schema
            if field.name != "run_id"
        )
    )


def _write_sheet(rows: DataFrame, location: str) -> None:
    sheet = _format_as_sheet(rows)
    rename_to_headers(sheet).write.options(**_CSV_OPTIONS).csv(location)
    Location(rows.sparkSession, f"{location}/{_SHEET_SCHEMA_FILE}").create(
        sheet.schema.json()
    )


def _read(journal: Journal, folders: Sequence[str], schema: StructType) -> DataFrame:
    return (
        from_headers(journal.spark.read.parquet(*folders), schema)
        if folders
        else create_empty_df(journal.spark, schema)
    )
