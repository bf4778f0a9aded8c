"""Airfare monitoring on Spark: collect prints, extract and publish their offers, merge and explore run files."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module
from textwrap import fill, indent

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farewatch.functions.dates import format_run_label
from farewatch.functions.files import FILE_KINDS, name_matches
from farewatch.plans.collect.collector import FetchFailed, collect, copy_by_id
from farewatch.plans.collect.uploads import Watch
from farewatch.plans.datasets.catalog import inventory, schema_drift
from farewatch.plans.datasets.continuity import COMPARED_HEADERS, snapshot_continuity
from farewatch.plans.datasets.dashboard import Dashboard, Remote
from farewatch.plans.datasets.explorer import (
    TOP_COUNTS,
    Explorer,
    preview,
    build_chart_data,
)
from farewatch.plans.datasets.merger import RUN_FILE_PATTERN, load_run_files, merge
from farewatch.plans.datasets.mirror import (
    SyncFailed,
    copy_by_path,
    build_mirror_plan,
    sync_mirror,
)
from farewatch.plans.ingest.extractor import Extractor, generate_run_labels
from farewatch.plans.ingest.migration import migrate
from farewatch.plans.ingest.publishing import (
    ERROR_SHEET,
    OFFER_SHEET,
    Outputs,
    publish_store,
    get_published_folders,
)
from farewatch.plans.ingest.recovery import rebuild_history
from farewatch.plans.ingest.workflow import collect_and_extract
from farewatch.plans.store import Store
from farewatch.rules import DEFAULT_RULES, LOCAL_ZONE, MONITORED_ROUTES, Rules
from farewatch.schemas import CAPTURES_SCHEMA, UPLOAD_MANIFEST_SCHEMA
from farewatch.session import build_session
from farewatch.sources.captures import CaptureFolder, pdf_pages, text_pages
from farewatch.sources.faults import StorageError
from farewatch.sources.folders import Folder, TransferFn, list_files
from farewatch.sources.journal import Journal
from farewatch.sources.name_ranges import make_s3_lister
from farewatch.sources.workspace import scratch_space
from farewatch.streaming.fares import FareBoard, FareDropAlerts
from farewatch.streaming.health import ErrorFlags, HourlyHealth, RobotCheckEpisodes
from farewatch.streaming.ingestion import start_inbox_polling
from farewatch.streaming.run_files import MergedRunFiles
from farewatch.streaming.runner import Schedule
from farewatch.streaming.sources import read_parquet_stream
from farewatch.streaming.uploads import start_collector

log = logging.getLogger(__name__)

PAGE_DECODERS = {"pdf": pdf_pages, "text": text_pages}
CAPTURE_VIEWS = {"hourly-health": HourlyHealth, "robot-checks": RobotCheckEpisodes}
STORE_VIEWS = {
    "error-flags": ErrorFlags,
    "fare-board": FareBoard,
    "fare-drops": FareDropAlerts,
}
PLAN_PACKAGES = (
    "extract",
    "collect",
    "ingest",
    "datasets",
    "history",
    "market",
    "models",
)
QUERY_PACKAGES = (*(f"plans.{subject}" for subject in PLAN_PACKAGES), "streaming")

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("farewatch").setLevel(logging.INFO)
    spark = spark or build_session(args.cores)
    try:
        with scratch_space(spark):
            args.command(spark, args)
    except (FetchFailed, SyncFailed, StorageError) as failure:
        log.error("%s", failure)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's `queries` module, by name."""
    modules = [
        import_module(f"farewatch.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if getattr(value, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Start a store from existing Parquet history and ledgers, without copying them."""
    Store(spark, args.store).adopt(
        args.offers, args.errors, args.file_ledger, args.id_ledger
    )


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Take over published Parquet files and JSON state files, so that nothing is fetched or extracted again."""
    migrate(
        Store(spark, args.store),
        _resolve_run_id(args),
        args.offers,
        args.errors,
        args.signatures,
        args.fetched_ids,
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Recover lost master offers from the overlapping run snapshots of a folder."""
    rebuild_history(Store(spark, args.store), args.folder, args.pattern).files.groupBy(
        "status"
    ).count().show()


def _collect(spark: SparkSession, args: Arguments) -> None:
    """List the uploads not seen before, fetch them into the inbox, and remember their ids."""
    manifest = spark.read.parquet(args.manifest)
    collect(
        Store(spark, args.store),
        manifest,
        _build_watch(args),
        _resolve_run_id(args),
        _build_transfer(spark, args),
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the new and changed prints of the inbox, append them to the history, and publish."""
    if args.until_done:
        _build_extractor(spark, args).run_backlog(
            generate_run_labels(datetime.now(timezone.utc), args.zone), args.limit
        )
    else:
        _build_extractor(spark, args).run(_resolve_run_id(args), args.limit)


def _reextract(spark: SparkSession, args: Arguments) -> None:
    """Extract prints again although they have not changed, such as after adding sellers."""
    extractor = _build_extractor(spark, args)
    extractor.reextract(
        _resolve_run_id(args),
        extractor.source.listing().where(name_matches(col("path"), args.pattern)),
    )


def _workflow(spark: SparkSession, args: Arguments) -> None:
    """Collect, then extract and publish."""
    extractor = _build_extractor(spark, args)
    manifest = spark.read.parquet(args.manifest)
    collect_and_extract(
        extractor,
        manifest,
        _build_watch(args),
        _resolve_run_id(args),
        _build_transfer(spark, args),
        args.limit,
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Keep extracting the prints that arrive or change in the inbox. A failed cycle is logged and made up for."""
    start_inbox_polling(
        _build_extractor(spark, args), _build_schedule(args), args.limit
    ).awaitTermination()


def _queue(spark: SparkSession, args: Arguments) -> None:
    """Keep queueing the new uploads of the listings that arrive in a folder, and with --remote fetch them."""
    listing = read_parquet_stream(spark, args.manifest, UPLOAD_MANIFEST_SCHEMA)
    store = Store(spark, args.store)
    start_collector(
        listing,
        store,
        _build_watch(args),
        _build_schedule(args),
        _build_transfer(spark, args),
    ).awaitTermination()


def _live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live view current, and show it when it has caught up."""
    journal = Journal(spark, args.out)
    schedule = _build_schedule(args)
    if args.view in STORE_VIEWS:
        view = STORE_VIEWS[args.view](journal)
        query = view.follow(Store(spark, args.source), schedule)
    elif args.view in CAPTURE_VIEWS:
        view = CAPTURE_VIEWS[args.view](journal)
        query = view.start(
            read_parquet_stream(spark, args.source, CAPTURES_SCHEMA), schedule
        )
    else:
        view = MergedRunFiles(journal, args.source)
        query = view.start(schedule)
    query.awaitTermination()
    view.read().show()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Bring the publication up to the history, for stores whose runs publish less, or after a change of routes."""
    publish_store(Store(spark, args.store), _resolve_run_id(args), _build_outputs(args))


def _locate(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that together hold a published table, for readers other than this library."""
    for folder in get_published_folders(
        Store(spark, args.store).published, args.table, args.run_id
    ):
        print(folder)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Compact the Parquet files of a folder into one dataset."""
    options = (
        args.pattern,
        args.recursive,
        args.out,
        args.dedupe_on,
        args.sort_by,
        args.with_source,
    )
    files = merge(spark, args.folder, *options).files
    if args.report:
        files.write.parquet(args.report)


def _continuity(spark: SparkSession, args: Arguments) -> None:
    """Compare each run snapshot of a folder with the one before it, to reveal lost history before a merge."""
    files = load_run_files(
        spark, args.folder, args.pattern, recursive=True, headers=COMPARED_HEADERS
    )
    _write_or_show(snapshot_continuity(files), args.out)


def _explore(spark: SparkSession, args: Arguments) -> None:
    """Write a folder's inventory, schema drift, combined typed table and chart data, and show a preview."""
    explorer = Explorer(spark, args.folder, args.kinds, args.prefix)
    journal = Journal(spark, args.out)
    combined = explorer.export(journal)
    with journal.begin("dashboard") as draft:
        draft.overwrite(
            "inventory",
            inventory(explorer.catalog, explorer.files.folder.name, zone=args.zone),
        )
        draft.overwrite("schema_drift", schema_drift(explorer.files.inspected))
        draft.overwrite("charts", build_chart_data(combined, args.top))
        draft.overwrite("metrics", explorer.metrics()).show()
    preview(combined, args.columns).show()


def _visit(spark: SparkSession, args: Arguments) -> None:
    """Show the dashboard's figures of the mirror, or of the local folder until a sync has succeeded.

    The combined table is kept between visits, and loaded again only when its files have changed.
    """
    remote = None
    if args.sync:
        tree, served, mirror = args.sync
        fetch = copy_by_path(Folder.at(spark, served), Folder.at(spark, mirror))
        remote = Remote(lambda: spark.read.parquet(tree), fetch)
    dashboard = Dashboard(
        Journal(spark, args.out),
        args.folder,
        args.sync and args.sync[2],
        args.kinds,
        args.prefix,
    )
    visit = dashboard.visit(remote, format_run_label(zone=args.zone))
    log.info(
        "Showing the %s folder, %s",
        visit.source,
        "loaded anew" if visit.reloaded else "unchanged",
    )
    visit.summary.orderBy("section", "position").show(visit.summary.count())


def _mirror(spark: SparkSession, args: Arguments) -> None:
    """Plan which remote data files the local folder lacks, and with --remote fetch them."""
    local = Folder.at(spark, args.folder)
    plan = build_mirror_plan(
        spark.read.parquet(args.tree),
        list_files(spark, local, recursive=True),
        local.name,
    )
    fetch = copy_by_path(Folder.at(spark, args.remote), local) if args.remote else None
    sync_mirror(
        Journal(spark, args.out), plan, format_run_label(zone=args.zone), fetch
    ).groupBy("state").count().show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Join the parts of the master tables, and reduce the ledgers to one row per entry. Runs may go on meanwhile."""
    store = Store(spark, args.store)
    store.compact_ledgers()
    for journal in (store.master, store.uploads):
        store.begin_compaction(journal)()


def _obsolete(spark: SparkSession, args: Arguments) -> None:
    """Print the folders of a journal that no new reader needs. The library never removes them itself."""
    for folder in Journal(spark, args.journal).obsolete():
        print(folder)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables, and show its result or write it to a new folder."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args.out)


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=False)


def _resolve_run_id(args: Arguments) -> str:
    return args.run_id or format_run_label(zone=args.zone)


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.once, args.interval, zone=args.zone)


def _build_watch(args: Arguments) -> Watch:
    return Watch(args.folder_id, args.cutoff, args.zone)


def _build_transfer(spark: SparkSession, args: Arguments) -> TransferFn | None:
    return (
        copy_by_id(Folder.at(spark, args.remote), Folder.at(spark, args.inbox))
        if args.remote
        else None
    )


def _rules(spark: SparkSession, args: Arguments) -> Rules:
    return (
        DEFAULT_RULES.with_sellers(spark.read.parquet(args.sellers))
        if args.sellers
        else DEFAULT_RULES
    )


def _build_outputs(args: Arguments) -> Outputs:
    snapshot = None if args.snapshot == "none" else args.snapshot
    return Outputs(
        args.routes, args.consolidated, snapshot, args.report, args.data_folder
    )


def _build_extractor(spark: SparkSession, args: Arguments) -> Extractor:
    names_after = make_s3_lister(args.inbox) if args.list_by_ranges else None
    source = CaptureFolder(
        spark,
        args.inbox,
        PAGE_DECODERS[args.format],
        inventory=args.inventory,
        names_after=names_after,
    )
    return Extractor(
        Store(spark, args.store), source, _rules(spark, args), _build_outputs(args)
    )


def _format_query_help() -> str:
    purposes = {
        name: " ".join(query.__doc__.split())
        for name, query in discover_queries().items()
    }
    return "\n".join(
        f"{name}\n{indent(fill(purpose, 100), '    ')}"
        for name, purpose in purposes.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farewatch", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on so many threads")
    parser.add_argument(
        "--zone",
        default=LOCAL_ZONE,
        help="time zone of run labels, cutoffs and file times",
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *shared: argparse.ArgumentParser, **layout: object
    ) -> Callable:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__, **layout
        )
        sub.set_defaults(command=run)
        return sub.add_argument

    store, run, inbox, uploads, prints, outputs, polling = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument(
        "store", help="root folder of the master tables, ledgers and publications"
    )
    run.add_argument("--run-id", help="label of the run; by default the local time")
    inbox.add_argument("--inbox", default="inbox", help="folder of the prints")
    uploads.add_argument(
        "--manifest", required=True, help="Parquet listing of the remote store"
    )
    uploads.add_argument(
        "--folder-id", required=True, help="id of the watched remote folder"
    )
    uploads.add_argument(
        "--cutoff",
        default=Watch.cutoff,
        help="local time before which uploads are ignored",
    )
    uploads.add_argument(
        "--remote",
        help="folder that holds each upload under its id; without it nothing is copied",
    )
    prints.add_argument(
        "--format",
        choices=PAGE_DECODERS,
        default="pdf",
        help="how the prints are decoded",
    )
    prints.add_argument(
        "--sellers",
        help="Parquet table of (seller, airline_priority) to use instead of the built-in",
    )
    prints.add_argument(
        "--inventory",
        help="Parquet table of (path, size_bytes, modified_at) that lists the inbox",
    )
    prints.add_argument(
        "--list-by-ranges",
        action="store_true",
        help="list an inbox on S3 in many tasks",
    )
    batches = argparse.ArgumentParser(add_help=False, parents=[prints])
    batches.add_argument("--limit", type=int, help="take at most so many files per run")
    outputs.add_argument(
        "--routes", nargs="+", default=MONITORED_ROUTES, help="the routes to publish"
    )
    outputs.add_argument(
        "--consolidated", action=argparse.BooleanOptionalAction, default=True
    )
    outputs.add_argument(
        "--snapshot", choices=["cumulative", "delta", "none"], default="cumulative"
    )
    outputs.add_argument(
        "--report", action=argparse.BooleanOptionalAction, default=True
    )
    outputs.add_argument(
        "--data-folder",
        help="leave each snapshot in this folder, for the merger and the explorer",
    )
    polling.add_argument("--once", action="store_true", help="stop when caught up")
    polling.add_argument(
        "--interval",
        type=int,
        default=Schedule.interval_seconds,
        help="seconds between polls",
    )

    option = command(_adopt, store)
    for name in ("--offers", "--errors", "--file-ledger", "--id-ledger"):
        option(name, metavar="TABLE")

    option = command(_migrate, store, run)
    option(
        "--offers",
        help="Parquet file of offers under the Portuguese headers; its name may be a shell pattern",
    )
    option("--errors", help="the same for errors")
    option(
        "--signatures", help="JSON object from each processed path to its 'size-mtime'"
    )
    option(
        "--fetched-ids", help="JSON object whose lists hold the ids of fetched uploads"
    )

    option = command(_rebuild, store)
    option("folder")
    option(
        "--pattern",
        default=RUN_FILE_PATTERN,
        help="shell pattern of the snapshots' names",
    )

    command(_collect, store, run, inbox, uploads)

    option = command(_extract, store, run, inbox, batches, outputs)
    option(
        "--until-done", action="store_true", help="repeat runs until nothing is pending"
    )

    option = command(_reextract, store, run, inbox, prints, outputs)
    option("--pattern", default="*", help="shell pattern of the file names")

    command(_workflow, store, run, inbox, uploads, batches, outputs)

    command(_watch, store, inbox, batches, outputs, polling)

    command(_queue, store, inbox, uploads, polling)

    option = command(_live, polling)
    option("view", choices=[*STORE_VIEWS, *CAPTURE_VIEWS, "run-files"])
    option(
        "source",
        help="what the view follows: a store, a folder of decoded captures, or the data folder",
    )
    option("--out", required=True, help="root of the view's tables and saved progress")

    command(_publish, store, run, outputs)

    option = command(_locate, store)
    option("table", choices=["offers", "errors", "snapshots", OFFER_SHEET, ERROR_SHEET])
    option("--run-id", help="label of the run; by default the newest")

    option = command(_merge)
    option("folder")
    option("--pattern", default="*.parquet", help="shell pattern of the file names")
    option("--recursive", action="store_true")
    option(
        "--out",
        help="the merged dataset; by default ALL_MERGED.parquet inside the folder",
    )
    option(
        "--report",
        help="new folder for the table of the files that were read or skipped",
    )
    option(
        "--dedupe-on",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="keep the last row per key",
    )
    option("--sort-by", nargs="+", default=(), metavar="COLUMN")
    option("--with-source", action="store_true", help="add the path of each row's file")

    option = command(_continuity)
    option("folder")
    option(
        "--pattern",
        default=RUN_FILE_PATTERN,
        help="shell pattern of the snapshots' names",
    )
    option("--out")

    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("folder")
    shown.add_argument(
        "--out", required=True, help="root of the output, outside the folder"
    )
    shown.add_argument("--kinds", nargs="+", choices=FILE_KINDS, default=FILE_KINDS)
    shown.add_argument(
        "--prefix",
        default="",
        help="only files whose name starts with this, in any case",
    )

    option = command(_visit, shown)
    option(
        "--sync",
        nargs=3,
        metavar=("TREE", "REMOTE", "MIRROR"),
        help="the remote's listing, its folder, the mirror",
    )

    option = command(_explore, shown)
    option(
        "--columns",
        nargs="+",
        default=(),
        help="columns of the preview; by default the first twelve",
    )
    option("--top", type=int, default=TOP_COUNTS, help="values per count chart")

    option = command(_mirror)
    option("folder")
    option("--tree", required=True, help="Parquet listing of the remote repository")
    option(
        "--out",
        required=True,
        help="root for the plan and the fetch list, outside the folder",
    )
    option("--remote", help="the remote data folder")

    command(_compact, store)

    option = command(_obsolete)
    option(
        "journal",
        help="the root of an output, or the master, uploads or published folder of a store",
    )

    option = command(
        _query,
        epilog=_format_query_help(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    option(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    option("tables", help="folder of the input tables")
    option("--out")
    return parser
