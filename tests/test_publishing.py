"""Test incremental publishing and the preservation of extra history columns, using synthetic rows."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from farewatch.plans.ingest import publishing
from farewatch.plans.ingest.extractor import Extractor
from farewatch.plans.ingest.migration import migrate
from farewatch.plans.ingest.publishing import (
    ERROR_SHEET,
    OFFER_SHEET,
    Outputs,
    publish_store,
    get_published_folders,
)
from farewatch.plans.ingest.recovery import rebuild_history
from farewatch.plans.store import Store
from farewatch.schemas import (
    CAPTURES_SCHEMA,
    ERROR_HISTORY_SCHEMA,
    OFFER_HISTORY_SCHEMA,
    TEXT,
    table,
)
from farewatch.sources.captures import CaptureTable
from farewatch.sources.location import Location
from tests.prints import (
    ROBOT_CHECK,
    make_capture,
    make_df,
    parquet_bytes,
    make_search_page,
    write_files,
)
from tests.support import assert_rows, collect_rows

ROUTE_A_OUTPUTS = Outputs(routes=["A"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


def load(store: Store, offer_files: str, error_files: str = "") -> None:
    """Append one offer or error per space-separated file name. An offer's route is the first letter of its name."""
    offers = [{"file_name": name, "route": name[0]} for name in offer_files.split()]
    with store.master.begin("load") as txn:
        txn.append(
            "offers", make_df(store.spark, offers, OFFER_HISTORY_SCHEMA).coalesce(1)
        )
        txn.append(
            "errors",
            make_df(
                store.spark,
                [{"file_name": name} for name in error_files.split()],
                ERROR_HISTORY_SCHEMA,
            ),
        )


def join_file_names(df) -> str:
    return " ".join(sorted(name for (name,) in collect_rows(df, "file_name")))


def run(
    store: Store, run_id: str, page: str, outputs: Outputs = ROUTE_A_OUTPUTS
) -> None:
    source = CaptureTable(
        make_df(store.spark, [make_capture(f"A_{run_id}.pdf", page)], CAPTURES_SCHEMA)
    )
    Extractor(store, source, outputs=outputs).run(run_id)


def test_incremental_run_does_not_scan_or_rewrite_existing_offers(store, monkeypatch):
    run(store, "old", make_search_page("Gol R$ 1"))
    scanned_files = []
    old_folders = get_published_folders(store.published, "offers")

    def track_input_files(write):
        def wrapper(writer, *args):
            scanned_files.extend(writer._df.inputFiles())
            write(writer, *args)

        return wrapper

    with monkeypatch.context() as patch:
        for file_format in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                file_format,
                track_input_files(getattr(DataFrameWriter, file_format)),
            )
        run(store, "new", make_search_page("Gol R$ 2", ROBOT_CHECK))

    old_tables = {
        path.split("/")[-3] for path in scanned_files if re.search("/[0-9]+_old_", path)
    }
    assert old_tables == {"file_ledger", "offered_names"}
    assert get_published_folders(store.published, "offers")[:1] == old_folders
    for df in (
        publishing.read_run_snapshot(store.published, "new"),
        publishing.read_run_report(store.published, "new"),
    ):
        assert (
            join_file_names(df)
            == join_file_names(publishing.read_published_offers(store.published))
            == "A_NEW.PDF A_OLD.PDF"
        )
    assert (
        join_file_names(publishing.read_run_report(store.published, "old"))
        == "A_OLD.PDF"
    )


def test_publish_rewrites_only_parts_with_changed_flags_and_is_idempotent(
    store, as_if_large
):
    parts = []
    for offer_files, error_files in (("A1", "A1 B1 B1"), ("", "B2"), ("B1", "A1 A2")):
        load(store, offer_files, error_files)
        publish_store(store, "daily", ROUTE_A_OUTPUTS)
        parts.append(get_published_folders(store.published, "errors"))
    assert len(parts[2]) == 2 and parts[2][0] == parts[1][1] != parts[0][0]
    expected_flags = (
        [("A1", "SIM")] * 2 + [("B1", "SIM")] * 2 + [("B2", "NÃO"), ("A2", "NÃO")]
    )
    assert_rows(
        publishing.read_published_errors(store.published).select(
            "file_name", "in_both"
        ),
        expected_flags,
    )
    assert_rows(
        publishing.read_run_report(store.published, "daily", ERROR_SHEET).select(
            "file_name", "in_both"
        ),
        expected_flags,
    )

    files_before = set(Path(store.root).rglob("part-*"))
    publish_store(store, "again", Outputs(routes=["a", "A"]))
    assert set(Path(store.root).rglob("part-*")) == files_before


def test_changing_routes_rebuilds_table_and_preserves_earlier_snapshots(store):
    load(store, "A1 B1")
    publish_store(store, "first", Outputs(routes=["A"], report=False))
    load(store, "A2 B2")
    publish_store(
        Store(store.spark, store.root), "second", Outputs(routes=["B"], report=False)
    )
    assert join_file_names(publishing.read_published_offers(store.published)) == "B1 B2"
    assert (
        join_file_names(publishing.read_run_snapshot(store.published, "first")) == "A1"
    )
    assert (
        store.published.obsolete() == []
        and get_published_folders(store.published, "errors") == []
    )


def test_compaction_merges_small_parts_and_skips_large_old_part(spark, tmp_path):
    store = Store(spark, tmp_path, runs_per_part=3)
    outputs = Outputs(routes=["A"], consolidated=False, report=False)
    batches = [" ".join(f"A{i}" for i in range(5000)), "Aa", "Ab Ab", "Ac"]
    folders = []
    for run_index, file_names in enumerate(batches):
        load(store, file_names)
        publish_store(store, f"run-{run_index}", outputs)
        folders.append(get_published_folders(store.published, "snapshots"))
    assert list(map(len, folders)) == [1, 2, 3, 2] and folders[3][0] == folders[0][0]
    assert join_file_names(
        publishing.read_run_snapshot(store.published, "run-3")
    ).split() == sorted(" ".join(batches).split())


def test_publish_falls_back_to_full_refresh_when_unpublished_runs_have_expired(
    store, monkeypatch
):
    outputs = Outputs(routes=["A"], consolidated=False, report=False)
    original_names = Location.names
    load(store, "A1")
    publish_store(store, "first", outputs)
    load(store, "A2")
    store.begin_compaction(store.master)()
    expired = {folder.rpartition("/")[2] for folder in store.master.obsolete()}

    def list_unexpired_names(folder: Location) -> list[str]:
        return [
            name
            for name in original_names(folder)
            if name not in expired or folder.path.getName() != "offers"
        ]

    monkeypatch.setattr(Location, "names", list_unexpired_names)
    publish_store(store, "second", outputs)
    assert (
        join_file_names(publishing.read_run_snapshot(store.published, "second"))
        == "A1 A2"
    )


def test_extra_columns_are_preserved_from_migration_through_report(
    spark, store, tmp_path
):
    timestamp = datetime(2025, 9, 1, 6, 30, 0, 123_456)
    offers = {
        "TRECHO": ["A"],
        "Horário4": ["04:44"],
        "Route": ["by hand"],
        "seen": [timestamp],
        "tags": [["x"]],
    }
    errors = {
        "Nome do Arquivo": ["X.PDF"],
        "run_id": ["earlier"],
        "Robô": [7],
        "EM_AMBAS": ["SIM"],
    }
    write_files(
        tmp_path,
        {
            "offers.parquet": parquet_bytes(offers),
            "errors.parquet": parquet_bytes(errors),
        },
    )
    migrate(store, "old", f"{tmp_path}/offers.parquet", f"{tmp_path}/errors.parquet")

    run(
        store,
        "new",
        make_search_page("Gol R$ 5", ROBOT_CHECK).replace("Direto", "Direto 10:04"),
    )

    assert_rows(
        store.errors().select("run_id", "Robô"), [("earlier", 7), ("new", None)]
    )
    extra_schema = table(time_4=TEXT, Route_2=TEXT)
    assert_rows(
        publishing.read_published_offers(store.published, extra_schema),
        [("04:44", "by hand"), ("10:04", None)],
    )
    consolidated_df = spark.read.parquet(
        *get_published_folders(store.published, "errors")
    )
    assert_rows(consolidated_df.select("Robô", "EM_AMBAS"), [(7, "NÃO"), (None, "SIM")])
    report_df = publishing.read_run_report(store.published, "new").select(
        "time_4", "seen", "tags"
    )
    assert_rows(report_df, [("04:44", timestamp, '["x"]'), ("10:04", None, None)])
    for sheet, header_suffix in {
        OFFER_SHEET: '"Horário4","Route_2","seen","tags"',
        ERROR_SHEET: '"Robô","EM_AMBAS"',
    }.items():
        folder = Path(
            get_published_folders(store.published, sheet, "new")[0].removeprefix(
                "file:"
            )
        )
        assert (
            next(folder.glob("*.csv"))
            .read_text()
            .partition("\n")[0]
            .endswith(header_suffix)
        )
    with pytest.raises(ValueError, match="no room.*Robô"):
        migrate(store, "again", offers=f"{tmp_path}/errors.parquet")


@pytest.mark.parametrize(
    ("history", "columns"),
    [([("old", "me")], ["error_code", "by"]), ([], ERROR_HISTORY_SCHEMA.names)],
)
def test_adopted_error_table_determines_schema_unless_empty(
    spark, store, tmp_path, history, columns
):
    spark.createDataFrame(history, "error_code string, by string").write.parquet(
        f"{tmp_path}/errors"
    )
    run(
        store.adopt(errors=f"{tmp_path}/errors"),
        "new",
        ROBOT_CHECK,
        Outputs(consolidated=False, snapshot=None),
    )
    report_df = publishing.read_run_report(store.published, "new", ERROR_SHEET)
    assert report_df.columns == [
        *(name for name in columns if name != "run_id"),
        "in_both",
    ]
    assert report_df.count() == len(history) + 1


def test_rebuild_history_keeps_max_count_of_each_offer_across_snapshots(
    spark, store, tmp_path, as_if_large
):
    def make_snapshot(*prices: float | None) -> bytes:
        return parquet_bytes({"Preço": prices})

    files = {
        "old/OFERTAS_1:0.parquet": make_snapshot(450, None, *[1] * 30),
        "OFERTAS_1-1.parquet": make_snapshot(
            450.0, float("nan"), 7.5, 450.0, *[1.0] * 90, -0.0
        ),
        "copy/OFERTAS_1-1.parquet": make_snapshot(450.0, float("nan"), 7.5, 450.0, 0.0),
        "OFERTAS_2.parquet": b"not Parquet",
    }
    data_dir = write_files(tmp_path / "data", files)
    multipart_df = spark.range(3, numPartitions=3).selectExpr(
        "7.5D AS `Preço`", "string(id) AS `Horário4`"
    )
    multipart_df.write.parquet(f"{data_dir}/OFERTAS_3.parquet")

    report = rebuild_history(store, data_dir)

    rows = [
        row[1:]
        for row in sorted(
            collect_rows(report.offers, "row_id", "run_id", "row_no", "time_4")
        )
    ]
    expected = [("1-0", n, None) for n in range(1, 33)] + [
        ("1-1", n, None) for n in (3, 4, *range(35, 96))
    ]
    assert rows == [*expected, ("3", 2, "1"), ("3", 3, "2")]
    assert Counter(status for (status,) in collect_rows(report.files, "status")) == {
        "ok": 6,
        "unreadable": 1,
    }
    run(
        store,
        "new",
        make_search_page("Gol R$ 5").replace("Direto", "Direto 10:04"),
        outputs=None,
    )
    assert max(collect_rows(store.offers(), "row_id", "run_id", "time_4"))[1:] == (
        "new",
        "10:04",
    )
    with pytest.raises(ValueError, match="offers already"):
        rebuild_history(store, data_dir)
