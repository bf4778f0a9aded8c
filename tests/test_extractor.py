"""Tests for incremental extraction runs and their published outputs, using synthetic captures."""

import os
from dataclasses import astuple
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from farewatch.plans.collect.uploads import Watch
from farewatch.plans.datasets.merger import RUN_FILE_PATTERN, merge
from farewatch.plans.history.revisions import CurrentOffers
from farewatch.plans.ingest import publishing
from farewatch.plans.ingest.accounting import file_totals, run_totals
from farewatch.plans.ingest.backfill import backfill_sellers
from farewatch.plans.ingest.extractor import Extractor, generate_run_labels
from farewatch.plans.ingest.publishing import Outputs, publish
from farewatch.plans.ingest.workflow import FetchedCaptures, collect_and_extract
from farewatch.plans.store import Store
from farewatch.rules import DEFAULT_RULES
from farewatch.schemas import (
    CAPTURES_SCHEMA,
    ERROR_HISTORY_SCHEMA,
    LISTING_SCHEMA,
    OFFER_HEADERS,
    OFFER_HISTORY_SCHEMA,
    UPLOAD_MANIFEST_SCHEMA,
)
from farewatch.sources.captures import CaptureFolder, CaptureTable, text_pages
from farewatch.sources.journal import ConcurrentWriteError, Journal
from tests.prints import (
    NOON,
    ROBOT_CHECK,
    make_capture,
    list_paths_recursively,
    make_df,
    make_search_page,
    make_upload,
    write_files,
)
from tests.support import assert_rows, collect_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


def assert_published_once(store: Store) -> None:
    """Assert that the consolidated table and the union of delta snapshots each match the master offers."""
    master_rows = collect_rows(store.offers().drop("row_id", "run_id"))
    assert_rows(publishing.read_published_offers(store.published), master_rows)
    assert_rows(
        store.spark.read.parquet(
            *(part.location for part in store.published.parts("snapshots"))
        ),
        master_rows,
    )


def test_incremental_runs_process_only_new_or_changed_files(spark, store, tmp_path):
    contents = {
        "GRUREC_1.pdf": make_search_page("Gol R$ 1"),
        "POACWB_2.pdf": make_search_page("Gol R$ 2"),
        "GRUSSA_3.pdf": ROBOT_CHECK,
    }
    inbox = write_files(
        tmp_path / "inbox",
        contents | {"GRUREC_empty.pdf": "", "GRUREC_silent.pdf": "nada"},
    )
    assert astuple(
        Extractor(store, CaptureFolder(spark, inbox, text_pages)).run("run-1")
    ) == ("run-1", 5, 2, 2)

    def decode_changed_only(content: bytes) -> list[str]:
        assert b"Tap" in content
        return text_pages(content)

    extractor = Extractor(
        Store(spark, store.root), CaptureFolder(spark, inbox, decode_changed_only)
    )
    paths_before = list_paths_recursively(tmp_path)
    assert (
        extractor.run("run-2").n_files == 0
        and list_paths_recursively(tmp_path) == paths_before
    )

    write_files(
        tmp_path / "inbox",
        {
            "GRUREC_1.pdf": make_search_page("Tap R$ 10"),
            "GRUSSA_3.pdf": make_search_page("Tap R$ 30"),
        },
    )
    assert astuple(extractor.run("run-3")) == ("run-3", 2, 2, 0)

    master_rows = sorted(collect_rows(store.offers(), "row_id", "run_id"))
    assert [run_id for _, run_id in master_rows] == [
        "run-1",
        "run-1",
        "run-3",
        "run-3",
    ] and len(dict(master_rows)) == 4
    assert_rows(
        publishing.read_published_offers(store.published).select("price"),
        [(1.0,), (10.0,), (30.0,)],
    )
    assert_rows(
        publishing.read_run_snapshot(store.published, "run-1").select("price"), [(1.0,)]
    )
    errors_df = publishing.read_published_errors(store.published).select(
        "file_name", "error_code", "in_both"
    )
    assert_rows(
        errors_df,
        [
            ("GRUSSA_3.PDF", "ERRO ANTIBOT", "SIM"),
            ("GRUREC_EMPTY.PDF", "ERRO DE LEITURA", "NÃO"),
        ],
    )

    write_files(tmp_path / "inbox", {"GRUREC_silent.pdf": "Tap"})
    assert astuple(extractor.run("run-4")) == ("run-4", 1, 0, 0)
    assert (
        store.master.has("run-4")
        and store.published.latest("snapshots", "run-4") is None
    )


def test_delta_snapshot_does_not_read_history(spark, store, monkeypatch):
    original_read = Journal.read

    def read_ledger_only(journal, table, *args):
        assert table == "file_ledger"
        return original_read(journal, table, *args)

    monkeypatch.setattr(Journal, "read", read_ledger_only)
    captures_df = make_df(
        spark,
        [make_capture("GRUREC_1.pdf", make_search_page("Gol R$ 5"))],
        CAPTURES_SCHEMA,
    )
    outputs = Outputs(consolidated=False, snapshot="delta", report=False)
    Extractor(store, CaptureTable(captures_df), outputs=outputs).run("run-1")
    assert_rows(
        publishing.read_run_snapshot(store.published, "run-1").select("price"), [(5.0,)]
    )


def test_uncommitted_run_leaves_no_rows(spark, store):
    page = make_search_page("Gol R$ 5", "Gol R$ 5", ROBOT_CHECK, "R$ 1")
    captures_df = make_df(
        spark,
        [
            make_capture("A_1.pdf", page),
            make_capture("a_1.pdf"),
            make_capture("B.pdf", ""),
        ],
        CAPTURES_SCHEMA,
    )
    outputs = Outputs(routes=["A"], snapshot="delta")
    Extractor(store, CaptureTable(captures_df), outputs=outputs).stage("run-1")
    assert (
        store.offers().isEmpty()
        and store.errors().isEmpty()
        and store.file_ledger().isEmpty()
    )
    assert not any(
        map(
            store.published.latest,
            ("offers", "errors", "snapshots", publishing.OFFER_SHEET),
        )
    )

    reopened_store = Store(spark, store.root)
    Extractor(reopened_store, CaptureTable(captures_df), outputs=outputs).run("run-2")
    assert_published_once(reopened_store)
    assert_rows(
        file_totals(reopened_store, captures_df),
        [("A_1.PDF", 2, 2, 2), ("B.PDF", 1, 0, 0)],
    )
    assert_rows(
        reopened_store.rejects().select("path", "reason"),
        [("inbox/A_1.pdf", "excluded_seller")],
    )


def test_crashed_task_is_retried_without_file_errors_or_duplicates(
    spark, store, tmp_path
):
    def crash_on_first_attempt(content: bytes) -> list[str]:
        if TaskContext.get().attemptNumber() == 0 and content.endswith(b"7"):
            os._exit(1)
        return text_pages(content)

    inbox = write_files(
        tmp_path / "inbox",
        {f"A_{n}.pdf": make_search_page(f"Gol R$ {n}") for n in range(12)},
    )
    source = CaptureFolder(spark, inbox, crash_on_first_attempt, lineage=("path",))
    assert astuple(Extractor(store, source, outputs=None).run("run-1")) == (
        "run-1",
        12,
        12,
        0,
    )
    assert_rows(
        store.offers().select("path", "price"),
        [(f"inbox/A_{n}.pdf", float(n)) for n in range(12)],
    )


def test_only_one_concurrent_run_commits(spark, store):
    captures_df = make_df(
        spark, [make_capture("A.pdf", make_search_page("Gol R$ 5"))], CAPTURES_SCHEMA
    )
    outputs = Outputs(routes=["A"], snapshot="delta")

    class ConcurrentCommitSource(CaptureTable):
        def load(self, files):
            Extractor(store, CaptureTable(captures_df), outputs=outputs).run("faster")
            return super().load(files)

    with pytest.raises(ConcurrentWriteError):
        Extractor(store, ConcurrentCommitSource(captures_df), outputs=outputs).run(
            "slower"
        )
    assert_rows(store.offers().select("run_id"), [("faster",)])
    assert_published_once(store)


def test_consolidated_table_and_cumulative_snapshot_share_non_expiring_folders(
    spark, store
):
    for run_number in (1, 2):
        captures_df = make_df(
            spark,
            [
                make_capture(
                    f"GRUREC_{run_number}.pdf", make_search_page(f"Gol R$ {run_number}")
                )
            ],
            CAPTURES_SCHEMA,
        )
        Extractor(store, CaptureTable(captures_df), outputs=Outputs(report=False)).run(
            f"run-{run_number}"
        )
    offer_folders, snapshot_folders = (
        publishing.get_published_folders(store.published, name)
        for name in ("offers", "snapshots")
    )
    assert offer_folders == snapshot_folders and len(offer_folders) == 2
    assert_rows(
        publishing.read_published_offers(store.published).select("price"),
        [(1.0,), (2.0,)],
    )
    assert store.published.obsolete() == []


def test_snapshots_are_exported_only_after_commit_and_can_be_merged(
    spark, store, tmp_path
):
    def make_extractor(*prices: int) -> Extractor:
        captures_df = make_df(
            spark,
            [
                make_capture(f"GRUREC_{n}.pdf", make_search_page(f"Gol R$ {n}"))
                for n in prices
            ],
            CAPTURES_SCHEMA,
        )
        return Extractor(
            store,
            CaptureTable(captures_df),
            outputs=Outputs(report=False, data_folder=data_dir),
        )

    data_dir = write_files(tmp_path / "data", {})
    make_extractor(1).stage("crashed")
    make_extractor(1).finish(make_extractor(1).stage("stopped-after-commit"))
    assert os.listdir(data_dir) == []
    make_extractor(1, 2).run("next")
    assert sorted(os.listdir(data_dir)) == [
        "OFERTAS_next.parquet",
        "OFERTAS_stopped-after-commit.parquet",
    ]
    merged_df = merge(spark, data_dir, RUN_FILE_PATTERN).rows.select(
        "Preço", "Data do Voo"
    )
    assert_rows(
        merged_df, [(price, datetime(2025, 9, 10)) for price in (1.0, 1.0, 2.0)]
    )


def test_inventory_replaces_inbox_listing(spark, store, tmp_path):
    contents = dict.fromkeys(
        ["A.pdf", "unlisted.pdf", "sub/B.pdf"], make_search_page("Gol R$ 1")
    )
    inbox = write_files(tmp_path / "inbox", contents)
    paths = ("inbox/A.pdf", "inbox/sub/B.pdf", "x/C.pdf")
    inventory_rows = [
        {"path": path, "size_bytes": 1, "modified_at": NOON} for path in paths
    ]
    make_df(spark, inventory_rows, LISTING_SCHEMA).write.parquet(
        str(tmp_path / "inventory")
    )
    source = CaptureFolder(
        spark, inbox, text_pages, inventory=str(tmp_path / "inventory")
    )
    assert astuple(Extractor(store, source, outputs=None).run("run-1")) == (
        "run-1",
        1,
        1,
        0,
    )


def test_compacting_parts_and_ledgers_does_not_change_pending_files(spark, tmp_path):
    store = Store(spark, tmp_path / "store", runs_per_part=2)
    for size in range(1, 6):
        source = CaptureTable(
            make_df(
                spark,
                [make_capture("A.pdf", make_search_page(f"Gol R$ {size}"), size=size)],
                CAPTURES_SCHEMA,
            )
        )
        Extractor(store, source, outputs=None).run(f"run-{9 - size}")
    assert [(part.first, part.last) for part in store.master.parts("offers")] == [
        (1, 4),
        (5, 5),
    ]
    assert [
        price for _, price in sorted(collect_rows(store.offers(), "row_id", "price"))
    ] == [1, 2, 3, 4, 5]
    assert store.file_ledger().count() == 5
    store.compact_ledgers()
    assert_rows(store.file_ledger().select("run_id"), [("run-4",)])
    assert Extractor(store, source).pending().isEmpty()


def test_backfill_appends_full_captures_that_supersede_old_rows(spark, store, tmp_path):
    pages = {
        "A.pdf": make_search_page("Gol R$ 9", "Voa Bem R$ 5"),
        "B.pdf": make_search_page("Gol R$ 7"),
    }
    captures_df = make_df(
        spark, [make_capture(*item) for item in pages.items()], CAPTURES_SCHEMA
    )
    Extractor(store, CaptureTable(captures_df), outputs=None).run("run-1")
    assert backfill_sellers(store, captures_df, DEFAULT_RULES, [], "run-2").n_files == 0
    assert (
        backfill_sellers(
            store, captures_df, DEFAULT_RULES, ["Voa Bem"], "run-3"
        ).n_files
        == 1
    )

    current_offers = CurrentOffers(Journal(spark, tmp_path / "current"))
    current_offers.merge("all", store.offers())
    expected = [
        ("run-1", "B.PDF", "GOL", 1),
        ("run-3", "A.PDF", "VOABEM", 1),
        ("run-3", "A.PDF", "GOL", 2),
    ]
    columns = "run_id", "file_name", "seller", "price_rank"
    assert_rows(
        store.offers().select(*columns), [("run-1", "A.PDF", "GOL", 1), *expected]
    )
    assert_rows(current_offers.read().select(*columns), expected)


def test_extra_times_are_kept_when_history_schema_has_their_columns(
    spark, store, tmp_path
):
    spark.createDataFrame(
        [("old", "", "", "")], "seller time_4 time_6 time_7".split()
    ).write.parquet(f"{tmp_path}/old")
    page = make_search_page("Gol R$ 5").replace("Direto", "Direto 10:04 10:05 10:06")
    source = CaptureTable(
        make_df(spark, [make_capture("A.pdf", page)], CAPTURES_SCHEMA)
    )
    store.adopt(offers=f"{tmp_path}/old")
    Extractor(store, source, outputs=Outputs(consolidated=False, report=False)).run(
        "new"
    )
    published_df = spark.read.parquet(store.published.latest("snapshots"))
    assert published_df.columns == [
        "Agência/Companhia",
        "Horário4",
        "Horário6",
        "Horário7",
    ]
    assert_rows(published_df, [("old", "", "", ""), ("GOL", "10:04", "10:06", None)])


@pytest.mark.parametrize(("limit", "batches"), [(2, ["BC", "a"]), (0, ["BCa"])])
def test_backlog_is_processed_in_path_order(spark, store, limit, batches):
    captures_df = make_df(
        spark,
        [make_capture(name, make_search_page("Gol R$ 5")) for name in "aCB"],
        CAPTURES_SCHEMA,
    )
    Extractor(store, CaptureTable(captures_df), outputs=None).run_backlog(
        generate_run_labels(NOON), limit
    )
    expected = [
        (n, len(names), f"inbox/{names[0]}", f"inbox/{names[-1]}", len(names), 0)
        for n, names in enumerate(batches, 1)
    ]
    assert_rows(run_totals(store), expected)


def test_adopted_history_schema_takes_precedence(spark, store, tmp_path):
    history_df = spark.createDataFrame(
        [(41, "old", "TAP", "by hand")], ["row_id", "run_id", "seller", "note"]
    )
    history_df.write.parquet(str(tmp_path / "history"))
    store.adopt(offers=str(tmp_path / "history"))
    captures_df = make_df(
        spark, [make_capture("A.pdf", make_search_page("Gol R$ 5"))], CAPTURES_SCHEMA
    )
    Extractor(store, CaptureTable(captures_df), outputs=None).run("new")
    assert [row[1:] for row in sorted(collect_rows(store.offers()))] == [
        ("old", "TAP", "by hand"),
        ("new", "GOL", None),
    ]
    with pytest.raises(ValueError):
        store.adopt(offers=str(tmp_path / "history"))


def test_workflow_deduplicates_by_file_name_and_is_idempotent(spark, store, tmp_path):
    uploads = [
        make_upload("old", "GRUREC:1.pdf"),
        make_upload("new", "GRUREC?1.pdf", 1),
        make_upload("lost", "B.pdf"),
        make_upload("x", "C.PDF"),
    ]
    captures_df = make_df(
        spark,
        [
            make_capture(name, make_search_page("Gol R$ 5"))
            for name in ("GRUREC_1.pdf", "C.PDF")
        ],
        CAPTURES_SCHEMA,
    )
    extractor = Extractor(store, FetchedCaptures(store, captures_df))
    args = extractor, make_df(spark, uploads, UPLOAD_MANIFEST_SCHEMA), Watch("prints")

    collect_and_extract(*args, "run-1")
    assert_rows(
        store.offers().select("file_id", "file_name"), [("new", "GRUREC_1.PDF")]
    )
    assert_rows(
        store.errors().select("file_name", "error_code"), [("B.PDF", "ERRO DE LEITURA")]
    )

    paths_before = list_paths_recursively(tmp_path)
    collect_result, extract_result = collect_and_extract(*args, "run-2")
    assert (collect_result.n_new, extract_result.n_files) == (
        0,
        0,
    ) and list_paths_recursively(tmp_path) == paths_before


def test_publish_is_idempotent_and_report_has_headers(spark, tmp_path):
    offer = {
        "run_id": "r",
        "route": "grurec",
        "flight_date": date(2025, 9, 1),
        "seller": ' "a",\r\nb ',
        "airline": "",
    }
    offers_df = make_df(
        spark,
        [offer, offer | {"route": "GRUREC "}, offer | {"route": None}],
        OFFER_HISTORY_SCHEMA,
    )
    error = {
        "run_id": "r",
        "file_name": "X.PDF",
        "error_code": "ERRO ANTIBOT",
        "snippet": "A\nB",
        "page_no": 1,
    }
    journal = Journal(spark, tmp_path)

    publish(
        journal,
        offers_df,
        make_df(spark, [], ERROR_HISTORY_SCHEMA),
        "r",
        Outputs(report=False),
    )
    assert journal.latest("errors") is None
    publish(journal, offers_df, make_df(spark, [error], ERROR_HISTORY_SCHEMA), "r")

    for published_df in (
        publishing.read_published_offers(journal),
        publishing.read_run_snapshot(journal, "r"),
    ):
        assert_rows(published_df.select("route", "airline"), [("grurec", "")])
    assert spark.read.parquet(journal.latest("offers")).columns == list(
        OFFER_HEADERS.values()
    )
    report_df = publishing.read_run_report(journal, "r").select(
        "flight_date", "seller", "airline"
    )
    assert_rows(report_df, [("01/09/2025", offer["seller"], None)])
    assert_rows(
        publishing.read_run_report(journal, "r", publishing.ERROR_SHEET),
        [("X.PDF", "ERRO ANTIBOT", "A\nB", 1, "NÃO")],
    )
    error_csv = next(
        Path(journal.latest(publishing.ERROR_SHEET)).glob("*.csv")
    ).read_text()
    assert error_csv.startswith(
        '"Nome do Arquivo","Erro","Trecho","Pagina","EM_AMBAS"\n'
    )


def test_newer_run_replaces_entire_capture_regardless_of_merge_order(spark, tmp_path):
    def make_run_df(run_id: str, *rows: tuple[str, str | None]):
        return make_df(
            spark,
            [
                {"run_id": run_id, "seller": seller, "time_1": time}
                for seller, time in rows
            ],
            OFFER_HISTORY_SCHEMA,
        )

    current_offers = CurrentOffers(Journal(spark, tmp_path))
    current_offers.merge("newer", make_run_df("run-2", ("GOL", None), ("GOL", None)))
    current_offers.merge("older", make_run_df("run-1", ("TAP", None), ("TAP", "10:00")))
    current_offers.merge(
        "newer-again", make_run_df("run-2", ("GOL", None), ("GOL", None))
    )
    assert_rows(
        current_offers.read().select("run_id", "seller"),
        [("run-2", "GOL"), ("run-2", "GOL"), ("run-1", "TAP")],
    )
