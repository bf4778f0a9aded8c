"""Test streaming jobs on synthetic input, covering late data, restarts and post-commit crashes."""

import os
import re
import time
from collections.abc import Callable
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farewatch.plans.collect.collector import collect, copy_by_id, fetch_queued
from farewatch.plans.collect.uploads import Watch
from farewatch.plans.ingest.extractor import Extractor
from farewatch.plans.ingest.publishing import Outputs, read_published_offers
from farewatch.plans.store import UPLOAD_SCHEMA, Store
from farewatch.schemas import (
    CAPTURES_SCHEMA,
    ERROR_HISTORY_SCHEMA,
    OFFER,
    OFFER_HISTORY_SCHEMA,
    UPLOAD_MANIFEST_SCHEMA,
)
from farewatch.sources.captures import CaptureFolder, text_pages
from farewatch.sources.folders import Folder
from farewatch.sources.journal import Draft, Journal
from farewatch.streaming.fares import FareBoard, FareDropAlerts
from farewatch.streaming.health import ErrorFlags, HourlyHealth, RobotCheckEpisodes
from farewatch.streaming.ingestion import start_extractor, start_inbox_polling
from farewatch.streaming.run_files import MergedRunFiles
from farewatch.streaming.runner import Schedule
from farewatch.streaming.sources import read_parquet_stream
from farewatch.streaming.uploads import start_collector
from tests.prints import (
    NOON,
    ROBOT_CHECK,
    make_arrow_table,
    make_capture,
    make_df,
    parquet_bytes,
    make_search_page,
    make_upload,
    write_files,
)
from tests.support import assert_rows, collect_rows

FLIGHT = {
    "route": "GRUREC",
    "flight_date": date(2025, 10, 1),
    "airline": "GOL",
    "time_2": "06:00",
}


class FileFeed:
    """A streaming file source that writes one Parquet file per call to `send`."""

    def __init__(
        self, spark, folder: Path, schema: StructType, max_files: int | None = None
    ):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self._numbers = count()
        self.stream = read_parquet_stream(spark, str(folder), schema, max_files)

    def send(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(list(rows), self._schema),
            self._folder / f"{next(self._numbers)}.parquet",
        )


def wait_for(query: StreamingQuery, condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert not query.awaitTermination(0.1) and time.monotonic() < deadline


def read_latest_output(journal: Journal, name: str) -> DataFrame:
    return journal.spark.read.parquet(journal.latest(name))


@pytest.fixture(autouse=True)
def stop_streams(spark):
    yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, tmp_path / "job")


@pytest.fixture
def crash_and_restart(monkeypatch) -> Callable:
    """Crash a job after it commits a batch but before Spark checkpoints it, then restart to replay the batch."""

    def run(start_query: Callable[[], StreamingQuery]) -> None:
        original_commit = Draft.commit

        def commit_then_fail(draft: Draft) -> None:
            original_commit(draft)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Draft, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_extractor_writes_offers_and_errors_exactly_once(
    spark, tmp_path, crash_and_restart
):
    feed = FileFeed(spark, tmp_path / "in", CAPTURES_SCHEMA, max_files=1)
    store = Store(spark, tmp_path / "store")
    feed.send(
        make_capture("A_1.pdf", make_search_page("Gol R$ 1", "Gol R$ 1")),
        make_capture("A_unreadable.pdf"),
    )
    feed.send(
        make_capture("A_late.pdf", make_search_page("Gol R$ 2"), minutes=-(10**5))
    )
    crash_and_restart(lambda: start_extractor(feed.stream, store))
    start_extractor(feed.stream, store).awaitTermination()

    assert len(store.master.commits()) == 2
    assert_rows(
        store.offers().select("path", "price"),
        [("inbox/A_1.pdf", 1.0)] * 2 + [("inbox/A_late.pdf", 2.0)],
    )
    assert_rows(
        store.errors().select("path", "error_code"),
        [("inbox/A_unreadable.pdf", "ERRO DE LEITURA")],
    )


def test_replayed_batch_reuses_label_and_publishes_once(spark, tmp_path, monkeypatch):
    feed = FileFeed(spark, tmp_path / "in", CAPTURES_SCHEMA)
    store = Store(spark, tmp_path / "store")
    labels = []
    feed.send(make_capture("GRUREC_1.pdf", make_search_page("Gol R$ 1")))

    def fail_commit(draft: Draft) -> None:
        labels.append(draft.entry.label)
        time.sleep(1)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Draft, "commit", fail_commit)
        start_extractor(
            feed.stream, store, outputs=Outputs(report=False)
        ).awaitTermination()
    assert read_published_offers(store.published).isEmpty()
    start_extractor(
        feed.stream, store, outputs=Outputs(report=False)
    ).awaitTermination()

    assert re.fullmatch(r"[\d_-]{19}_batch-000000", labels[0])
    assert [part.label for part in store.published.parts("snapshots")] == labels
    assert_rows(store.offers().select("run_id"), [labels])


def test_polling_continues_after_failed_cycle(spark, tmp_path, monkeypatch):
    inbox = write_files(
        tmp_path / "inbox", {"GRUREC_1.pdf": make_search_page("Gol R$ 1")}
    )
    store = Store(spark, tmp_path / "store")
    cycles = []

    def record_cycle_and_clear_fault(outcome: object) -> None:
        cycles.append(
            (
                type(outcome).__name__,
                store.offers().count(),
                read_published_offers(store.published).count(),
            )
        )
        monkeypatch.undo()

    monkeypatch.setattr(Store, "record_files", lambda *args: 1 / 0)
    extractor = Extractor(
        store, CaptureFolder(spark, inbox, text_pages), outputs=Outputs(report=False)
    )
    query = start_inbox_polling(
        extractor,
        Schedule(once=False, interval_seconds=1),
        after_cycle=record_cycle_and_clear_fault,
    )
    wait_for(query, lambda: len(cycles) >= 3)
    assert cycles[:3] == [
        ("ZeroDivisionError", 0, 0),
        ("RunReport", 1, 1),
        ("RunReport", 1, 1),
    ]


def test_polling_ingests_old_captures_and_shares_ledger_with_batch_runs(
    spark, tmp_path
):
    inbox = write_files(
        tmp_path / "in box",
        {"GRUREC_1 10:00 50%.pdf": make_search_page("Gol R$ 1"), "GRUREC_2.txt": "?"},
    )
    store = Store(spark, tmp_path / "store")
    extractor = Extractor(
        store,
        CaptureFolder(spark, inbox, text_pages),
        outputs=Outputs(snapshot=None, report=False),
    )
    assert extractor.run("before").n_files == 1

    cycles = []
    query = start_inbox_polling(
        extractor, Schedule(once=False, interval_seconds=1), after_cycle=cycles.append
    )
    wait_for(query, lambda: cycles)
    backdated_file = (
        Path(
            write_files(
                tmp_path / "waiting", {"GRUREC_0.pdf": make_search_page("Gol R$ 2")}
            )
        )
        / "GRUREC_0.pdf"
    )
    os.utime(backdated_file, (1e9, 1e9))
    os.link(backdated_file, Path(inbox) / backdated_file.name)
    wait_for(query, lambda: any(cycle.n_files for cycle in cycles))
    query.stop()

    assert extractor.run("after").n_files == 0
    assert_rows(
        read_published_offers(store.published).select("price"), [(1.0,), (2.0,)]
    )


def test_polling_ingests_empty_hidden_and_overwritten_captures(
    spark, tmp_path, crash_and_restart
):
    captures = {
        "GRUREC_1.pdf": make_search_page("Gol R$ 1"),
        "GRUREC_2.pdf": "",
        "_3.pdf": ROBOT_CHECK,
    }
    inbox = write_files(tmp_path / "inbox", captures)
    store = Store(spark, tmp_path / "store")
    extractor = Extractor(store, CaptureFolder(spark, inbox, text_pages), outputs=None)
    crash_and_restart(lambda: start_inbox_polling(extractor, limit=2))
    assert_rows(store.errors().select("file_name"), [("GRUREC_2.PDF",), ("_3.PDF",)])

    write_files(
        tmp_path / "inbox",
        {
            "GRUREC_1.pdf": make_search_page("Gol R$ 10"),
            "GRUREC_2.pdf": make_search_page("Tap R$ 2"),
        },
    )
    query = start_inbox_polling(
        extractor, Schedule(once=False, interval_seconds=1), limit=1
    )
    wait_for(query, lambda: len(store.master.commits()) >= 4)
    query.stop()
    assert_rows(
        store.offers().select("seller", "price"),
        [("GOL", 1.0), ("GOL", 10.0), ("TAP", 2.0)],
    )


def test_run_files_in_hidden_directories_are_merged_once(journal, tmp_path):
    def make_run_file(*names: str) -> bytes:
        return parquet_bytes({"Nome do Arquivo": names})

    files = {
        "OFERTAS_1.parquet": make_run_file("A", "B"),
        "_old/OFERTAS_2.parquet": make_run_file("B", "C"),
        "a/.sync/OFERTAS_3.parquet": b"made-up damage",
    }
    job = MergedRunFiles(journal, write_files(tmp_path / "data", files))
    job.start(max_files=2).awaitTermination()
    query = job.start(Schedule(once=False, interval_seconds=1))
    wait_for(query, lambda: query.lastProgress)
    with Folder.at(journal.spark, tmp_path / "data").create(
        "data/_year=1/OFERTAS_4.parquet"
    ) as stream:
        stream.write(make_run_file("C"))
    wait_for(query, lambda: len(journal.commits()) == 3)
    expected_sources = {
        "A": "OFERTAS_1.parquet",
        "B": "_old/OFERTAS_2.parquet",
        "C": "_year=1/OFERTAS_4.parquet",
    }
    assert_rows(
        job.read().select("file_name", "source_path"),
        [(key, f"data/{path}") for key, path in expected_sources.items()],
    )
    assert_rows(job.skipped().select("path"), [("data/a/.sync/OFERTAS_3.parquet",)])


def test_upload_is_queued_once(spark, tmp_path, crash_and_restart):
    spark.createDataFrame([("known",)], ["file_id"]).write.parquet(
        str(tmp_path / "ledger")
    )
    store = Store(spark, tmp_path / "store").adopt(id_ledger=str(tmp_path / "ledger"))
    feed = FileFeed(spark, tmp_path / "in", UPLOAD_MANIFEST_SCHEMA)
    feed.send(
        make_upload("a", "x:1.pdf"),
        make_upload("a", "x:1.pdf"),
        make_upload("known", "k.pdf"),
        make_upload("b", "y", trashed=True),
    )
    crash_and_restart(lambda: start_collector(feed.stream, store, Watch("prints")))
    feed.send(
        make_upload("a", "renamed.pdf", -60),
        make_upload("A", "x?1.pdf"),
        make_upload("b", "y"),
    )
    start_collector(feed.stream, store, Watch("prints")).awaitTermination()
    assert_rows(
        store.fetch_queue(),
        [("a", NOON, "x_1.pdf"), ("A", NOON, "x_1.pdf"), ("b", NOON, "y")],
    )
    assert_rows(store.id_ledger().select("file_id"), [("known",)])


def test_queued_uploads_are_fetched_and_extracted_once_keeping_latest(
    spark, tmp_path, crash_and_restart
):
    captures = {
        name: make_search_page(f"Gol R$ {price}")
        for name, price in {"old": 1, "new": 2, "late": 3}.items()
    }
    remote = write_files(tmp_path / "remote", captures)
    inbox = str(tmp_path / "inbox")
    feed = FileFeed(spark, tmp_path / "in", UPLOAD_MANIFEST_SCHEMA)
    store = Store(spark, tmp_path / "store")
    fetch = copy_by_id(Folder.at(spark, remote), Folder.at(spark, inbox))
    extractor = Extractor(store, CaptureFolder(spark, inbox, text_pages), outputs=None)

    feed.send(
        make_upload("new", "A.pdf", 9),
        make_upload("old", "A.pdf", 1),
        make_upload("missing", "B.pdf"),
    )
    crash_and_restart(
        lambda: start_collector(feed.stream, store, Watch("prints"), fetch=fetch)
    )
    assert_rows(
        store.id_ledger().select("file_id", "kept"), [("new", True), ("old", False)]
    )
    extractor.run("run-1")

    write_files(tmp_path / "remote", {"missing": make_search_page("Gol R$ 4")})
    feed.send(make_upload("late", "A.pdf", 5), make_upload("new", "A.pdf", 9))
    start_collector(feed.stream, store, Watch("prints"), fetch=fetch).awaitTermination()
    extractor.run("run-2")
    assert_rows(
        store.id_ledger().select("file_id"),
        [(name,) for name in (*captures, "missing")],
    )
    offers_df = store.offers().select("run_id", "file_name", "price")
    assert_rows(offers_df, [("run-1", "A.PDF", 2.0), ("run-2", "B.PDF", 4.0)])


def test_failed_fetch_is_retried_on_later_trigger_without_new_input(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "in", UPLOAD_MANIFEST_SCHEMA)
    store = Store(spark, tmp_path / "store")
    remote = write_files(tmp_path / "remote", {"old": "older"})
    local_file = tmp_path / "inbox/A.pdf"
    fetch = copy_by_id(Folder.at(spark, remote), Folder.at(spark, tmp_path / "inbox"))
    feed.send(make_upload("old", "A.pdf"), make_upload("new", "A.pdf", 9))

    query = start_collector(
        feed.stream,
        store,
        Watch("prints"),
        Schedule(once=False, interval_seconds=1),
        fetch,
    )
    wait_for(query, lambda: query.lastProgress)
    assert local_file.read_text() == "older" and collect_rows(
        store.id_ledger(), "file_id"
    ) == [("old",)]
    assert collect_rows(
        read_latest_output(store.uploads, "queue_failures"), "file_id"
    ) == [("new",)]
    write_files(tmp_path / "remote", {"new": "newer"})
    wait_for(query, lambda: store.id_ledger().count() == 2)
    assert local_file.read_text() == "newer"


@pytest.mark.parametrize("commits_per_seed", [1, 100])
def test_stream_shares_ledger_with_batch_runs_without_rescanning_old_commits(
    spark, tmp_path, monkeypatch, commits_per_seed
):
    feed = FileFeed(spark, tmp_path / "in", UPLOAD_MANIFEST_SCHEMA)
    store = Store(spark, tmp_path / "s")
    config = Watch("prints")
    uploads = [
        make_upload(name + suffix, name, minutes)
        for name in "AB"
        for suffix, minutes in (("-new", 9), ("-old", 1))
    ]
    remote = write_files(
        tmp_path / "remote",
        {name: name for name in ("A-new", "A-old", "B-new", "B-old", "C")},
    )
    fetch = copy_by_id(Folder.at(spark, remote), Folder.at(spark, tmp_path / "inbox"))
    original_scan = Journal._scan
    scanned_parts = []

    collect(
        store,
        make_df(spark, uploads[:1], UPLOAD_MANIFEST_SCHEMA),
        config,
        "long-ago",
        fetch,
    )
    feed.send(make_upload("C", "C"))
    start_collector(
        feed.stream, store, config, Schedule(), fetch, commits_per_seed
    ).awaitTermination()
    assert (
        collect(
            store,
            make_df(spark, [uploads[2], make_upload("C", "C")], UPLOAD_MANIFEST_SCHEMA),
            config,
            "just",
            fetch,
        ).n_new
        == 1
    )
    feed.send(*uploads)
    with monkeypatch.context() as patch:
        patch.setattr(
            Journal,
            "_scan",
            lambda *args: scanned_parts.extend(args[1]) or original_scan(*args),
        )
        start_collector(
            feed.stream, store, config, Schedule(), fetch, commits_per_seed
        ).awaitTermination()

    assert "just" in {part.label for part in scanned_parts} and "long-ago" not in {
        part.label for part in scanned_parts
    }
    assert {file.read_text() for file in (tmp_path / "inbox").iterdir()} == {
        "A-new",
        "B-new",
        "C",
    }
    expected = [
        ("A-new", True),
        ("A-old", False),
        ("B-new", True),
        ("B-old", False),
        ("C", True),
    ]
    assert_rows(store.id_ledger().select("file_id", "kept"), expected)


def test_uploads_with_same_name_are_tried_newest_first_until_fetch_succeeds(
    spark, tmp_path, as_if_large
):
    store = Store(spark, tmp_path / "store")
    remote = write_files(tmp_path / "remote", {"54": "54", "10": "10"})
    uploads = [
        {"file_id": str(i), "created_at": NOON, "local_name": "A.pdf"}
        for i in range(10, 60)
    ]
    with store.uploads.begin("queued") as draft:
        store.queue_uploads(draft, make_df(spark, uploads, UPLOAD_SCHEMA))
    fetch = copy_by_id(Folder.at(spark, remote), Folder.at(spark, tmp_path / "inbox"))
    assert (
        fetch_queued(store, "run", fetch, tries_per_pass=4) == 5
        and (tmp_path / "inbox/A.pdf").read_text() == "54"
    )
    assert_rows(
        store.id_ledger().select("file_id", "kept"),
        [(str(i), i == 54) for i in range(10, 55)],
    )


def test_late_captures_are_aggregated_by_event_time_hour(
    spark, tmp_path, journal, crash_and_restart
):
    feed = FileFeed(spark, tmp_path / "in", CAPTURES_SCHEMA)
    job = HourlyHealth(journal)
    feed.send(
        make_capture("a", f"{ROBOT_CHECK} Pacotes de viagens"),
        make_capture("b", "", minutes=60 * 999),
    )
    crash_and_restart(lambda: job.start(feed.stream))
    feed.send(
        make_capture("c", minutes=59.99),
        make_capture("d", "Destinos nacionais mais buscados", minutes=60),
    )
    job.start(feed.stream).awaitTermination()
    counts_by_hour = {
        0: (2, 2, 1, 0, 1, 1),
        1: (1, 1, 0, 1, 0, 0),
        999: (1, 0, 0, 0, 0, 0),
    }
    assert_rows(
        job.read(),
        [
            (NOON + timedelta(hours=hour), *counts)
            for hour, counts in counts_by_hour.items()
        ],
    )


def test_late_robot_check_merges_two_episodes(spark, tmp_path, journal):
    def make_episodes(*spans: tuple) -> list[tuple]:
        return [
            (
                route,
                NOON + timedelta(minutes=start),
                NOON + timedelta(minutes=end),
                n_captures,
            )
            for route, start, end, n_captures in spans
        ]

    feed = FileFeed(spark, tmp_path / "in", CAPTURES_SCHEMA)
    job = RobotCheckEpisodes(journal)
    promo_capture = make_capture(
        "A_x", f"{ROBOT_CHECK} As melhores ofertas e promoções", minutes=30
    )
    feed.send(
        promo_capture,
        *(
            make_capture("A_1", ROBOT_CHECK, minutes=minutes)
            for minutes in (0, 0, 60, 90.001)
        ),
    )
    job.start(feed.stream).awaitTermination()
    assert_rows(
        job.read(),
        make_episodes(("A", 0, 0, 2), ("A", 60, 60, 1), ("A", 90.001, 90.001, 1)),
    )
    feed.send(
        make_capture("a-2", ROBOT_CHECK, minutes=30),
        make_capture("_3", ROBOT_CHECK, minutes=30),
    )
    job.start(feed.stream).awaitTermination()
    assert_rows(
        job.read(),
        make_episodes(("A", 0, 60, 4), ("A", 90.001, 90.001, 1), ("", 30, 30, 1)),
    )
    assert_rows(
        read_latest_output(journal, "episodes").select("route", "n_captures"),
        [("A", 4), ("A", 0), ("", 1)],
    )
    feed.send(
        *(make_capture("A_4", ROBOT_CHECK, minutes=minutes) for minutes in (-30, 5, 60))
    )
    job.start(feed.stream).awaitTermination()
    assert_rows(
        job.read(),
        make_episodes(("A", -30, 60, 7), ("A", 90.001, 90.001, 1), ("", 30, 30, 1)),
    )


def test_error_flags_update_regardless_of_arrival_order(spark, tmp_path, journal):
    def make_error(
        file_name: str | None, run_id: str, error_code: str | None = "E"
    ) -> dict:
        return {"file_name": file_name, "error_code": error_code, "run_id": run_id}

    error_feed = FileFeed(spark, tmp_path / "errors", ERROR_HISTORY_SCHEMA)
    offer_feed = FileFeed(spark, tmp_path / "offers", OFFER_HISTORY_SCHEMA)
    job = ErrorFlags(journal)
    error_feed.send(
        make_error("ERROR FIRST", "r2"),
        make_error("ERROR FIRST", "r1", None),
        make_error("NEVER", "r2"),
        make_error(None, "r1"),
    )
    offer_feed.send(
        {"file_name": "OFFER FIRST"}, {"file_name": None}, {"file_name": "never"}
    )
    job.start(error_feed.stream, offer_feed.stream).awaitTermination()
    error_feed.send(
        make_error("OFFER FIRST", "r3"),
        make_error("NEVER", "r1"),
        make_error("ERROR FIRST", "r1"),
    )
    offer_feed.send({"file_name": "ERROR FIRST", "run_id": "r9"})
    job.start(error_feed.stream, offer_feed.stream).awaitTermination()
    expected = [
        ("ERROR FIRST", "E", 2, "r2", "SIM"),
        ("ERROR FIRST", None, 1, "r1", "SIM"),
        ("OFFER FIRST", "E", 1, "r3", "SIM"),
        ("NEVER", "E", 2, "r2", "NÃO"),
        (None, "E", 1, "r1", "NÃO"),
    ]
    assert_rows(job.read(), expected)
    offer_feed.send({"file_name": "NEVER"}, {"file_name": "ERROR FIRST"})
    job.start(error_feed.stream, offer_feed.stream).awaitTermination()
    assert_rows(
        read_latest_output(journal, "flags").select("file_name", "in_both"),
        [("NEVER", "SIM")],
    )


def test_older_search_does_not_overwrite_newer_fare(
    spark, tmp_path, journal, crash_and_restart
):
    def make_offer(row_id: int, day: int, price: float) -> dict:
        return FLIGHT | {
            "seller": "TAP",
            "row_id": row_id,
            "search_date": date(2025, 9, day),
            "price": price,
        }

    feed = FileFeed(spark, tmp_path / "in", OFFER_HISTORY_SCHEMA)
    job = FareBoard(journal)
    feed.send(
        make_offer(1, 5, 300.0), make_offer(2, 5, 200.0), make_offer(3, 6, float("nan"))
    )
    job.start(feed.stream).awaitTermination()
    feed.send(make_offer(4, 1, 100.0))
    crash_and_restart(lambda: job.start(feed.stream))
    assert_rows(
        job.read(), [(*FLIGHT.values(), "TAP", 200.0, date(2025, 9, 5), 2, 3, 100.0)]
    )
    feed.send(make_offer(5, 1, 50.0) | {"seller": "GOL"})
    job.start(feed.stream).awaitTermination()
    assert_rows(read_latest_output(journal, "board").select("seller"), [("GOL",)])


def test_alert_requires_price_below_all_previous_runs(
    spark, tmp_path, journal, crash_and_restart
):
    row_ids = count()

    def make_offers(*rows: tuple) -> list[dict]:
        return [
            FLIGHT | dict(zip(["run_id", "price", "seller"], row), row_id=next(row_ids))
            for row in rows
        ]

    feed = FileFeed(spark, tmp_path / "in", OFFER_HISTORY_SCHEMA)
    job = FareDropAlerts(journal)
    feed.send(
        *make_offers(
            ("r1", 500.0, "A"),
            ("r1", 400.0, "B"),
            ("r2", 300.0, "Z"),
            ("r2", 300.0, "A"),
            ("r3", 450.0, "A"),
        )
    )
    job.start(feed.stream).awaitTermination()
    feed.send(*make_offers(("r4", 350.0, "A"), ("r5", 0.0, "A")))
    job.start(feed.stream).awaitTermination()
    feed.send(*make_offers(("r6", 300.0, "A"), ("r7", 299.0, None)))
    crash_and_restart(lambda: job.start(feed.stream))
    assert_rows(
        job.read().drop("route", "flight_date"),
        [("r2", 300.0, "Z", 400.0), ("r7", 299.0, None, 300.0)],
    )


def test_store_view_reads_only_adopted_and_committed_runs(spark, tmp_path, journal):
    def stage_run(run_id: str, price: float) -> Draft:
        draft = store.master.begin(run_id)
        store.append_offers(
            draft, run_id, make_df(spark, [FLIGHT | {"price": price}], OFFER)
        )
        return draft

    def refresh_alerts() -> DataFrame:
        job = FareDropAlerts(journal)
        job.follow(store).awaitTermination()
        return job.read().select("run_id", "price", "previous_low")

    history = make_arrow_table(
        [FLIGHT | {"row_id": 1, "run_id": "r1", "price": 500.0}], OFFER_HISTORY_SCHEMA
    )
    pq.write_table(history.drop_columns("seller"), tmp_path / "history.parquet")
    store = Store(spark, tmp_path / "a store").adopt(
        offers=str(tmp_path / "history.parquet")
    )
    stage_run("r2", 1.0)
    stage_run("r2", 400.0).commit()
    pending_draft = stage_run("r3", 300.0)
    assert_rows(refresh_alerts(), [("r2", 400.0, 500.0)])

    pending_draft.commit()
    assert_rows(refresh_alerts(), [("r2", 400.0, 500.0), ("r3", 300.0, 400.0)])
    store.master.begin("without-offers").commit()
    assert refresh_alerts().count() == 2


def test_adopted_history_supports_partitioned_parquet(spark, tmp_path, journal):
    base_offer = FLIGHT | {"seller": "A/B", "search_date": date(2025, 9, 1)}
    history_rows = [
        base_offer | {"row_id": 1, "run_id": "r1", "price": 9.0},
        {"row_id": 2, "run_id": "r1", "price": 1.0},
    ]
    make_df(spark, history_rows, OFFER_HISTORY_SCHEMA).write.partitionBy(
        "search_date", "seller"
    ).parquet(str(tmp_path / "history"))
    store = Store(spark, tmp_path / "store").adopt(offers=str(tmp_path / "history"))
    with store.master.begin("r2") as draft:
        store.append_offers(
            draft,
            "r2",
            make_df(spark, [base_offer | {"price": 12.0}], OFFER).coalesce(1),
        )

    offers_df = store.offers().select("row_id", "seller", "price")
    assert_rows(offers_df, [(1, "A/B", 9.0), (2, None, 1.0), (3, "A/B", 12.0)])
    board = FareBoard(journal)
    board.follow(store).awaitTermination()
    assert_rows(
        board.read(), [(*FLIGHT.values(), "A/B", 12.0, date(2025, 9, 1), 3, 2, 9.0)]
    )


def test_late_run_file_does_not_override_file_whose_path_sorts_later(
    spark, tmp_path, journal
):
    def make_run_file(**prices: list) -> bytes:
        names = [name for name, values in prices.items() for _ in values]
        return parquet_bytes(
            {"Nome do Arquivo": names, "Preço": sum(prices.values(), [])}
        )

    folder = write_files(
        tmp_path / "data",
        {
            "OFERTAS_2:0.parquet": make_run_file(A=[9, 2], B=[2]),
            "OFERTAS_bad.parquet": b"?",
        },
    )
    job = MergedRunFiles(journal, folder)
    job.start().awaitTermination()
    late_files = {
        "OFERTAS_1.parquet": make_run_file(A=[1.5], C=[1.5]),
        "old/OFERTAS_0.parquet": make_run_file(B=[0.5]),
    }
    write_files(
        tmp_path / "data",
        late_files
        | {"OFERTAS_empty.parquet": b"", "other.parquet": make_run_file(D=[1])},
    )
    job.start().awaitTermination()

    expected = [
        ("data/OFERTAS_2:0.parquet", "A", 2.0),
        ("data/old/OFERTAS_0.parquet", "B", 0.5),
        ("data/OFERTAS_1.parquet", "C", 1.5),
    ]
    assert_rows(job.read().select("source_path", "file_name", "price"), expected)
    assert_rows(
        job.skipped().select("path"),
        [("data/OFERTAS_bad.parquet",), ("data/OFERTAS_empty.parquet",)],
    )


def test_run_file_is_reprocessed_when_completed_or_overwritten(tmp_path, journal):
    def make_run_file(**prices: int) -> bytes:
        return parquet_bytes(
            {"Nome do Arquivo": list(prices), "Preço": list(prices.values())}
        )

    def write_and_merge(**files: bytes) -> dict:
        folder = write_files(
            tmp_path / "data",
            {f"OFERTAS_{name}.parquet": content for name, content in files.items()},
        )
        job = MergedRunFiles(journal, folder)
        job.start().awaitTermination()
        return dict(
            collect_rows(job.read(), "file_name", "price"),
            skipped=job.skipped().count(),
        )

    assert write_and_merge(
        a=make_run_file(A=1, B=1), b=make_run_file(A=2, C=2)[:99]
    ) == {"A": 1, "B": 1, "skipped": 1}
    assert (
        write_and_merge(b=make_run_file(A=2, C=2))
        == write_and_merge()
        == {"A": 2, "B": 1, "C": 2, "skipped": 0}
    )
    assert len(journal.commits()) == 2
    assert write_and_merge(b=make_run_file(A=3, C=3, D=3)) == {
        "A": 3,
        "B": 1,
        "C": 3,
        "D": 3,
        "skipped": 0,
    }
    assert read_latest_output(journal, "offers").count() == 3
    assert write_and_merge(b=make_run_file(D=4)) == {
        "A": 1,
        "B": 1,
        "D": 4,
        "skipped": 0,
    }
