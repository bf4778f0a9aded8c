"""End-to-end CLI tests, from a fake remote store through to the explorer."""

import json

import pyarrow.parquet as pq
import pytest

from farewatch.cli import main, discover_queries
from farewatch.plans.store import Store
from farewatch.schemas import (
    REMOTE_TREE_SCHEMA,
    SELLER_NAMES_SCHEMA,
    UPLOAD_MANIFEST_SCHEMA,
)
from farewatch.sources.journal import Journal
from farewatch.streaming.health import ErrorFlags
from tests.prints import (
    ROBOT_CHECK,
    make_arrow_table,
    parquet_bytes,
    make_search_page,
    make_upload,
    write_files,
)
from tests.support import assert_rows, get_sample_tables_dir


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding '~' to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


def test_end_to_end_from_uploads_to_explorer(spark, tmp_path, run, capsys):
    uploads = [make_upload("one", "GRUREC:1.pdf"), make_upload("two", "GRUSSA_2.pdf")]
    pq.write_table(
        make_arrow_table(uploads, UPLOAD_MANIFEST_SCHEMA), tmp_path / "manifest"
    )
    remote_args = "--manifest ~/manifest --folder-id prints --remote ~/remote"
    workflow_command = f"workflow ~/store --inbox ~/inbox {remote_args} --format text --data-folder ~/data"

    write_files(tmp_path / "remote", {"one": make_search_page("Gol R$ 1")})
    assert run(f"{workflow_command} --run-id first") == 1
    write_files(tmp_path / "remote", {"two": make_search_page("Tap R$ 2")})
    assert run(f"{workflow_command} --run-id second --no-report") == 0
    assert_rows(
        Store(spark, tmp_path / "store").offers().select("run_id", "price"),
        [("first", 1.0), ("second", 2.0)],
    )

    assert run("compact ~/store") == run("continuity ~/data --out ~/continuity") == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "continuity")).select("relation"),
        [("first",), ("cumulative",)],
    )
    assert (
        run(
            "merge ~/data --pattern OFERTAS_*.parquet --dedupe-on TRECHO --sort-by Preço --report ~/files"
        )
        == 0
    )
    assert run("explore ~/data --prefix all_merged --out ~/dashboard") == 0
    combined_df = spark.read.parquet(
        Journal(spark, tmp_path / "dashboard").latest("combined")
    )
    assert_rows(
        combined_df.select("TRECHO", "Preço"), [("GRUREC", 1.0), ("GRUSSA", 2.0)]
    )

    assert run("rebuild ~/recovered ~/data") == 0
    recovered_df = Store(spark, tmp_path / "recovered").offers()
    assert_rows(
        recovered_df.select("run_id", "price"), [("first", 1.0), ("second", 2.0)]
    )
    assert (
        run(
            "visit ~/data --prefix all_merged --out ~/visits --sync ~/no-tree ~/remote ~/mirror/data"
        )
        == 0
    )
    assert "GRUSSA" in capsys.readouterr().out.rpartition("section")[2]
    assert run("locate ~/store offers") == 0
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 2


def test_imported_history_can_be_published(spark, tmp_path):
    history_path = f"{get_sample_tables_dir('sf0.001')}/offer_history.parquet"
    assert main(["adopt", str(tmp_path), "--offers", history_path], spark) == 0
    assert (
        main(
            [
                "publish",
                str(tmp_path),
                "--routes",
                "grurec",
                "--snapshot",
                "none",
                "--no-report",
            ],
            spark,
        )
        == 0
    )
    published_df = spark.read.parquet(Store(spark, tmp_path).published.latest("offers"))
    assert (
        published_df.count()
        == spark.read.parquet(history_path).where("upper(route) = 'GRUREC'").count()
        > 0
    )


def test_extracts_only_new_captures_after_migration(spark, tmp_path, run):
    page = make_search_page("Gol R$ 1")
    write_files(tmp_path / "inbox", {"GRUREC_old.pdf": page, "GRUREC_new.pdf": page})
    old_stat = (tmp_path / "inbox/GRUREC_old.pdf").stat()
    legacy_files = {
        "offers.parquet": parquet_bytes(
            {"Nome do Arquivo": ["GRUREC_OLD.PDF"], "Ranking": [1.0]}
        ),
        "errors.parquet": parquet_bytes(
            {"Nome do Arquivo": ["X.PDF"], "Trecho": ["TEXTO"], "EM_AMBAS": ["NÃO"]}
        ),
        "torn.parquet": b"made-up damage",
        "files.json": json.dumps(
            {
                "/srv/inbox/GRUREC_old.pdf": f"{old_stat.st_size}-{old_stat.st_mtime_ns // 10**9}"
            }
        ),
        "ids.json": json.dumps({"ids": ["a", "b"]}),
    }
    write_files(tmp_path, legacy_files)
    store = Store(spark, tmp_path / "store")

    with pytest.raises(ValueError, match="torn.parquet"):
        run("migrate ~/store --offers ~/*.parquet")
    table_args = "--offers ~/offers.parquet --errors ~/errors.parquet"
    assert (
        run(
            f"migrate ~/store --run-id old {table_args} --signatures ~/files.json --fetched-ids ~/ids.json"
        )
        == 0
    )
    assert (
        run("extract ~/store --run-id new --inbox ~/inbox --format text --no-report")
        == 0
    )

    offers_df = store.offers().select("run_id", "file_name", "price_rank")
    assert_rows(offers_df, [("old", "GRUREC_OLD.PDF", 1), ("new", "GRUREC_NEW.PDF", 1)])
    assert_rows(store.errors().select("file_name", "snippet"), [("X.PDF", "TEXTO")])
    assert_rows(store.id_ledger().select("file_id"), [("a",), ("b",)])


def test_reextracts_unchanged_captures_with_additional_sellers(spark, tmp_path, run):
    page = make_search_page("Gol R$ 2", "Voa Bem R$ 1")
    write_files(tmp_path / "inbox", {"GRUREC_1.pdf": page, "GRUSSA_2.pdf": page})
    sellers = [
        {"seller": "latam", "airline_priority": 1},
        {"seller": "gol"},
        {"seller": "voabem"},
    ]
    pq.write_table(make_arrow_table(sellers, SELLER_NAMES_SCHEMA), tmp_path / "sellers")
    options = "~/store --inbox ~/inbox --format text --no-report --no-consolidated --snapshot delta"
    assert run(f"extract {options} --run-id first") == 0
    assert (
        run(
            f"reextract {options} --run-id second --sellers ~/sellers --pattern GRUREC*"
        )
        == 0
    )
    assert run(f"extract {options} --run-id third --sellers ~/sellers") == 0
    expected = [("first", "GRUREC", "GOL", 1), ("first", "GRUSSA", "GOL", 1)]
    expected += [("second", "GRUREC", "VOABEM", 1), ("second", "GRUREC", "GOL", 2)]
    assert_rows(
        Store(spark, tmp_path / "store")
        .offers()
        .select("run_id", "route", "seller", "price_rank"),
        expected,
    )


def test_queue_is_drained_and_failed_sync_exits_nonzero(tmp_path, run):
    write_files(tmp_path / "remote", {"one": "content", "a.csv": "x"})
    pq.write_to_dataset(
        make_arrow_table([make_upload("one", "A.pdf")], UPLOAD_MANIFEST_SCHEMA),
        tmp_path / "listings",
    )
    assert (
        run(
            "queue ~/store --manifest ~/listings --folder-id prints --remote ~/remote --inbox ~/inbox --once"
        )
        == 0
    )
    assert (tmp_path / "inbox/A.pdf").read_text() == "content"

    pq.write_table(
        make_arrow_table(
            [{"path": "data/a.csv", "entry_type": "blob"}], REMOTE_TREE_SCHEMA
        ),
        tmp_path / "tree",
    )
    write_files(tmp_path / "data", {"a.csv/in the way": ""})
    assert run("mirror ~/data --tree ~/tree --out ~/syncs --remote ~/remote") == 1


def test_mirror_and_watch(spark, tmp_path):
    remote_dir = write_files(
        tmp_path / "remote", {"GRUREC_1.pdf": make_search_page("Gol R$ 1")}
    )
    pq.write_table(
        make_arrow_table(
            [{"path": "data/GRUREC_1.pdf", "entry_type": "blob"}], REMOTE_TREE_SCHEMA
        ),
        tmp_path / "tree",
    )
    data_dir, tree_path, syncs_dir, store_dir = (
        str(tmp_path / name) for name in ("data", "tree", "syncs", "store")
    )
    assert (
        main(
            [
                "mirror",
                data_dir,
                "--tree",
                tree_path,
                "--out",
                syncs_dir,
                "--remote",
                remote_dir,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "watch",
                store_dir,
                "--inbox",
                data_dir,
                "--format",
                "text",
                "--once",
                "--no-report",
            ],
            spark,
        )
        == 0
    )
    assert_rows(
        Store(spark, store_dir).offers().select("file_name", "seller"),
        [("GRUREC_1.PDF", "GOL")],
    )


def test_live_views_reflect_store_updates(spark, tmp_path, run):
    write_files(
        tmp_path / "inbox",
        {"A_1.pdf": make_search_page("Gol R$ 1", ROBOT_CHECK), "A_2.pdf": ROBOT_CHECK},
    )
    flags = ErrorFlags(Journal(spark, tmp_path / "flags"))
    for expected in ([("A_1.PDF", "SIM")], [("A_1.PDF", "SIM"), ("A_2.PDF", "NÃO")]):
        assert (
            run(
                "extract ~/store --inbox ~/inbox --format text --limit 1 --no-report --no-consolidated"
            )
            == 0
        )
        assert run("live error-flags ~/store --out ~/flags --once") == 0
        assert_rows(flags.read().select("file_name", "in_both"), expected)


def test_builtin_queries_run_by_name(spark, tmp_path):
    assert {
        "ranked_offers",
        "fare_model",
    } <= discover_queries().keys() and "read_table" not in discover_queries()
    assert (
        main(
            [
                "query",
                "top_category_counts",
                get_sample_tables_dir("sf0.001"),
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).where("column_name = 'route'").count()
        == 15
    )
