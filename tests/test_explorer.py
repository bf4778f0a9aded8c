"""Tests for the explorer and mirror sync using a small synthetic data folder."""

import os
from dataclasses import replace
from datetime import datetime, timezone

import pyarrow as pa
import pytest

from farewatch.operators.inference import profile_columns, infer_typed_columns
from farewatch.plans.datasets.dashboard import Dashboard, Remote
from farewatch.plans.datasets.explorer import Explorer, preview, build_chart_data
from farewatch.plans.datasets.mirror import (
    SyncFailed,
    copy_by_path,
    build_mirror_plan,
    sync_mirror,
    sync_outcomes,
)
from farewatch.schemas import REMOTE_TREE_SCHEMA
from farewatch.sources.folders import Folder, list_files
from farewatch.sources.journal import Journal
from tests.prints import parquet_bytes, write_files
from tests.support import assert_rows, collect_rows

SAMPLE_TIMESTAMP = datetime(2025, 9, 10, 6, 30, 0, 250_000)
FILES = {
    "OFERTAS_1.parquet": parquet_bytes(
        {
            "Agência/Companhia": ["GOL", None],
            "Preço": [10.25, float("inf")],
            "Data do Voo": [SAMPLE_TIMESTAMP] * 2,
            "ADVP": [1, 2],
        }
    ),
    "sub/ofertas+2.CSV": (
        "\ufeffPreço;TRECHO;Data do Voo;ADVP;Agência/Companhia\r\n1,5;GRUREC;11/09/2025;x;GOL\r\n;A;logo\r\n"
    ),
    "latin.csv": "Preço\n1".encode("latin-1"),
    "long.csv": "Preço\n1\n2,3",
    "header only.csv": "Observação\n",
    "print.PDF": "filler",
    "notes.txt": "ignored",
    "ALL_MERGED/merged/part.parquet": parquet_bytes({"Preço": [1]}),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write `FILES` to a temporary directory with decreasing modification times and return its path."""
    data_dir = write_files(tmp_path_factory.mktemp("explorer") / "data", FILES)
    for age, name in enumerate(FILES):
        os.utime(f"{data_dir}/{name}", (1e9 - age,) * 2)
    return data_dir


@pytest.fixture(scope="module")
def explorer(spark, data) -> Explorer:
    return Explorer(spark, data)


def test_type_inference_includes_natively_typed_values(spark, explorer, tmp_path):
    journal = Journal(spark, tmp_path)
    combined_df = explorer.export(journal)
    assert combined_df.columns == [
        "Agência/Companhia",
        "Preço",
        "Data do Voo",
        "ADVP",
        "__source_file__",
        "TRECHO",
        "Observação",
    ]
    expected = [
        ("GOL", 10.25, SAMPLE_TIMESTAMP, "1", "OFERTAS_1.parquet", None, None),
        (None, float("inf"), SAMPLE_TIMESTAMP, "2", "OFERTAS_1.parquet", None, None),
        (None, 1.0, None, None, "part.parquet", None, None),
        ("GOL", 1.5, datetime(2025, 9, 11), "x", "ofertas+2.CSV", "GRUREC", None),
        (None, None, None, None, "ofertas+2.CSV", "A", None),
    ]
    assert_rows(combined_df, expected)
    assert_rows(
        spark.read.parquet(journal.latest("skipped")).select("path"),
        [("data/latin.csv",), ("data/long.csv",)],
    )


def test_precomputed_counts_do_not_change_inferred_types(spark, tmp_path):
    dates = [" 11/09/2025, 10:30 ", "2025-09-11 10:30:00", "2025-09-11", "11/09/2025"]
    column_values = {
        "numbers": [" +1,5 ", "-.5e3", "", "1E-2", None],
        "nearly numbers": ["1", "2", "3", "4", "1-e"],
        "enough dates": [*dates, "logo"],
        "too few dates": [*dates[:3], "logo", "logo"],
        "an impossible date": [*dates[:3], "31/02/2025", "logo"],
        "names": pa.array(["GOL", "123MILHAS", "10:30", "", None]).dictionary_encode(),
    }
    files = {
        "text.parquet": parquet_bytes(column_values),
        "other.parquet": parquet_bytes({"numbers": [1.0] * 35}),
    }
    explorer = Explorer(spark, write_files(tmp_path / "data", files))
    combined_df = explorer.combined().select(*column_values)
    raw_df = explorer.files.rows()
    assert [dtype for _, dtype in combined_df.dtypes] == [
        "double",
        "string",
        "timestamp_ntz",
        "string",
        "string",
        "string",
    ]
    columns_without_counts = {
        name: [replace(variant, n_plain=0) for variant in explorer.files.columns[name]]
        for name in column_values
    }
    assert_rows(
        combined_df,
        collect_rows(
            raw_df.select(
                *infer_typed_columns(raw_df, columns_without_counts).values()
            ).toDF(*column_values)
        ),
    )


def test_type_inference_scans_only_files_with_ambiguous_string_columns(spark, explorer):
    files = explorer.files
    assert list(
        infer_typed_columns(
            spark.range(0), {"TRECHO": files.columns["TRECHO"]}, files.n_rows
        )
    ) == ["TRECHO"]
    scanned_files = profile_columns(
        files.rows(), {"Preço": files.columns["Preço"]}, files.n_rows
    ).inputFiles()
    source_paths_df = (
        spark.read.schema("_path string")
        .parquet(*scanned_files)
        .where("_path IS NOT NULL")
    )
    assert {
        path.rpartition(".")[2].lower() for (path,) in collect_rows(source_paths_df)
    } == {"csv"}


def test_summary_counts_unreadable_files_but_not_their_rows(explorer):
    metrics = {
        "parquet_files": 2,
        "csv_files": 4,
        "pdf_files": 1,
        "tabular_files": 6,
        "rows_loaded": 5,
    }
    sections = {
        "metrics": metrics,
        "counts": {None: 3, "GOL": 2},
        "sums": {None: 11.25, "GRUREC": 1.5, "A": 0},
    }
    expected = [
        (section, position, label, float(amount))
        for section, amounts in sections.items()
        for position, (label, amount) in enumerate(amounts.items(), 1)
    ]
    assert_rows(explorer.summary(), expected)


def test_charts_choose_dimensions_and_measures_by_column_type(explorer):
    charts_df = build_chart_data(
        explorer.combined(["TRECHO", "Preço", "Data do Voo"]), top_n=2
    )
    counts = [(None, 1, None, 3.0), (None, 2, "A", 1.0)]
    sums = [
        ("Preço", 1, None, 11.25),
        ("Preço", 2, "GRUREC", 1.5),
        ("Preço", 3, "A", 0.0),
    ]
    assert_rows(charts_df, [("TRECHO", *row) for row in counts + sums])


def test_filters_files_by_kind_and_prefix_and_keeps_untyped_values_as_strings(
    spark, data
):
    untyped_df = Explorer(spark, data, kinds=["csv"], prefix="  Ofertas ").untyped()
    assert_rows(
        untyped_df.select("Preço", "Data do Voo"),
        [("1,5", "11/09/2025"), (None, "logo")],
    )


def test_empty_folder_returns_zero_metrics(spark, tmp_path):
    explorer = Explorer(spark, str(tmp_path / "data"))
    assert (
        collect_rows(explorer.summary(), "section", "amount") == [("metrics", 0.0)] * 5
    )
    assert build_chart_data(explorer.combined()).isEmpty()


def test_preview_defaults_to_first_twelve_columns(spark):
    wide_df = spark.range(1).selectExpr(*(f"id AS `c.{i}`" for i in range(20)))
    assert preview(wide_df).columns == wide_df.columns[:12]
    assert preview(wide_df, ["c.19", "c.0"]).columns == ["c.19", "c.0"]


def test_previews_selected_columns_in_wide_and_long_format(explorer):
    assert explorer.preview(["TRECHO", "Preço"]).columns == ["TRECHO", "Preço"]
    with pytest.raises(ValueError, match="Trecho"):
        explorer.preview(["Trecho"])
    cells_df = explorer.preview_cells(["Data do Voo", "ADVP", "Preço"]).where(
        "source_file = 'OFERTAS_1.parquet'"
    )
    expected = [
        (1, "Data do Voo", None, None, SAMPLE_TIMESTAMP.replace(tzinfo=timezone.utc))
    ] * 2
    expected += [(2, "ADVP", text, None, None) for text in "12"]
    expected += [(3, "Preço", None, price, None) for price in (10.25, float("inf"))]
    assert_rows(cells_df.drop("source_file"), expected)


def test_resync_fetches_only_failed_files_and_files_of_unknown_size(spark, tmp_path):
    remote_files = {
        "new/a.csv": "aaa",
        "grown.pdf": "bbb",
        "same.csv": "new",
        "unknown.csv": "ccc",
    }
    remote = Folder.at(spark, write_files(tmp_path / "remote", remote_files))
    local = Folder.at(
        spark,
        write_files(
            tmp_path / "data", {"grown.pdf": "b", "same.csv": "old", "mine.csv": "kept"}
        ),
    )
    listed_names = [*remote_files, "withdrawn.csv", "../escape.csv"]
    tree_df = spark.createDataFrame(
        [
            (f"data/{name}", "blob", None if "unknown" in name else 3)
            for name in listed_names
        ],
        REMOTE_TREE_SCHEMA,
    )
    journal = Journal(spark, tmp_path / "syncs")

    with pytest.raises(SyncFailed, match="1 file"):
        sync_mirror(
            journal,
            build_mirror_plan(tree_df, list_files(spark, local, True)),
            "first",
            copy_by_path(remote, local),
        )

    contents = {
        name: (tmp_path / "data" / name).read_text()
        for name in [*remote_files, "mine.csv"]
    }
    assert contents == remote_files | {"same.csv": "old", "mine.csv": "kept"}
    failed_paths = [("data/withdrawn.csv",), ("data/../escape.csv",)]
    assert_rows(
        spark.read.parquet(journal.latest("fetch_list"))
        .where("error IS NOT NULL")
        .select("path"),
        failed_paths,
    )
    refetch_df = build_mirror_plan(tree_df, list_files(spark, local, True)).where(
        "to_fetch"
    )
    assert_rows(refetch_df.select("path"), [("data/unknown.csv",), *failed_paths])

    plan_df = build_mirror_plan(
        tree_df.where("path NOT LIKE '%..%'"), list_files(spark, local, True)
    )
    sync_mirror(journal, plan_df, "second", copy_by_path(remote, local))
    outcomes_df = sync_outcomes(journal, list_files(spark, local, True)).where(
        "outcome <> 'current'"
    )
    expected = [
        ("data/unknown.csv", "fetched", 3),
        ("data/withdrawn.csv", "not_found", None),
    ]
    assert_rows(outcomes_df.select("path", "outcome", "local_size"), expected)


def test_dashboard_falls_back_to_local_folder_and_reloads_only_on_change(
    spark, tmp_path, monkeypatch
):
    local_dir = write_files(
        tmp_path / "local", {"a.csv": "Preço\n1", "torn.parquet": "?"}
    )
    mirror_dir = f"{tmp_path}/data"
    remote_dir = write_files(
        tmp_path / "remote",
        {"a.csv": "Preço\n20", "b.csv": "Preço\ncaro", "c.pdf": "filler"},
    )
    fetch = copy_by_path(Folder.at(spark, remote_dir), Folder.at(spark, mirror_dir))
    dashboard = Dashboard(Journal(spark, tmp_path / "dashboard"), local_dir, mirror_dir)

    def refresh_dashboard(*names: str) -> tuple:
        tree_df = spark.createDataFrame(
            [(f"data/{name}", "blob", 9) for name in names], REMOTE_TREE_SCHEMA
        )
        result = dashboard.visit(Remote(lambda: tree_df, fetch))
        amounts = {
            (section, label): amount
            for section, _, label, amount in collect_rows(result.summary)
        }
        return (
            result.source,
            result.reloaded,
            bool(result.sync_error),
            amounts["sums", None],
            amounts["metrics", "pdf_files"],
        )

    assert refresh_dashboard("notes.txt") == ("local", True, True, 1, 0)
    assert_rows(dashboard.skipped().select("path"), [("local/torn.parquet",)])
    assert refresh_dashboard("a.csv") == ("mirror", True, False, 20, 0)
    with monkeypatch.context() as patch:
        patch.delattr(Explorer, "__init__")
        assert refresh_dashboard("a.csv", "c.pdf", "../escape.csv") == (
            "mirror",
            False,
            True,
            20,
            1,
        )
    assert refresh_dashboard("b.csv") == ("mirror", True, False, 0, 1)
    assert_rows(dashboard.combined().select("Preço"), [("20",), ("caro",)])
