"""Tests for merging run files. The corrupt files are synthetic test data."""

from datetime import date, datetime, time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from farewatch.operators.ordering import with_stored_row_number
from farewatch.plans.datasets.catalog import schema_drift
from farewatch.plans.datasets.continuity import snapshot_continuity
from farewatch.plans.datasets.merger import (
    audit_merge,
    load_run_files,
    merge,
    union_files,
)
from farewatch.plans.datasets.queries import schema_drift_report
from farewatch.schemas import DATE, DOUBLE, LONG, RAW_FILES_SCHEMA, TEXT, table
from farewatch.session import temporary_settings
from farewatch.sources.folders import Folder, list_files
from farewatch.sources.headers import from_headers
from farewatch.sources.tabular import TabularFiles, input_order
from tests.prints import (
    NOON,
    make_arrow_table,
    list_paths_recursively,
    parquet_bytes,
    write_files,
)
from tests.support import assert_rows, collect_rows

FILES = {
    "a.parquet": parquet_bytes({"id": [1, 2, None], "price": [10, 20, 5]}),
    "b 10:00.parquet": parquet_bytes(
        {"price": [11.5, 20.0, None], "id": [1, 1, None], "note": list("xyz")}
    ),
    "c.parquet": b"not Parquet",
    "d.parquet": b"",
    "e.parquet": parquet_bytes(
        {"id": pa.array([], pa.int32()), "unused": pa.array([], pa.bool_())}
    ),
    "f.PARQUET": parquet_bytes({"id": [7]}),
}


@pytest.fixture
def data(tmp_path) -> str:
    return write_files(tmp_path / "data", FILES)


def make_corrupt_last_row_group() -> bytes:
    content = bytearray(
        parquet_bytes({"id": range(40), "ghost": range(40)}, row_group_size=10)
    )
    page_offset = (
        pq.ParquetFile(pa.BufferReader(bytes(content)))
        .metadata.row_group(3)
        .column(1)
        .data_page_offset
    )
    content[page_offset : page_offset + 12] = b"\xff" * 12
    return bytes(content)


def test_merge_unions_by_name_and_ignores_previous_output(spark, data):
    expected = [
        (1, 10.0, None),
        (2, 20.0, None),
        (None, 5.0, None),
        (1, 11.5, "x"),
        (1, 20.0, "y"),
        (None, None, "z"),
    ]
    for _ in range(2):
        merged = merge(spark, data, recursive=True)
        assert merged.rows.dtypes == [
            ("id", "bigint"),
            ("price", "double"),
            ("note", "string"),
            ("unused", "boolean"),
        ]
        assert_rows(spark.read.parquet(merged.location).drop("unused"), expected)
    assert merged.location.endswith(f"{data}/ALL_MERGED.parquet")
    assert_rows(
        merged.files.where("error IS NOT NULL").select("path"),
        [("data/c.parquet",), ("data/d.parquet",)],
    )


def test_dedupe_keeps_last_row_per_key_and_sort_is_stable(
    spark, data, tmp_path, as_if_large
):
    merged = merge(
        spark, data, out=str(tmp_path / "out"), dedupe_on=["id"], sort_by=["price"]
    )
    stored_df = with_stored_row_number(merged.rows).select(
        "position", "id", "price", "note"
    )
    assert_rows(
        stored_df, [(1, 2, 20.0, None), (2, 1, 20.0, "y"), (3, None, None, "z")]
    )
    assert (merged.n_columns, merged.n_rows_read, merged.n_rows_kept) == (4, 6, 3)


def test_unknown_dedupe_key_raises_instead_of_dropping_rows(spark, data):
    with pytest.raises(ValueError, match="ID"):
        merge(spark, data, dedupe_on=["ID"])
    assert (
        merge(
            spark, data, dedupe_on=["id", "ID"], allow_absent_columns=True
        ).n_rows_kept
        == 3
    )


def test_paths_are_sorted_by_component(spark, tmp_path):
    names = ["a/z.parquet", "a-b.parquet", "_first.parquet"]
    folder = write_files(
        tmp_path / "data", {name: parquet_bytes({"key": [1]}) for name in names}
    )
    assert_rows(
        merge(spark, folder, recursive=True, dedupe_on=["key"], with_source=True).rows,
        [(1, "data/a-b.parquet")],
    )


def test_audit_reports_every_file(spark, data):
    expected = [
        ("data/a.parquet", "ok", 3, 2, 1),
        ("data/b 10:00.parquet", "ok", 3, 3, 2),
        ("data/c.parquet", "unreadable", None, None, None),
        ("data/d.parquet", "unreadable", None, None, None),
        ("data/e.parquet", "empty", 0, 2, 0),
    ]
    assert_rows(audit_merge(load_run_files(spark, data), ["id", "absent"]), expected)


def test_schema_drift_counts_files_rows_and_nulls_per_type(spark, data, tmp_path):
    expected = [
        ("id", "integer", 4, 7, 2, "data/a.parquet", False),
        ("price", "integer", 1, 3, 0, "data/a.parquet", True),
        ("price", "float", 1, 3, 1, "data/b 10:00.parquet", True),
        ("note", "text", 1, 3, 0, "data/b 10:00.parquet", False),
        ("unused", "other", 1, 0, 0, "data/e.parquet", False),
    ]
    assert_rows(schema_drift(load_run_files(spark, data, "*").inspected), expected)
    rows = [
        {"path": f"data/{name}", "content": content} for name, content in FILES.items()
    ]
    pq.write_table(
        make_arrow_table(rows, RAW_FILES_SCHEMA), tmp_path / "data_files.parquet"
    )
    assert_rows(schema_drift_report(spark, str(tmp_path)), expected)


def test_merge_writes_nothing_without_readable_files(spark, tmp_path):
    folder = write_files(tmp_path / "data", {"c.parquet": b"not Parquet"})
    paths_before = list_paths_recursively(tmp_path)
    merged = merge(spark, folder)
    assert (
        merged.location is None
        and merged.rows.isEmpty()
        and list_paths_recursively(tmp_path) == paths_before
    )


def test_large_files_are_split_across_tasks_and_skipped_entirely_if_corrupt(
    spark, tmp_path
):
    contents = {
        "good.parquet": parquet_bytes({"id": range(50)}, row_group_size=7),
        "bad.parquet": make_corrupt_last_row_group(),
    }
    folder = Folder.at(spark, write_files(tmp_path / "data", contents))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        files = TabularFiles(
            folder, list_files(spark, folder).withColumn("kind", lit("parquet"))
        )
    union_df, column_map = union_files(files, files.columns)
    paths_per_task = (
        pq.read_table(part.removeprefix("file://"))["_path"].to_pylist()
        for part in union_df.inputFiles()
    )
    assert (
        list(column_map) == ["id"]
        and sum("data/good.parquet" in paths for paths in paths_per_task) > 4
    )
    assert collect_rows(union_df.orderBy(*input_order()), column_map["id"]) == [
        (number,) for number in range(50)
    ]
    assert_rows(
        files.report().drop("error"),
        [
            ("data/good.parquet", "ok", 50, 1),
            ("data/bad.parquet", "unreadable", None, None),
        ],
    )


def test_corrupt_data_pages_leave_no_output_rows_or_staging_files(spark, tmp_path):
    contents = {
        "good.parquet": parquet_bytes({"id": [77]}),
        "bad.parquet": make_corrupt_last_row_group(),
    }
    merged = merge(
        spark, write_files(tmp_path / "data", contents), out=str(tmp_path / "out")
    )

    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(77,)])
    assert_rows(
        merged.files.select("status", "n_rows"), [("ok", 1), ("unreadable", None)]
    )
    assert {part.parent.name for part in tmp_path.rglob("part-*")} == {"out", "files"}


def test_merge_excludes_only_output_path_and_backs_up_previous_output(spark, tmp_path):
    names = [
        "ALL_MERGED.parquet",
        "ALL_MERGED/a.parquet",
        "ALL_MERGED.parquet.old.parquet",
    ]
    folder = write_files(
        tmp_path / "data",
        {name: parquet_bytes({"id": [n]}) for n, name in enumerate(names)},
    )
    assert audit_merge(load_run_files(spark, folder, recursive=True)).count() == 3
    assert_rows(merge(spark, folder, recursive=True).rows, [(1,), (2,)])
    (backup_path,) = (tmp_path / "data.aside").rglob("ALL_MERGED.parquet")
    assert collect_rows(pq.read_table(backup_path)) == [(0,)]


def test_native_parquet_scan_handles_any_file_name_and_timestamp_encoding(
    spark, tmp_path, capsys
):
    timestamp = datetime(2025, 9, 1, 6, 30, 0, 250_000)
    int16_values = pa.array([1], pa.int16())
    columns_by_unit = {
        unit: {"at": pa.array([timestamp], pa.timestamp(unit)), "n": int16_values}
        for unit in ("ms", "ns")
    }
    contents = {
        "a 10:00 50%+é.parquet": parquet_bytes(columns_by_unit["ns"]),
        "_old/run=1/b.parquet": parquet_bytes(columns_by_unit["ms"]),
        "c.parquet": parquet_bytes(
            columns_by_unit["ns"], use_deprecated_int96_timestamps=True
        ),
    }
    run_files = load_run_files(
        spark, write_files(tmp_path / "my data", contents), recursive=True
    )
    union_df, column_map = union_files(run_files, ["at", "n"])
    assert run_files.checked.where("layout IS NOT NULL").count() == len(contents)
    assert_rows(
        union_df.drop("_split"),
        [(f"my data/{name}", 0, timestamp, 1) for name in contents],
    )
    union_df.where(col(column_map["n"]) > 0).select(column_map["n"]).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Arrow" not in plan
    (at_variant,), (n_variant,) = run_files.variants.values()
    assert (
        f"GreaterThan({n_variant.column},0)" in plan
        and f"struct<{n_variant.column}:bigint" in plan
        and f"{at_variant.column}:" not in plan
    )


def test_each_snapshot_is_compared_with_previous_in_name_order(spark, tmp_path):
    def make_snapshot(*prices: float | None) -> bytes:
        return parquet_bytes(
            {"Preço": pa.array(prices, None if prices else pa.float64())}
        )

    contents = {
        "old/OFERTAS_1.parquet": make_snapshot(450, 450, None),
        "OFERTAS_2:0.parquet": make_snapshot(float("nan"), 450.0, 450.0, 7.5),
        "OFERTAS_2-1.parquet": make_snapshot(450.0, 8.0),
        "OFERTAS_3.parquet": b"not Parquet",
        "OFERTAS_5.parquet": make_snapshot(),
    }
    folder = write_files(tmp_path / "data", contents)
    spark.range(8, 10, numPartitions=2).toDF("Preço").write.parquet(
        f"{folder}/OFERTAS_4.parquet"
    )
    paths = [
        f"data/{name}"
        for name in (*list(contents)[:3], "OFERTAS_4.parquet", "OFERTAS_5.parquet")
    ]
    changes = [
        (3, 0, 3, 0, "first"),
        (4, 3, 1, 0, "cumulative"),
        (2, 1, 1, 3, "partial"),
        (2, 1, 1, 1, "partial"),
    ]
    expected = [
        (*path_pair, *stats)
        for *path_pair, stats in zip(
            paths, [None, *paths], [*changes, (0, 0, 0, 2, "restarted")]
        )
    ]
    assert_rows(
        snapshot_continuity(
            load_run_files(spark, folder, "OFERTAS_*.parquet", recursive=True)
        ),
        expected,
    )


def test_uncommon_types_pass_through_and_conflicting_types_are_cast_to_string(
    spark, tmp_path
):
    first_columns = {
        "nanos": pa.array([datetime(2025, 9, 1)], pa.timestamp("ns")),
        "zoned": pa.array([NOON], pa.timestamp("ms", "America/Sao_Paulo")),
        "category": pa.array(["a"]).dictionary_encode(),
        "money": [Decimal("1.50")],
        "tags": [["x", None]],
        "clock": [time(6, 30)],
        "mixed": [7],
        "void": pa.nulls(1),
    }
    second_columns = {
        "nanos": [date(2025, 9, 2)],
        "category": pa.array(["b"], pa.large_string()),
        "mixed": ["seven"],
    }
    folder = write_files(
        tmp_path / "data",
        {
            "1.parquet": parquet_bytes(first_columns),
            "2.parquet": parquet_bytes(second_columns),
        },
    )
    expected = [
        (
            datetime(2025, 9, 1),
            NOON,
            "a",
            Decimal("1.50"),
            ["x", None],
            "06:30:00",
            "7",
            None,
        ),
        (datetime(2025, 9, 2), None, "b", None, None, None, "seven", None),
    ]
    assert_rows(merge(spark, folder).rows, expected)


def test_headers_differing_only_in_case_remain_separate_columns(spark, tmp_path):
    errors = {
        "Trecho": ["an excerpt"] * 2,
        "Pagina": [1.0, 1.5],
        "Preço": ["caro", "2.5"],
    }
    offers = {
        "TRECHO": ["GRUREC"],
        "Data do Voo": [datetime(2025, 9, 10)],
        "Preço": [3],
    }
    folder = write_files(
        tmp_path / "data",
        {"E.parquet": parquet_bytes(errors), "O.parquet": parquet_bytes(offers)},
    )
    schema = table(
        route=TEXT,
        snippet=TEXT,
        flight_date=DATE,
        page_no=LONG,
        price=DOUBLE,
        seller=TEXT,
    )
    expected = [
        (None, "an excerpt", None, 1, None, None),
        (None, "an excerpt", None, None, 2.5, None),
        ("GRUREC", None, date(2025, 9, 10), None, 3.0, None),
    ]
    assert_rows(
        from_headers(spark.read.parquet(merge(spark, folder).location), schema),
        expected,
    )
    assert_rows(
        from_headers(
            merge(spark, folder, "ALL_*", out=str(tmp_path / "again")).rows, schema
        ),
        expected,
    )
