"""Tests for folder listing and file decoding. The corrupt files are synthetic test data."""

import csv
import io
import os
import random
import sys
from contextlib import nullcontext
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql.functions import count, lit, spark_partition_id

from farewatch.plans.extract.decoding import decode_page_texts
from farewatch.session import temporary_settings
from farewatch.sources import formats
from farewatch.sources.captures import decode_files, pdf_pages, text_pages
from farewatch.sources.folders import (
    BYTES_PER_TASK,
    Folder,
    list_files,
    repartition_files,
)
from farewatch.sources.formats import DELIMITERS, CsvFileReader
from farewatch.sources.tabular import TabularFiles, input_order
from tests.prints import NOON, parquet_bytes, write_files
from tests.support import assert_rows, collect_rows

NAMES = [
    "_a.pdf",
    ".hidden",
    "b 50% + é:1.pdf",
    "sub/c",
    "sub/deep/[d]*",
    "other/e",
    "folder.pdf/f",
]


def read_csv(content: bytes) -> list[list]:
    table = pa.Table.from_batches(
        list(CsvFileReader(pa.BufferReader(content)).batches())
    )
    return [table.column_names, *map(list, collect_rows(table))]


@pytest.mark.parametrize(
    ("mounted", "entries_per_task"), [(True, 1000), (True, 1), (False, 1000)]
)
def test_listing_includes_files_of_any_name_or_size(
    spark, tmp_path, mounted, entries_per_task
):
    location = write_files(
        tmp_path / "my data", {name: "x" * size for size, name in enumerate(NAMES)}
    )
    for name in NAMES:
        os.utime(f"{location}/{name}", (NOON.timestamp(),) * 2)
    remote_folder = Folder(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "", "my data"
    )
    folder = Folder.at(spark, location) if mounted else remote_folder
    expected = [(f"my data/{name}", size, NOON) for size, name in enumerate(NAMES)]
    assert_rows(list_files(spark, folder, True, entries_per_task), expected)
    assert_rows(list_files(spark, folder), expected[:3])


def test_missing_folder_returns_empty_listing(spark, tmp_path):
    assert list_files(
        spark, Folder.at(spark, tmp_path / "nowhere"), recursive=True
    ).isEmpty()


def test_repartition_isolates_large_files_and_spreads_small_files_across_cores(spark):
    def count_files_per_partition(*sizes: int) -> list[tuple]:
        files_df = spark.createDataFrame(
            [(str(n), size) for n, size in enumerate(sizes)],
            "path string, size_bytes long",
        )
        return collect_rows(
            repartition_files(files_df)
            .groupBy(spark_partition_id())
            .agg(count("*").alias("n")),
            "n",
        )

    assert (
        count_files_per_partition() == []
        and count_files_per_partition(*[BYTES_PER_TASK] * 9, 1) == [(1,)] * 10
    )
    assert (
        len(count_files_per_partition(*[1] * 100))
        == spark.sparkContext.defaultParallelism
    )


def test_failed_write_leaves_no_partial_file(spark, tmp_path):
    folder = Folder.at(spark, write_files(tmp_path / "data", {"a": "old"}))
    with pytest.raises(ZeroDivisionError), folder.create("data/a") as stream:
        stream.write(b"new")
        raise ZeroDivisionError
    assert {file.name: file.read_text() for file in (tmp_path / "data").iterdir()} == {
        "a": "old"
    }


@pytest.mark.parametrize("path", ["data/../secret", "other/file", "data/", "data/."])
def test_rejects_paths_outside_folder(spark, tmp_path, path):
    with pytest.raises(PermissionError), Folder.at(spark, tmp_path / "data").create(
        path
    ):
        pass


def test_unreadable_captures_are_reported_and_others_are_decoded(spark, tmp_path):
    skipped_files = dict.fromkeys([".a.pdf", "a.PDF", "a.pdf.tmp", "old/a.pdf"], "text")
    folder = write_files(
        tmp_path / "drop",
        {"_a.pdf": "\ufeffone\r\n\f\f3", "empty.pdf": b"", "bad.pdf": b"\xff"}
        | skipped_files,
    )
    decoded_rows = [
        ("drop/_a.pdf", page_no, "_a.pdf", text, True)
        for page_no, text in enumerate(["\ufeffone\r\n", "", "3"], 1)
    ]
    unreadable_rows = [
        (f"drop/{name}", 0, name, None, False) for name in ("empty.pdf", "bad.pdf")
    ]
    assert_rows(
        decode_page_texts(spark, folder, text_pages), decoded_rows + unreadable_rows
    )


def test_supports_custom_decoder(spark, tmp_path):
    folder = write_files(tmp_path / "drop", {"a.pdf": b"\xe9|b"})
    pages_df = decode_page_texts(
        spark, folder, lambda content: content.decode("latin-1").split("|")
    )
    assert_rows(pages_df.select("page_no", "page_text"), [(1, "é"), (2, "b")])


def test_capture_deleted_after_listing_is_unreadable(spark, tmp_path):
    listing_df = spark.createDataFrame([("drop/gone.pdf",)], ["path"])
    (decoded,) = decode_files(
        listing_df, text_pages, Folder.at(spark, tmp_path / "drop")
    ).collect()
    assert decoded.pages is None and decoded.decode_error.startswith(
        "FileNotFoundError"
    )


def test_missing_library_fails_job_instead_of_marking_captures_unreadable(
    spark, tmp_path
):
    def failing_decoder(content: bytes) -> list[str]:
        raise ImportError("no such decoder")

    with pytest.raises(Exception, match="no such decoder"):
        decode_page_texts(
            spark, write_files(tmp_path / "drop", {"a.pdf": "text"}), failing_decoder
        ).collect()


def test_pdf_pages_without_text_are_empty(monkeypatch):
    # The optional PDF library is stubbed, so this only checks how its results are handled.
    document = SimpleNamespace(
        pages=[
            SimpleNamespace(extract_text=lambda text=text: text)
            for text in ("one", None)
        ]
    )
    monkeypatch.setitem(
        sys.modules,
        "pdfplumber",
        SimpleNamespace(open=lambda stream: nullcontext(document)),
    )
    assert pdf_pages(b"%PDF") == ["one", ""]


@given(
    st.lists(
        st.lists(st.text('ab é",;|\t\r\n\0', max_size=6), min_size=3, max_size=3),
        max_size=5,
    ),
    st.sampled_from(DELIMITERS),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_csv_round_trip(records, delimiter, line_end, encoding):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=line_end, quoting=csv.QUOTE_ALL
    )
    writer.writerows([list("xyz"), *records])
    expected = [[cell or None for cell in record] for record in records]
    assert read_csv(buffer.getvalue().encode(encoding)) == [list("xyz"), *expected]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"a;b,c\n1;2,3", [["a;b", "c"], ["1;2", "3"]]),
        (b'a|b\r\n\r\n 1 \n\nx\ry|5"\n', [["a", "b"], [" 1 ", None], ["x\ry", '5"']]),
        (b"a,a,a.1\n1,2,3\n", [["a", "a.2", "a.1"], ["1", "2", "3"]]),
        (b"a\tb\n", [["a", "b"]]),
    ],
)
def test_parses_irregular_csv(content, expected):
    assert read_csv(content) == expected


@settings(max_examples=1500, deadline=None)
@given(
    st.sampled_from(["x\n", "x,y\n"]),
    st.lists(
        st.sampled_from(
            [
                "a",
                ",",
                ",",
                "\n",
                "\n",
                "\r\n",
                "\r",
                '"',
                '""',
                '"\n,"',
                " ",
                "\0",
                "\ufeff",
            ]
        )
    ),
    st.integers(1, 40),
)
def test_arrow_parser_matches_record_reader(header, tokens, block_bytes):
    def read_rows_or_error() -> list[list] | str:
        try:
            return read_csv((header + "".join(tokens)).encode())
        except ValueError as error:
            return str(error)

    with patch.object(formats, "_parse_tidy", return_value=None):
        expected = read_rows_or_error()
    with patch.object(formats, "CSV_BLOCK_BYTES", block_bytes):
        assert read_rows_or_error() == expected


@pytest.mark.parametrize(
    "content", [b"", b"\xef\xbb\xbf", b"a,b\n1,2\n1,2,\n", b"a,b\n1,2\n\xe9,3\n"]
)
def test_unreadable_csv_raises_value_error(content):
    with pytest.raises(ValueError):
        read_csv(content)


def test_oversized_cell_fails_job_instead_of_marking_file_unreadable():
    with patch.object(formats, "LONGEST_CELL", 10), pytest.raises(
        MemoryError, match="quote left open"
    ):
        read_csv(b'a,b\n1,"' + b"x" * 50)


def test_spark_scan_matches_csv_reader_on_irregular_files(spark, tmp_path):
    rng, contents = random.Random(3), {}
    common_cells = [
        "",
        "",
        "a",
        " a ",
        "é",
        " ",
        "#",
        "\\",
        "\ufeff",
        '""',
        '"a"',
        '""""',
        '"a""b"',
        '"\\"',
        '" ,;\t| "',
        "'",
    ]
    rare_cells = [
        '"\n"',
        '"a\n\nb"',
        '"""\n"',
        '"\r\n"',
        "\r",
        "\0",
        'a"',
        ' "a"',
        '"a"b',
    ]
    for file_index in range(1500):
        delimiter, cell_pool = rng.choice(DELIMITERS), common_cells + rng.choices(
            rare_cells, k=file_index % 3
        )
        records = [
            rng.choices(cell_pool, k=rng.choice([0, 1, 2, 3, 3, 3])) for _ in range(5)
        ]
        header = ["x", '"y"', "z"]
        lines = [
            delimiter.join(record)
            for record in [header, *records, *[header] * (file_index % 2)]
        ]
        text = rng.choice(["", "", "\ufeff", "\n"])
        text += "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        contents[f"{file_index}.csv"] = (
            text if file_index % 5 else text.rstrip("\r\n")
        ).encode()
    folder = Folder.at(spark, write_files(tmp_path / "data", contents))

    files = TabularFiles(
        folder, list_files(spark, folder).withColumn("kind", lit("csv"))
    )

    assert files.skipped().isEmpty() and files.inspected.where(
        "layout IS NOT NULL"
    ).count() == len(contents)
    expected = [
        (f"data/{name}", *record)
        for name in sorted(contents)
        for record in read_csv(contents[name])[1:]
    ]
    assert (
        collect_rows(files.rows().orderBy(*input_order()).drop("_split", "_row"))
        == expected
    )


@pytest.mark.parametrize(
    "notes",
    [
        ["plain", 'a "b", c', "é🌱"],
        ["two\nlines", 'looks\n1,like,"a\n2,record"\n', "\n\n"],
        ["one", "two\r\nlines", "lone\r", '"\r\n"', "\nnumber,note\r\n"],
    ],
)
def test_large_csv_is_split_despite_quoted_line_breaks(spark, tmp_path, notes):
    records = [(str(number), notes[number % len(notes)]) for number in range(60)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("number", "note"), *records])
    contents = {
        "good.csv": buffer.getvalue().rstrip(),
        "bad.csv": buffer.getvalue() + "one,too,many",
    }
    folder = Folder.at(spark, write_files(tmp_path / "data", contents))

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        files = TabularFiles(
            folder, list_files(spark, folder).withColumn("kind", lit("csv"))
        )

    rows = collect_rows(files.rows().orderBy(*input_order()))
    assert [row[3:] for row in rows] == records
    assert len({row[1] for row in rows}) > 5
    assert_rows(files.skipped().select("path"), [("data/bad.csv",)])


def test_transient_read_failure_does_not_mark_file_unreadable(spark, tmp_path):
    class FlakyFolder(Folder):
        def open(self, path: str) -> pa.NativeFile:
            if (tmp_path / "broke off").exists():
                return super().open(path)
            (tmp_path / "broke off").touch()
            return pa.BufferReader(super().open(path).read(10))

    folder = FlakyFolder.at(
        spark, write_files(tmp_path / "data", {"a.parquet": parquet_bytes({"id": [1]})})
    )
    files = TabularFiles(
        folder, list_files(spark, folder).withColumn("kind", lit("parquet"))
    )
    assert_rows(files.report(), [("data/a.parquet", "ok", 1, 1, None)])
