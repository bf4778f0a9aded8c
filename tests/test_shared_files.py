"""Tests for large files that Spark's built-in readers would not split. All file defects are synthetic."""

import random
from functools import partial

import pyarrow as pa
import pytest

from farewatch.session import temporary_settings
from farewatch.sources import scans
from farewatch.sources.folders import Folder
from farewatch.sources.formats import CSV_BLOCK_BYTES, DELIMITERS, ParquetFileReader
from farewatch.sources.line_breaks import join_records
from farewatch.sources.tabular import input_order
from tests.prints import parquet_bytes, write_files
from tests.support import assert_rows, collect_rows
from tests.test_files import read_csv
from tests.test_storage_faults import (
    LARGE_PARQUET_BYTES,
    make_failing_folder,
    read_all,
    corrupt_page,
)


@pytest.mark.parametrize("block_lines", [1, 2])
def test_join_records_is_independent_of_split_boundaries(spark, block_lines):
    records = [
        "a,b",
        '1,"x\ny"',
        "",
        '"\n""\n",2',
        '"p\nq","r\ns"',
        '"""",3',
        '4,"\n"',
        '5",6',
        '7","\n"8",9"',
    ]
    lines = "\n".join(records).split("\n")
    layouts = [(length, offset) for length in (2, 3, 5, 99) for offset in range(3)]
    rows = [
        (str(layout), (i + layout[1]) // layout[0], i, line)
        for layout in layouts
        for i, line in enumerate(lines)
    ]
    rows += [
        ("long", 0, i, line) for i, line in enumerate(['"', "x" * 30, '"', "after"])
    ]
    rows += [("wide", i, 0, line) for i, line in enumerate(['"a', "b", 'c"'])]
    lines_df = spark.createDataFrame(
        rows, "_path string, _split long, _row long, value string"
    )
    records_df = join_records(
        lines_df.selectExpr("*", "',' AS delimiter"),
        longest=20,
        block_lines=block_lines,
    )
    expected = [
        (name, record) for name in sorted(map(str, layouts)) for record in records
    ]
    ambiguous = [("long", '"'), ("long", "after"), ("wide", '"a\nb'), ("wide", 'c"')]
    assert (
        collect_rows(records_df.orderBy("_path", "_split", "_row"), "_path", "value")
        == expected + ambiguous
    )


def test_multiline_csv_is_read_and_validated_natively_after_first_block(
    spark, tmp_path
):
    note = "x" * 200 + '\r\n"y", z'
    n_records = CSV_BLOCK_BYTES // 100
    prefix = (
        b"id,note\r\n"
        + '1,"{}"\r\n'.format(note.replace('"', '""')).encode() * n_records
    )
    files = {
        "good.csv": prefix,
        "long.csv": prefix + b'1,"\n",\n',
        "latin.csv": prefix + b'1,"\n\xe9"\n',
    }
    failing_offsets = range(CSV_BLOCK_BYTES * 5 // 4, len(prefix) - 1)
    folder = make_failing_folder(
        spark, write_files(tmp_path / "data", files), failing_offsets
    )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        dataset = read_all(spark, folder)

    skipped = dict(collect_rows(dataset.skipped()))
    rows = collect_rows(dataset.rows())
    assert (
        len(skipped) == 2
        and "more cells" in skipped["data/long.csv"]
        and "not UTF-8" in skipped["data/latin.csv"]
    )
    assert [row[3:] for row in rows] == [("1", note)] * n_records and len(
        {row[1] for row in rows}
    ) > 10


@pytest.mark.parametrize(
    "split_bytes", [100_000, 2**27], ids=["joined lines", "whole text"]
)
def test_unescaped_quotes_and_late_multiline_records_need_no_fallback_reader(
    spark, tmp_path, split_bytes
):
    note = '21" bag ' + "x" * 200
    n_records = CSV_BLOCK_BYTES // 100
    prefix = b"id;note\n" + f"1;{note}\n".encode() * n_records
    suffixes = {
        "stray": b"2;\0\rb\n",
        "late": b'2;"a\n;;;\nb"\n',
        "long": b'2;"a\nb";\n',
        "latin": b'2;"a\n\xe9"\n',
    }
    data_dir = write_files(
        tmp_path / "data",
        {f"{name}.csv": prefix + suffix for name, suffix in suffixes.items()},
    )

    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        dataset = read_all(
            spark,
            make_failing_folder(
                spark, data_dir, range(CSV_BLOCK_BYTES * 5 // 4, len(prefix))
            ),
        )

    skipped = dict(collect_rows(dataset.skipped()))
    rows = collect_rows(dataset.rows().orderBy(*input_order()))
    assert (
        len(skipped) == 2
        and "more cells" in skipped["data/long.csv"]
        and "not UTF-8" in skipped["data/latin.csv"]
    )
    prefix_rows = [("1", note)] * n_records
    assert [row[3:] for row in rows] == [
        *prefix_rows,
        ("2", "a\n;;;\nb"),
        *prefix_rows,
        ("2", "\0\rb"),
    ]
    assert dataset.n_rows == len(rows) and dataset.report().count() == len(suffixes)


@pytest.mark.parametrize(
    "split_bytes, n_files",
    [(800, 150), (2**27, 1000)],
    ids=["joined lines", "whole text"],
)
def test_random_csv_parsing_and_validation_match_record_reader(
    spark, tmp_path, monkeypatch, split_bytes, n_files
):
    monkeypatch.setattr(scans, "join_records", partial(join_records, block_lines=3))
    rng = random.Random(5)
    contents = {}
    expected = []
    unreadable = []
    tokens = [
        "a" * 300,
        "é" * 150,
        *',\n\n\n\n\r"" \0\ufeff\uffff\u2028',
        "\r\n",
        '""',
        '"\n,"',
    ]
    headers = [
        'x,y"y,"z\nz"\n',
        '\ufeff"x","y""y","z\nz"\r\n',
        '\r\n\nx,"y""y","z\n"z\n',
    ]
    for name in (f"{i:04}.csv" for i in range(n_files)):
        text = rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(120)))
        contents[name] = text.replace(",", rng.choice(DELIMITERS)).encode()
        try:
            expected += [
                (f"data/{name}", *record) for record in read_csv(contents[name])[1:]
            ]
        except ValueError:
            unreadable.append((f"data/{name}",))

    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        dataset = read_all(
            spark, Folder.at(spark, write_files(tmp_path / "data", contents))
        )

    assert (
        collect_rows(dataset.rows().orderBy(*input_order()).drop("_split", "_row"))
        == expected
    )
    assert_rows(dataset.skipped().select("path"), unreadable)
    assert (
        unreadable
        and dataset.checked.where("layout IS NOT NULL").count() > n_files // 2
    )


def test_parquet_splits_cover_each_row_exactly_once():
    for n_splits in (1, 2, 3, 7):
        ids = []
        for split_index in range(n_splits):
            reader = ParquetFileReader(pa.BufferReader(LARGE_PARQUET_BYTES))
            reader.narrow(split_index, n_splits)
            assert reader.first_row == len(ids) and reader.n_rows <= 10_000 * -(
                -3 // n_splits
            )
            ids += [
                row_id
                for batch in reader.batches()
                for row_id in batch["id"].to_pylist()
            ]
        assert ids == list(range(30_000))


def test_decoded_parquet_is_split_by_row_group_and_loaded_all_or_nothing(
    spark, tmp_path
):
    corrupt = corrupt_page(LARGE_PARQUET_BYTES, group=2)
    files = {
        "_hidden.parquet": LARGE_PARQUET_BYTES,
        "_bad.parquet": corrupt,
        "bad.parquet": corrupt,
    }
    data_dir = write_files(
        tmp_path / "data",
        files | {"_small.parquet": parquet_bytes({"id": [0], "note": ["0"]})},
    )

    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(LARGE_PARQUET_BYTES) // 4)}
    ):
        dataset = read_all(spark, Folder.at(spark, data_dir))

    expected_report = [
        ("ok", 30_000, 2),
        ("ok", 1, 2),
        *[("unreadable", None, None)] * 2,
    ]
    assert_rows(
        dataset.report().select("status", "n_rows", "n_columns"), expected_report
    )
    rows = collect_rows(dataset.rows().orderBy(*input_order()).drop("_path", "_split"))
    assert (
        rows == [(i, i, str(i)) for i in (*range(30_000), 0)]
        and dataset.n_rows == 30_001
    )
