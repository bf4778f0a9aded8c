"""Tests for corrupt files, storage outages and interrupted output replacement. All faults are simulated."""

import io
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from farewatch.plans.datasets.merger import MergeJob, audit_merge, load_run_files, merge
from farewatch.session import temporary_settings
from farewatch.sources import tabular
from farewatch.sources.faults import StorageError, UnreadableFile, judged
from farewatch.sources.folders import BYTES_PER_TASK, Folder, list_files
from farewatch.sources.formats import CSV_BLOCK_BYTES, ParquetFileReader
from farewatch.sources.location import Location
from farewatch.sources.scans import FILES_PER_SCAN_BATCH_KEY, in_waves
from farewatch.sources.tabular import TabularFiles, input_order
from tests.prints import list_paths_recursively, parquet_bytes, write_files
from tests.support import assert_rows, collect_rows

LARGE_PARQUET_BYTES = parquet_bytes(
    {"id": range(30_000), "note": list(map(str, range(30_000)))}, row_group_size=10_000
)


def make_failing_folder(spark, location: str, failing_offsets: range) -> Folder:
    """Return a Folder whose files raise a connection error on any task read that starts in `failing_offsets`."""

    class FailingFile(io.FileIO):
        def read(self, size: int = -1) -> bytes:
            if self.tell() in failing_offsets:
                raise ConnectionResetError("made-up outage")
            return io.FileIO.read(self, size)

    class FailingFolder(Folder):
        def open(self, path: str) -> pa.NativeFile:
            return pa.PythonFile(FailingFile(self.parent + path), "r")

    return FailingFolder.at(spark, location)


def corrupt_page(content: bytes, group: int = 0) -> bytes:
    footer = pq.read_metadata(pa.BufferReader(content))
    page_offset = (
        footer.row_group(group).column(footer.num_columns - 1).data_page_offset
    )
    return content[:page_offset] + bytes(8) + content[page_offset + 8 :]


def read_all(spark, folder: Folder) -> TabularFiles:
    return TabularFiles(
        folder,
        list_files(spark, folder).withColumn("kind", substring_index("path", ".", -1)),
    )


def test_decode_error_marks_file_unreadable_only_if_reads_were_complete():
    class ShortReadStream(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            return super().read(size if self.tell() > 100 else 10)

    def decode(stream: io.BytesIO) -> None:
        with judged(
            "a.parquet", lambda _: pa.PythonFile(stream, "r")
        ) as monitored_stream:
            list(ParquetFileReader(monitored_stream).batches())

    with pytest.raises(UnreadableFile, match="OSError"):
        decode(io.BytesIO(corrupt_page(LARGE_PARQUET_BYTES)))
    with pytest.raises(StorageError, match="a.parquet"):
        decode(ShortReadStream(LARGE_PARQUET_BYTES))


@pytest.mark.parametrize("padding", [0, BYTES_PER_TASK])
def test_outage_fails_merge_at_any_file_size_and_leaves_output_unchanged(
    spark, tmp_path, padding
):
    data_dir = write_files(tmp_path / "data", {"ALL_MERGED.parquet/earlier": "rows"})
    footer_start = -8 - int.from_bytes(LARGE_PARQUET_BYTES[-8:-4], "little")
    # Spark ignores files with a leading underscore, so pages are read via the failing folder after footer validation.
    with open(f"{data_dir}/_large.parquet", "wb") as file:
        file.write(LARGE_PARQUET_BYTES[:footer_start])
        file.seek(padding, io.SEEK_CUR)
        file.write(LARGE_PARQUET_BYTES[footer_start:])
    paths_before = list_paths_recursively(tmp_path)
    with pytest.raises(StorageError, match="_large.parquet.*made-up outage"):
        merge(spark, make_failing_folder(spark, data_dir, range(100)))
    assert list_paths_recursively(tmp_path) == paths_before


def test_partial_scan_is_recovered_unless_outage_persists(spark, tmp_path, monkeypatch):
    data_dir = write_files(tmp_path / "data", {"a.parquet": LARGE_PARQUET_BYTES})
    original_load = TabularFiles._load

    def load_with_transient_corruption(dataset: TabularFiles, batches):
        write_files(
            tmp_path / "data", {"a.parquet": corrupt_page(LARGE_PARQUET_BYTES, group=2)}
        )
        loaded = original_load(dataset, batches)
        write_files(tmp_path / "data", {"a.parquet": LARGE_PARQUET_BYTES})
        return loaded

    monkeypatch.setattr(TabularFiles, "_load", load_with_transient_corruption)
    df = load_run_files(spark, data_dir).rows(["id"]).drop("_path", "_split")
    assert sorted(collect_rows(df)) == [(i, i) for i in range(30_000)]
    with pytest.raises(StorageError):
        load_run_files(spark, make_failing_folder(spark, data_dir, range(100)))


def test_corruption_in_unselected_column_or_single_value_marks_file_unreadable(
    spark, tmp_path
):
    plain = parquet_bytes(
        {"id": [1], "note": ["abcdef"]}, compression="none", write_statistics=False
    )
    checksummed = parquet_bytes(
        {"id": [1], "note": ["abcdef"]}, compression="none", write_page_checksum=True
    )
    files = {
        "page.parquet": corrupt_page(LARGE_PARQUET_BYTES, group=1),
        "text.parquet": plain.replace(b"abcdef", b"abc\xffef"),
        "checksum.parquet": checksummed.replace(b"abcdef", b"abcdeg"),
        "good.parquet": checksummed,
    }
    audit_df = audit_merge(
        load_run_files(spark, write_files(tmp_path / "data", files), headers=["id"]),
        ["id"],
    )
    assert_rows(
        audit_df.where("status <> 'unreadable'"), [("data/good.parquet", "ok", 1, 2, 1)]
    )


def test_regular_files_are_read_and_validated_natively_except_footer_or_first_block(
    spark, tmp_path
):
    record = '1,"a ""b"", c"\r\n'.encode()
    n_records = CSV_BLOCK_BYTES // 8
    prefix = b"id,note\r\n" + record * n_records
    files = {
        "good.csv": prefix + b"\n2\nid,note",
        "long.csv": prefix + b"1,2,\n",
        "latin.csv": prefix + b"\xe9\n",
    }
    data_dir = write_files(tmp_path / "data", files | {"empty.csv": b""})

    dataset = read_all(
        spark,
        make_failing_folder(
            spark, data_dir, range(CSV_BLOCK_BYTES * 5 // 4, len(prefix))
        ),
    )

    reasons = {"long": "more cells", "latin": "not UTF-8", "empty": "is empty"}
    skipped = dict(collect_rows(dataset.skipped()))
    assert len(skipped) == 3 and all(
        reason in skipped[f"data/{name}.csv"] for name, reason in reasons.items()
    )
    counts_df = dataset.rows().groupBy(*dataset.rows().columns[3:]).count()
    assert_rows(
        counts_df, [("1", 'a "b", c', n_records), ("2", None, 1), ("id", "note", 1)]
    )
    folder = make_failing_folder(
        spark,
        write_files(tmp_path / "other", {"a.parquet": LARGE_PARQUET_BYTES}),
        range(100),
    )
    assert read_all(spark, folder).n_rows == 30_000


def test_small_scan_batches_produce_same_rows_and_report(
    spark, tmp_path, monkeypatch, as_if_large
):
    files = {
        f"{n}.parquet": parquet_bytes({"id": [n, n + 0.5 * (n % 2)]}) for n in range(4)
    }
    files |= {
        "bad.parquet": corrupt_page(LARGE_PARQUET_BYTES, group=1),
        "long.csv": "id\n1\n2,3",
    }
    files |= {
        "a.csv": "id;x\n1;2\n3",
        "b.csv": 'x,id\n"4\n",5\n',
        "_hidden.csv": 'id\n6"',
    }
    folder = Folder.at(spark, write_files(tmp_path / "data", files))
    batch_sizes = []

    def record_batch_sizes(*args):
        for batch, n_rows in in_waves(*args):
            batch_sizes.append(sum(map(len, batch.values())))
            yield batch, n_rows

    def read_rows_and_report() -> tuple[list, list]:
        dataset = read_all(spark, folder)
        return collect_rows(
            dataset.rows().orderBy(*input_order()).drop("_row")
        ), sorted(collect_rows(dataset.report()))

    monkeypatch.setattr(tabular, "in_waves", record_batch_sizes)
    expected = read_rows_and_report()
    with temporary_settings(spark, {FILES_PER_SCAN_BATCH_KEY: "3"}):
        assert read_rows_and_report() == expected
    assert batch_sizes == [8, 3, 3, 2] and len(expected[0]) == 12
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


@pytest.mark.parametrize(
    "columns",
    [["id", "note"], ["id"]],
    ids=["same columns", "one only in the damaged file"],
)
def test_plain_merge_copies_valid_batches_and_validates_others_per_file(
    spark, tmp_path, monkeypatch, columns
):
    rows = [(i, "x")[: len(columns)] for i in range(5)]
    files = {
        f"{row[0]}.parquet": parquet_bytes(dict(zip(columns, zip(row)))) for row in rows
    }
    data_dir = write_files(
        tmp_path / "data", files | {"2-bad.parquet": corrupt_page(LARGE_PARQUET_BYTES)}
    )
    original_check = TabularFiles._check
    checked_file_counts = []

    def count_checked_files(dataset: TabularFiles, file_metadata, loaded):
        checked_file_counts.append(loaded[0].select("_path").distinct().count())
        return original_check(dataset, file_metadata, loaded)

    monkeypatch.setattr(TabularFiles, "_check", count_checked_files)
    with temporary_settings(spark, {FILES_PER_SCAN_BATCH_KEY: "2"}):
        result = merge(spark, data_dir)
    assert_rows(spark.read.option("mergeSchema", True).parquet(result.location), rows)
    assert (
        checked_file_counts == ([2] if "note" in columns else [2, 6])
        and result.n_rows_kept == 5
    )
    assert_rows(
        result.files.select("status", "n_rows"),
        [("ok", 1)] * 5 + [("unreadable", None)],
    )


def test_merge_interrupted_between_renames_resumes_without_rereading_input(
    spark, tmp_path, monkeypatch
):
    files = {
        "a.parquet": parquet_bytes({"id": [1]}),
        "torn.parquet": b"?",
        "ALL_MERGED.parquet/earlier": "rows",
    }
    data_dir = write_files(tmp_path / "data", files)
    original_rename = Location.rename

    def fail_on_final_rename(location: Location, target: str) -> None:
        if target.endswith("/data/ALL_MERGED.parquet"):
            raise InterruptedError("made-up crash")
        original_rename(location, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", fail_on_final_rename)
        merge(spark, data_dir)
    assert not Path(data_dir, "ALL_MERGED.parquet").exists()

    result = merge(spark, make_failing_folder(spark, data_dir, range(2**40)))

    assert result.resumed and (result.n_rows_read, result.n_rows_kept) == (1, 1)
    assert_rows(spark.read.parquet(f"{data_dir}/ALL_MERGED.parquet"), [(1,)])
    assert_rows(result.files.select("status"), [("ok",), ("unreadable",)])
    assert [
        file.read_text() for file in (tmp_path / "data.aside").rglob("earlier")
    ] == ["rows"]


def test_merge_completes_partially_moved_output_and_includes_new_files(spark, tmp_path):
    data_dir = write_files(tmp_path / "data", {"a.parquet": parquet_bytes({"id": [1]})})
    out_dir = tmp_path / "out"
    job = MergeJob(spark, data_dir, out=str(out_dir))
    staged = job.stage()
    staged.vacate(spark)
    # Simulate an interrupted rename: object stores rename a directory by copying its files one at a time.
    shutil.copytree(
        staged.written.removeprefix("file:"),
        out_dir,
        ignore=shutil.ignore_patterns("*part-*"),
    )
    write_files(tmp_path / "data", {"b.parquet": parquet_bytes({"id": [2]})})

    result = job.run()

    assert not result.resumed and job.complete_stopped() is None
    assert_rows(result.rows, [(1,), (2,)])
    assert_rows(
        spark.read.parquet(
            *map(str, (tmp_path / "out.aside").glob("*/replaced-*/out"))
        ),
        [(1,)],
    )
