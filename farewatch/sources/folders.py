"""Distributed listing and access for folders of raw files.

Spark's built-in file sources hold the whole listing in one process, skip empty files and names that
start with '_', and cannot open only the files selected by a join. Here a listing is an ordinary
DataFrame: jobs filter and join it first, and tasks open only the remaining files.
"""

import math
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farewatch.schemas import LISTING_SCHEMA, TEXT, table
from farewatch.sources.location import Location
from farewatch.sources.workspace import materialize

BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 1_000
MAX_ENTRIES_PER_LISTING_TASK = 10_000

# Transfers the file described by one row. Raises on failure.
TransferFn = Callable[[dict], None]


class ListingEntry(NamedTuple):
    """A listing row, with `modified_at` in microseconds. A null size means the path has not been visited yet."""

    path: str
    size_bytes: int | None = None
    modified_at: int | None = None


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified URI to an Arrow file system and a path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


@dataclass(frozen=True)
class Folder:
    """A folder on a shared file system. Its paths start with its own name, as in 'inbox/GRUREC_1.pdf'.

    `parent` is what precedes such a path for Arrow, and `root` what precedes it for Spark's own readers.
    """

    file_system: fs.FileSystem
    parent: str
    name: str
    root: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: "str | Folder") -> "Folder":
        """Build a `Folder` from a mounted path or an HDFS, S3, GCS or Azure URI. A `Folder` is returned unchanged."""
        if isinstance(location, Folder):
            return location
        uri = Location(spark, location).qualified()
        file_system, path = resolve_filesystem(uri)
        parent, slash, name = path.rstrip("/").rpartition("/")
        return cls(
            file_system, parent + slash, name, uri.rstrip("/").removesuffix(name)
        )

    @property
    def location(self) -> str:
        """The folder URI for Spark's readers."""
        return self.root + self.name

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random access."""
        return self.file_system.open_input_file(self._resolve(path))

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to `path` on success, creating parent folders as needed."""
        target_path = self._resolve(path)
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid4().hex}.part"
        self.file_system.create_dir(parent_dir)
        stream = self.file_system.open_output_stream(temp_path)
        try:
            with stream:
                yield stream
            self.file_system.move(temp_path, target_path)
        except BaseException:
            self.file_system.delete_file(temp_path)
            raise

    def entries(self, path: str) -> Iterator[ListingEntry]:
        """List a folder's direct children. Subfolders, and files that need an extra stat call, have only a path."""
        if not isinstance(self.file_system, fs.LocalFileSystem):
            for info in self.file_system.get_file_info(
                fs.FileSelector(self._resolve(path))
            ):
                yield _to_listing_entry(f"{path}/{info.base_name}", info)
        elif path == self.name or not os.path.islink(self._resolve(path)):
            for dir_entry in os.scandir(self._resolve(path)):
                yield ListingEntry(
                    f"{path}/{dir_entry.name.encode(errors='replace').decode()}"
                )

    def info(self, path: str) -> fs.FileInfo:
        """Return the type, size and modification time of a path."""
        return self.file_system.get_file_info(self._resolve(path))

    def _resolve(self, path: str) -> str:
        segments = path.split("/")
        if segments[0] != self.name or ".." in segments or segments[-1] in ("", "."):
            raise PermissionError(
                f"{path!r} names nothing inside the folder {self.name!r}"
            )
        return self.parent + path


def list_files(
    spark: SparkSession,
    folder: Folder,
    recursive: bool = False,
    entries_per_task: int = MAX_ENTRIES_PER_LISTING_TASK,
    with_datasets: bool = False,
) -> DataFrame:
    """Return a snapshot of (path, size_bytes, modified_at) for every file. A missing folder is treated as empty.

    Once a task has discovered more than `entries_per_task` paths, it defers the unvisited ones to the next
    pass. A small tree therefore takes one job, while a large tree or a single large folder fans out over the cluster.
    `with_datasets` descends into subfolders named '*.parquet' even if the listing is not recursive.
    """
    arrow_schema = to_arrow_schema(LISTING_SCHEMA)

    def should_descend(path: str) -> bool:
        return (
            recursive
            or path == folder.name
            or with_datasets
            and path.endswith(".parquet")
        )

    def walk(queue: list[str]) -> Iterator[ListingEntry]:
        n_assigned, n_discovered = len(queue), 0
        for index, path in enumerate(queue):
            if index >= n_assigned and n_discovered > entries_per_task:
                yield ListingEntry(path)
            elif (info := folder.info(path)).is_file:
                yield _to_listing_entry(path, info)
            elif info.type == fs.FileType.Directory and should_descend(path):
                for entry in folder.entries(path):
                    n_discovered += 1
                    if entry.size_bytes is None and n_discovered <= entries_per_task:
                        queue.append(entry.path)
                    else:
                        yield entry

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = walk(batch["path"].to_pylist())
            while chunk := list(islice(entries, 10_000)):
                yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    def run_listing_pass(paths_df: DataFrame) -> DataFrame:
        return materialize(
            paths_df.mapInArrow(list_partition, LISTING_SCHEMA), "listing"
        )

    is_unvisited = col("size_bytes").isNull()
    pass_dfs = [
        run_listing_pass(
            spark.range(1, numPartitions=1).select(lit(folder.name).alias("path"))
        )
    ]
    while n_unvisited := pass_dfs[-1].where(is_unvisited).count():
        n_partitions = max(
            n_unvisited // entries_per_task,
            min(n_unvisited, spark.sparkContext.defaultParallelism),
        )
        pass_dfs.append(
            run_listing_pass(
                pass_dfs[-1]
                .where(is_unvisited)
                .select("path")
                .repartition(n_partitions)
            )
        )
    return reduce(DataFrame.union, pass_dfs).where(~is_unvisited)


def fingerprint_listing(listing_df: DataFrame) -> str:
    """Return a fingerprint that changes when a file is added or removed, or its size or modification time changes."""
    hashes = (bit_xor(xxhash64(lit(seed), *LISTING_SCHEMA.names)) for seed in (0, 1))
    return ":".join(map(str, listing_df.agg(count("*"), *hashes).first()))


def estimate_task_load(
    n_files: int, n_bytes: int, bytes_per_task: int = BYTES_PER_TASK
) -> float:
    """Estimate the fractional number of tasks needed to read files of the given count and total size."""
    return n_files / FILES_PER_TASK + n_bytes / bytes_per_task


def repartition_files(files_df: DataFrame, *split_cols: str) -> DataFrame:
    """Repartition a listing by the cost of reading its files, which the listing's own size does not reflect.

    Files large enough to fill a task are range-partitioned separately to avoid the skew of one task getting several.
    `split_cols` distinguish the rows of a file that is split across multiple tasks.
    """
    is_large = (col("size_bytes") >= BYTES_PER_TASK).eqNullSafe(True)
    small_bytes = coalesce(F.sum(when(~is_large, col("size_bytes"))), lit(0))
    n_large, n_small, n_bytes = files_df.agg(
        count_if(is_large), count_if(~is_large), small_bytes
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, math.ceil(estimate_task_load(n_small, n_bytes)), min(parallelism, n_small)
    )
    if not n_large:
        return files_df.repartition(n_partitions)
    large_df = files_df.where(is_large).repartitionByRange(n_large, "path", *split_cols)
    return large_df.union(files_df.where(~is_large).repartition(n_partitions))


def copy_file(
    source: Folder, source_path: str, target: Folder, target_path: str
) -> None:
    """Stream a file from one folder to another, which may be on a different file system."""
    with source.open(source_path) as reader, target.create(target_path) as writer:
        while block := reader.read(2**23):
            writer.write(block)


def transfer_files(files_df: DataFrame, transfer_fn: TransferFn) -> DataFrame:
    """Call `transfer_fn` for every row on the executors and add an `error` column, which is null on success.

    `transfer_fn` must be idempotent because a retried task calls it again.
    """

    def transfer_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [attempt(transfer_fn, row) for row in batch.to_pylist()]
            yield batch.append_column("error", pa.array(errors, pa.string()))

    n_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        files_df.count() // FILES_PER_TASK,
    )
    return materialize(
        files_df.repartition(n_partitions).mapInArrow(
            transfer_partition, table(files_df.schema, error=TEXT)
        ),
        "transfers",
    )


def attempt(transfer_fn: TransferFn, row: dict) -> str | None:
    """Run a transfer and return its error message, or None on success."""
    try:
        transfer_fn(row)
    except Exception as error:
        return format_error(error)
    return None


def format_error(error: Exception) -> str:
    """Format an exception as a single line for reports."""
    return f"{type(error).__name__}: {' '.join(str(error).split())}"


def _to_listing_entry(path: str, info: fs.FileInfo) -> ListingEntry:
    return (
        ListingEntry(path, info.size, info.mtime_ns // 1000)
        if info.is_file
        else ListingEntry(path)
    )
