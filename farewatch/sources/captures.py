"""Capture sources: a table of decoded pages, or a folder of raw files with a decoder."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from farewatch.functions.files import base_name
from farewatch.operators.membership import bloom_prefilter
from farewatch.schemas import LISTING_SCHEMA, TEXT, table
from farewatch.sources.folders import (
    Folder,
    format_error,
    list_files,
    repartition_files,
)
from farewatch.sources.name_ranges import ListAfterFn, list_by_ranges
from farewatch.sources.tables import read_parquet_folders

Decoder = Callable[[bytes], list[str]]

_DECODED_SCHEMA = table(path=TEXT, pages=ArrayType(TEXT), decode_error=TEXT)
_FILES_PER_BATCH = 256


def pdf_pages(content: bytes) -> list[str]:
    """Extract the text of each PDF page in reading order. Requires `pdfplumber` on the executors."""
    try:
        import pdfplumber
    except ImportError as error:
        raise ImportError(
            "Reading PDF prints needs the optional package pdfplumber on every executor"
        ) from error
    with pdfplumber.open(io.BytesIO(content)) as document:
        return [page.extract_text() or "" for page in document.pages]


def text_pages(content: bytes) -> list[str]:
    """Decode a UTF-8 text capture and split it into pages on form feeds."""
    return content.decode("utf-8").split("\f")


def is_capture_name(name: Column) -> Column:
    """Check whether a file name ends in '.pdf' (case-sensitive) and is not hidden."""
    return name.endswith(".pdf") & ~name.startswith(".")


def decode_files(files_df: DataFrame, decoder: Decoder, folder: Folder) -> DataFrame:
    """Decode each listed file in a folder and return (path, file_name, pages, decode_error).

    Missing or undecodable files get null pages and an error message. Storage failures, missing libraries and
    out-of-memory errors do not indicate a bad file, so they fail the task before the file is marked as processed.
    """
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode_file(path: str) -> dict:
        try:
            with folder.open(path) as stream:
                content = stream.read()
        except FileNotFoundError as error:
            return {"path": path, "decode_error": format_error(error)}
        if not content:
            return {"path": path, "decode_error": "empty file"}
        try:
            return {"path": path, "pages": pa.array(decoder(content), pa.string())}
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            return {"path": path, "decode_error": format_error(error)}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(start, _FILES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [decode_file(path) for path in paths], arrow_schema
                )

    decoded_df = files_df.select("path").mapInArrow(decode_partition, _DECODED_SCHEMA)
    return decoded_df.select(
        "path", base_name(col("path")).alias("file_name"), "pages", "decode_error"
    )


class CaptureSource(Protocol):
    """A source of captures that supports cheap listing and selective loading, so runs can parse incrementally."""

    lineage: tuple[str, ...]
    """Further columns of the loaded captures that their offers keep."""

    def listing(self) -> DataFrame:
        """Return one row per capture with at least (path, size_bytes, modified_at)."""

    def load(self, files_df: DataFrame) -> DataFrame:
        """Load the captures for the given listing rows, with at least (path, file_name, pages)."""


@dataclass(frozen=True)
class CaptureTable:
    """A capture source backed by a DataFrame of already decoded captures."""

    captures: DataFrame
    lineage: tuple[str, ...] = ()

    def listing(self) -> DataFrame:
        return self.captures.select(*LISTING_SCHEMA.names)

    def load(self, files_df: DataFrame) -> DataFrame:
        """Load the captures for the given files, pushing their path and modification time bounds down to the scan.

        The bounds are selective because pending files are mostly recent, and those of a limited run are adjacent
        by path. A Bloom filter then keeps the pages of other captures out of the shuffle.
        """
        micros = unix_micros("modified_at")
        min_path, max_path, *ts_bounds = files_df.agg(
            F.min("path"), F.max("path"), F.min(micros), F.max(micros)
        ).first()
        min_ts, max_ts = (
            timestamp_micros(lit(bound).cast("bigint")) for bound in ts_bounds
        )
        pruned_df = self.captures.where(
            col("path").between(min_path, max_path)
            & col("modified_at").between(min_ts, max_ts)
        )
        return bloom_prefilter(pruned_df, files_df, "path").join(
            files_df, "path", "left_semi"
        )


@dataclass(frozen=True)
class CaptureFolder:
    """A capture source backed by the raw files at the top level of a folder.

    A mounted folder is listed sequentially by one task, which distributes the paths to other tasks to stat. For a
    very large object store folder, pass `names_after` to list by key range, or `inventory` to use a Parquet table
    of (path, size_bytes, modified_at), such as the store's inventory report. The inventory is reread on every run.
    """

    spark: SparkSession
    location: str
    decoder: Decoder = pdf_pages
    lineage: tuple[str, ...] = ()
    inventory: str | None = None
    names_after: ListAfterFn | None = None

    def listing(self) -> DataFrame:
        folder = Folder.at(self.spark, self.location)
        file_name = base_name(col("path"))
        if self.inventory:
            files_df = read_parquet_folders(
                self.spark, [self.inventory], LISTING_SCHEMA
            )
        elif self.names_after:
            files_df = list_by_ranges(self.spark, folder.name, self.names_after)
        else:
            files_df = list_files(self.spark, folder)
        return files_df.where(
            (col("path") == concat(lit(f"{folder.name}/"), file_name))
            & is_capture_name(file_name)
        )

    def load(self, files_df: DataFrame) -> DataFrame:
        return decode_files(
            repartition_files(files_df),
            self.decoder,
            Folder.at(self.spark, self.location),
        )
