"""Readers for a single Parquet or CSV file inside a task.

Each reader provides the file's schema, its layout for a native Spark scan and, as a fallback, its decoded rows.
It yields an empty batch first so that a file without rows still exposes its schema.
"""

import codecs
import csv
import io
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType, StringType

from farewatch.functions.quoting import has_multiline_record

DELIMITERS = ",;\t|"
ROWS_PER_BATCH = 20_000
CSV_BLOCK_BYTES = 2**20
# Without a limit, an unclosed quote would load the rest of a huge file into memory as one cell.
LONGEST_CELL = 2**27
TOO_MANY_CELLS_MESSAGE = "a record has more cells than the header"

# Parquet timestamp encodings that Spark does not read correctly without special handling.
NANOS, INT96 = "nanos", "int96"

# Placeholder for a carriage return that is not part of a line ending. Decoded UTF-8 never contains this code point.
_LONE_CR_PLACEHOLDER = "\ud800"


class Layout(NamedTuple):
    """The metadata Spark needs to scan a file: (stored name, header, timestamp encoding, type name) per column.

    CSV files also have a `delimiter` and a raw `header_line`, and set `has_breaks` if they contain multiline cells.
    """

    fields: tuple[tuple[str, str, str, str], ...]
    delimiter: str | None = None
    header_line: str | None = None
    has_breaks: bool = False

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        fields, *csv_options = json.loads(text)
        return cls(tuple(map(tuple, fields)), *csv_options)


class ParquetFileReader:
    """A Parquet reader. `schema` (with the original headers) and the expected `n_rows` come from the footer."""

    def __init__(self, stream: io.RawIOBase):
        self._file = pq.ParquetFile(
            stream, pre_buffer=False, page_checksum_verification=True
        )
        self._stored, self._headers = self._file.schema_arrow, _read_original_headers(
            self._file
        )
        self.schema = pa.schema(
            (self._headers[field.name], field.type) for field in self._stored
        )
        self.n_rows = self._file.metadata.num_rows
        self.first_row = 0
        self._groups = None
        self.size = stream.seek(0, io.SEEK_END)

    def narrow(self, share: int, n_splits: int) -> None:
        """Restrict the reader to split `share` of `n_splits` contiguous row group ranges, starting at `first_row`."""
        row_counts = [
            self._file.metadata.row_group(group).num_rows
            for group in range(self._file.num_row_groups)
        ]
        start, end = (
            len(row_counts) * boundary // n_splits for boundary in (share, share + 1)
        )
        self._groups, self.first_row = range(start, end), sum(row_counts[:start])
        self.n_rows -= self.first_row + sum(row_counts[end:])

    def layout(self) -> Layout | None:
        """Return the scan layout, or None if Spark would misread the file's types or column names."""
        schema = self._stored
        has_distinct_names = len(
            {name.lower() for name in schema.names if name}
        ) == len(schema)
        if not (
            has_distinct_names and all(map(_is_spark_compatible_type, schema.types))
        ):
            return None
        int96_cols = {
            leaf.path for leaf in self._file.schema if leaf.physical_type == "INT96"
        }
        encodings = (
            (
                INT96
                if f.name in int96_cols
                else NANOS if "timestamp[ns" in str(f.type) else ""
            )
            for f in schema
        )
        type_names = (
            classify(arrow_type)[1].simpleString() for arrow_type in schema.types
        )
        return Layout(
            tuple(sorted(zip(schema.names, self.schema.names, encodings, type_names)))
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the rows as record batches. Raises on a corrupt page."""
        yield pa.record_batch(
            [pa.nulls(0, arrow_type) for arrow_type in self.schema.types], self.schema
        )
        n_decoded = 0
        for batch in self._file.iter_batches(
            ROWS_PER_BATCH, self._groups, use_threads=False
        ):
            batch.validate(full=True)
            n_decoded += len(batch)
            yield batch.rename_columns(self.schema.names)
        if n_decoded != self.n_rows:
            raise ValueError(
                f"the pages hold {n_decoded} rows and the footer names {self.n_rows}"
            )


class CsvFileReader:
    """A UTF-8 CSV reader that uses the most frequent delimiter in the header. Raises if there is no header.

    Call either `layout` or `batches`, not both, because each consumes the stream after the header.
    """

    n_rows, first_row = None, 0

    def __init__(self, stream: io.RawIOBase):
        csv.field_size_limit(LONGEST_CELL)
        self._file = file = io.BufferedReader(stream, 2**16)
        start = file.seek(3 if file.read(3) == codecs.BOM_UTF8 else 0)
        lines = (
            line.decode()
            .replace("\r", _LONE_CR_PLACEHOLDER)
            .replace(_LONE_CR_PLACEHOLDER + "\n", "\r\n")
            for line in file
        )
        first_line = next((line for line in lines if line.strip("\r\n")), None)
        if first_line is None:
            raise ValueError("the file is empty")
        self._delimiter = max(DELIMITERS, key=first_line.count)
        self._records = csv.reader(
            chain([first_line], lines), delimiter=self._delimiter
        )
        names = _make_names_unique(
            [name.replace(_LONE_CR_PLACEHOLDER, "\r") for name in self._next_record()]
        )
        self.schema, self._header = pa.schema(
            (name, pa.string()) for name in names
        ), self._read_again(start)

    def layout(self) -> Layout | None:
        """Return the scan layout, or None if the file must be decoded with `batches`.

        No cells are parsed. Only the first block is inspected here, and the scan validates the rest.
        """
        header = self._header
        delimiter = self._delimiter
        block = self._next_block()
        fields = tuple(
            (f"c{index}", name, "", "string")
            for index, name in enumerate(self.schema.names)
        )
        header_line = re.sub(r"\A(?:\r?\n)+|\r?\n\Z", "", header.decode())
        self._file.seek(-1, io.SEEK_END)
        ends_with_cr = self._file.read(1) == b"\r"
        return (
            None
            if ends_with_cr
            else Layout(
                fields, delimiter, header_line, has_multiline_record(block, delimiter)
            )
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of strings, with empty and missing cells as null. Raises on a record longer than the header.

        Arrow parses well-formed blocks. Blocks with short records or stray quotes fall back to row-by-row parsing.
        """
        yield pa.RecordBatch.from_pylist([], self.schema)
        while block := self._next_block():
            columns = _parse_tidy(block, self._delimiter, len(self.schema))
            if columns is None:
                block_end = self._file.seek(-len(block), io.SEEK_CUR) + len(block)
                records = iter(
                    lambda: (
                        self._next_record() if self._file.tell() < block_end else None
                    ),
                    None,
                )
                columns = _columns(list(filter(None, records)), len(self.schema))
            yield pa.record_batch(columns, self.schema)

    def _next_block(self) -> bytes:
        block = self._file.read(CSV_BLOCK_BYTES)
        return block if block.endswith(b"\n") else block + self._file.readline()

    def _next_record(self) -> list[str] | None:
        try:
            return next(self._records, None)
        except csv.Error as error:
            if "field limit" in str(error):
                raise MemoryError(
                    f"a cell has more than {LONGEST_CELL} characters; is a quote left open?"
                ) from error
            raise

    def _read_again(self, start: int) -> bytes:
        return self._file.read(self._file.tell() - self._file.seek(start))


@lru_cache
def classify(stored: pa.DataType) -> tuple[str, DataType]:
    """Return an Arrow type's category (text, integer, float, time or other) and the Spark type it maps to."""
    if pa.types.is_dictionary(stored):
        return classify(stored.value_type)
    if stored in (pa.string(), pa.large_string(), pa.string_view()):
        return "text", StringType()
    if pa.types.is_integer(stored):
        return "integer", DecimalType(20) if stored == pa.uint64() else LongType()
    if pa.types.is_floating(stored):
        return "float", DoubleType()
    if pa.types.is_date(stored) or pa.types.is_timestamp(stored):
        return "time", from_arrow_type(
            pa.date32() if pa.types.is_date(stored) else stored,
            prefer_timestamp_ntz=True,
        )
    try:
        return "other", (
            StringType()
            if pa.types.is_time(stored)
            else from_arrow_type(stored, prefer_timestamp_ntz=True)
        )
    except TypeError:
        return "other", StringType()


def cast_arrow_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast an array to the Arrow equivalent of the type chosen by `classify`. Nanoseconds are truncated."""
    if values.type == target_type:
        return values
    if target_type == pa.string() and classify(values.type)[0] != "text":
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            target_type,
        )
    return values.cast(target_type, safe=False)


def _read_original_headers(parquet_file: pq.ParquetFile) -> dict[str, str]:
    """Map each stored column name to its original header.

    Headers renamed by `alias_with_headers` are recovered from Spark's schema metadata in the footer.
    """
    schema_json = (parquet_file.metadata.metadata or {}).get(
        b"org.apache.spark.sql.parquet.row.metadata", b""
    )
    fields = json.loads(schema_json)["fields"] if b'"header"' in schema_json else []
    header_by_name = {
        field["name"]: field["metadata"].get("header", field["name"])
        for field in fields
    }
    return {
        name: header_by_name.get(name, name) for name in parquet_file.schema_arrow.names
    }


@lru_cache
def _is_spark_compatible_type(stored: pa.DataType) -> bool:
    """Check whether Spark's Parquet reader can return the same values as `cast_arrow_array` for this type."""
    if pa.types.is_dictionary(stored):
        return _is_spark_compatible_type(stored.value_type)
    simple_types = (pa.string(), pa.large_string(), pa.binary(), pa.bool_(), pa.null())
    simple_types += (pa.float64(), pa.float32(), pa.date32())
    predicates = (
        pa.types.is_signed_integer,
        pa.types.is_timestamp,
        pa.types.is_decimal128,
    )
    return stored in simple_types or any(predicate(stored) for predicate in predicates)


def _is_well_formed_csv(block: bytes, delimiter: str) -> bool:
    """Check whether a block consists of complete records with no stray quotes."""
    cell_regex = rf'(?:"(?:[^"]|"")*"|[^"\r\n{delimiter}]*)'
    return pc.match_substring_regex(
        block, rf"\A(?:{cell_regex}(?:[{delimiter}]|\r?\n))*{cell_regex}\z"
    ).as_py()


def _parse_tidy(block: bytes, delimiter: str, width: int) -> list[pa.Array] | None:
    """Parse a CSV block into columns, or return None unless every record is well-formed and has `width` cells."""
    if not _is_well_formed_csv(block, delimiter):
        return None
    column_names = list(map(str, range(width)))
    try:
        # Prepend an empty line so Arrow does not strip a byte order mark at the start of the first cell.
        table = arrow_csv.read_csv(
            pa.BufferReader(b"\n" + block),
            arrow_csv.ReadOptions(
                column_names=column_names, use_threads=False, block_size=len(block) + 2
            ),
            arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(column_names, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
    except pa.ArrowInvalid:
        return None
    return [values.combine_chunks() for values in table.columns]


def _columns(records: list[list[str]], width: int) -> list[pa.Array]:
    if max(map(len, records), default=0) > width:
        raise ValueError(TOO_MANY_CELLS_MESSAGE)
    try:
        rows = pa.array(records, pa.list_(pa.string()))
    except UnicodeEncodeError:
        return _columns(
            [
                [cell.replace(_LONE_CR_PLACEHOLDER, "\r") for cell in record]
                for record in records
            ],
            width,
        )
    cells = pc.list_flatten(pc.list_slice(rows, 0, width, return_fixed_size_list=True))
    cells = pc.if_else(pc.equal(cells, ""), None, cells)
    return [cells.take(np.arange(index, len(cells), width)) for index in range(width)]


def _make_names_unique(names: list[str]) -> list[str]:
    unique_names = []
    for name in names:
        candidates = (f"{name}.{suffix}" for suffix in range(1, len(names) + 1))
        unique_names.append(
            next(c for c in candidates if c not in names + unique_names)
            if name in unique_names
            else name
        )
    return unique_names
