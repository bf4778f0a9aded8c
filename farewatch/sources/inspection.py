"""Per-file inspection on executors: read metadata from each footer or header, and fully decode the few suspect files.

Missing or corrupt files are reported in the `error` column. Storage failures fail the task regardless of file size.
"""

import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from farewatch.schemas import LISTING_SCHEMA, LONG, TEXT, table
from farewatch.sources.faults import UnreadableFile, judged
from farewatch.sources.folders import Folder, repartition_files
from farewatch.sources.formats import (
    CsvFileReader,
    ParquetFileReader,
    classify,
    cast_arrow_array,
)

_COLUMN_STATS_SCHEMA = table(name=TEXT, kind=TEXT, data_type=TEXT, n_nulls=LONG)
_FILE_SCHEMA = table(LISTING_SCHEMA, kind=TEXT)
_INSPECTION_RESULT_SCHEMA = table(
    n_rows=LONG, columns=ArrayType(_COLUMN_STATS_SCHEMA), layout=TEXT, error=TEXT
)
INSPECTED_FILE_SCHEMA = table(_FILE_SCHEMA, _INSPECTION_RESULT_SCHEMA)

_READERS = {"parquet": ParquetFileReader, "csv": CsvFileReader}


def read_file_metadata(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Return each listed file with its `columns`, `layout` and footer row count (`n_rows`), or with an `error`."""

    def extract_metadata(reader: ParquetFileReader | CsvFileReader) -> dict:
        layout = reader.layout()
        return {
            "n_rows": reader.n_rows,
            "columns": _columns(reader.schema),
            "layout": layout and json.dumps(layout),
        }

    def inspect_with_retry(file: dict) -> dict:
        # Retry once on error: the store may return partial content while a file is being replaced.
        result = _inspect_file(file, folder.open, extract_metadata)
        return (
            _inspect_file(file, folder.open, extract_metadata)
            if "error" in result
            else result
        )

    return _add_inspection_results(
        files_df.select(*_FILE_SCHEMA.names), inspect_with_retry
    )


def inspect_contents(files_df: DataFrame) -> DataFrame:
    """Fully decode each file from its `kind` and `content` columns, and return it with `n_rows` and null counts."""

    def inspect_content(file: dict) -> dict:
        return _inspect_file(
            file, lambda _: pa.BufferReader(file["content"]), _count_rows_and_nulls
        )

    return _add_inspection_results(
        files_df.select(*_FILE_SCHEMA.names, "content"), inspect_content
    )


def decode(
    files_df: DataFrame,
    folder: Folder,
    row_schema: StructType,
    column_mapping: Mapping[tuple[str, str, DataType], str],
) -> DataFrame:
    """Validate and decode each of the `n_shares` splits of files whose metadata has already been read.

    Each split yields one row with its inspection result in `_file`, followed by its data rows if it is valid.
    `column_mapping` maps each required (header, kind, type) to an output column. A task validates a whole split
    before emitting any of its rows. Only Parquet files can have multiple splits, which follow their row groups.
    """
    output_schema = table(row_schema, _file=INSPECTED_FILE_SCHEMA)
    schema = to_arrow_schema(output_schema)

    def build_batch(arrays: Mapping[str, pa.Array], size: int) -> pa.RecordBatch:
        return pa.record_batch(
            [
                cast_arrow_array(arrays.get(f.name) or pa.nulls(size, f.type), f.type)
                for f in schema
            ],
            schema,
        )

    def read_split(file: dict) -> Iterator[pa.RecordBatch]:
        def select_split(
            reader: ParquetFileReader | CsvFileReader,
        ) -> ParquetFileReader | CsvFileReader:
            is_split = file["n_shares"] > 1
            if (
                _columns(reader.schema) != file["columns"]
                or is_split
                and reader.size != file["size_bytes"]
            ):
                raise ValueError("the file changed while it was being read")
            if is_split:
                reader.narrow(file["share"], file["n_shares"])
            return reader

        result = {name: file[name] for name in _FILE_SCHEMA.names}
        result |= _inspect_file(
            file,
            folder.open,
            lambda reader: _count_rows_and_nulls(select_split(reader)),
        )
        yield build_batch({"_file": pa.array([result], schema.field("_file").type)}, 1)
        if "error" in result:
            return
        with judged(file["path"], folder.open) as stream:
            reader = select_split(_READERS[file["kind"]](stream))
            row_offset = reader.first_row
            for batch in filter(len, reader.batches()):
                arrays = {
                    column_mapping.get((f.name, *classify(f.type))): batch[i]
                    for i, f in enumerate(batch.schema)
                }
                arrays.update(
                    _path=pa.repeat(file["path"], len(batch)),
                    _split=pa.repeat(0, len(batch)),
                )
                yield build_batch(
                    arrays | {"_row": pa.array(row_offset + np.arange(len(batch)))},
                    len(batch),
                )
                row_offset += len(batch)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            decoded
            for batch in batches
            for file in batch.to_pylist()
            for decoded in read_split(file)
        )

    splits_df = files_df.selectExpr(
        *_FILE_SCHEMA.names,
        "columns",
        "n_shares",
        "explode(sequence(0, n_shares - 1)) AS share"
    )
    return repartition_files(splits_df, "share").mapInArrow(
        decode_partition, output_schema
    )


def merge_split_results(results_df: DataFrame) -> DataFrame:
    """Aggregate per-split inspection results into one row per file. An error in any split fails the whole file."""
    error = F.min("error")
    aggregates = {
        "n_rows": F.sum("n_rows"),
        "columns": F.min("columns"),
        "layout": F.min("layout"),
    }
    aggregates_if_valid = (
        when(error.isNull(), value).alias(name) for name, value in aggregates.items()
    )
    merged_df = results_df.groupBy(*_FILE_SCHEMA.names).agg(
        *aggregates_if_valid, error.alias("error")
    )
    null_long = lit(None).cast(LONG)
    return merged_df.withColumn(
        "columns",
        transform("columns", lambda column: column.withField("n_nulls", null_long)),
    )


def _add_inspection_results(
    files_df: DataFrame, inspect_fn: Callable[[dict], dict]
) -> DataFrame:
    schema = to_arrow_schema(_INSPECTION_RESULT_SCHEMA)

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(
                    inspect_fn,
                    batch.drop_columns(["size_bytes", "modified_at"]).to_pylist(),
                )
            )
            arrays = (
                batch.select(_FILE_SCHEMA.names).columns
                + pa.RecordBatch.from_pylist(results, schema).columns
            )
            yield pa.record_batch(arrays, INSPECTED_FILE_SCHEMA.names)

    return files_df.mapInArrow(inspect_partition, INSPECTED_FILE_SCHEMA)


def _inspect_file(
    file: dict,
    open_file: Callable,
    inspect_fn: Callable[[ParquetFileReader | CsvFileReader], dict],
) -> dict:
    try:
        with judged(file["path"], open_file) as stream:
            return inspect_fn(_READERS[file["kind"]](stream))
    except UnreadableFile as error:
        return {"error": str(error)}


def _count_rows_and_nulls(reader: ParquetFileReader | CsvFileReader) -> dict:
    n_rows, n_nulls = 0, np.zeros(len(reader.schema), np.int64)
    for batch in reader.batches():
        n_rows += len(batch)
        n_nulls += np.fromiter(
            (values.null_count for values in batch.columns), np.int64
        )
    columns = [
        column | {"n_nulls": n}
        for column, n in zip(_columns(reader.schema), n_nulls.tolist())
    ]
    return {"n_rows": n_rows, "columns": columns}


def _columns(schema: pa.Schema) -> list[dict]:
    fields = zip(schema.names, map(classify, schema.types))
    return [
        {"name": name, "kind": kind, "data_type": dtype.json(), "n_nulls": None}
        for name, (kind, dtype) in fields
    ]
