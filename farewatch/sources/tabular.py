"""Read Parquet and CSV files with schema drift as one table, including or skipping each file in its entirety.

1. Tasks read each file's metadata from its footer or header, since Spark's readers need a schema and delimiter up front.
2. Spark scans the files once, in batches of bounded size, into a staging table.
3. Each file's scanned rows are validated against its footer's row count and checked for bad-record statuses.
   A CSV file whose first quoted line break occurs after the sampled prefix is rescanned in multiline mode.
4. Tasks decode each file that is still unverified, or that Spark would ignore or misread; large Parquet files are split
   by row group. This distinguishes corrupt files, which are skipped, from storage errors, which fail the job.

All later reads use the staging table, so they see exactly the validated data, even if a source file changes.
"""

import json
import logging
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    expr,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, IntegerType, NullType, StructField, StructType

from farewatch.functions.columns import first_matching_case
from farewatch.functions.files import path_sort_key
from farewatch.operators.skew import LookupTable
from farewatch.operators.variants import ColumnVariant
from farewatch.schemas import table
from farewatch.session import run_concurrently, temporary_settings
from farewatch.sources.faults import surfacing_storage_errors
from farewatch.sources.folders import Folder, estimate_task_load
from farewatch.sources.formats import TOO_MANY_CELLS_MESSAGE
from farewatch.sources.inspection import (
    INSPECTED_FILE_SCHEMA,
    decode,
    merge_split_results,
    read_file_metadata,
)
from farewatch.sources.scans import (
    ORIGIN_SCHEMA,
    RowStatus,
    Variants,
    ScanBatch,
    in_waves,
    scan_csv,
    scan_parquet,
    get_scan_settings,
    is_spark_readable_path,
    to_multiline_layout,
)
from farewatch.sources.tables import create_empty_df
from farewatch.sources.workspace import materialize, new_scratch_folder

log = logging.getLogger(__name__)

MAX_COLUMNS = 10_000
ORIGIN_COLUMNS = tuple(ORIGIN_SCHEMA.names)

# Takes a batch's rows, their variants and the expected row count. Writes the rows and returns True only if the count matches.
FastPathFn = Callable[[DataFrame, Variants, int], bool]

_SCANNERS = {"parquet": scan_parquet, "csv": scan_csv}
_ERROR_MESSAGES = {
    RowStatus.TOO_LONG: f"ValueError: {TOO_MANY_CELLS_MESSAGE}",
    RowStatus.NOT_UTF8: "UnicodeDecodeError: the text is not UTF-8",
}


def input_order() -> list[Column]:
    """Return the sort keys for `TabularFiles.rows`: path, component by component, then position in the file."""
    return [path_sort_key(col("_path")), col("_split"), col("_row")]


class TabularFiles:
    """Eagerly load and validate the listed files of a folder, each with a `kind` of 'parquet' or 'csv'.

    `checked` has one row per file, with either its `n_rows` and `columns` or its `error`; `layout` is set if Spark
    scanned the file. `variants` maps each header in the readable files to its stored representations, in order of first
    appearance when files are sorted by `file_order` (path by default). If `headers` is given, only those columns
    are loaded, though corruption in any column still makes a file unreadable.

    A caller that only copies Parquet files can pass `shortcut` to handle each batch on a fast path. No file yields more
    rows than its footer declares, so a matching total proves that every file is complete. Only batches that the fast
    path rejects are read again, and only those appear in `rows`.
    """

    @surfacing_storage_errors()
    def __init__(
        self,
        folder: Folder,
        files: DataFrame,
        file_order: Sequence[Column] = (),
        maybe_typed: str = "",
        headers: Collection[str] | None = None,
        shortcut: FastPathFn | None = None,
    ):
        self.folder = folder
        self._file_order = file_order or [path_sort_key(col("path"))]
        self._spark = files.sparkSession
        self._maybe_typed = maybe_typed
        self._headers = headers
        metadata_df, n_files = self._outline(files)
        batches = in_waves(
            metadata_df.where("layout IS NOT NULL AND NOT n_rows <=> 0"), n_files
        )
        planning_jobs = [
            partial(self._distinct_columns, metadata_df),
            partial(next, batches, ({}, 0)),
        ]
        column_stats, first_batch = run_concurrently(self._spark, planning_jobs)
        self._forms = {
            (row.name, row.form, row.data_type): (
                ColumnVariant(f"_c{index}", row.form, data_type),
                row.file_kinds,
            )
            for index, row in enumerate(column_stats)
            if row.name is not None
            and (data_type := _parse_type(row.data_type)) != NullType()
        }
        self._shortcut, self.variants = shortcut, self._by_header(column_stats)
        self.checked, self._parts, needs_refresh = self._check(
            metadata_df, self._load(chain([first_batch], batches))
        )
        self._found = (
            self._distinct_columns(self.checked) if needs_refresh else column_stats
        )
        self.variants = self._by_header(self._found)
        for row in self._found:
            if not row.sound:
                log.warning(
                    "Skipping %d unreadable file(s), such as %s",
                    row.n_files,
                    row.example,
                )

    def report(self) -> DataFrame:
        """Return (path, status, n_rows, n_columns, error) per file; status is 'ok', 'empty' or 'unreadable'."""
        status = (
            when(col("error").isNotNull(), "unreadable")
            .when(col("n_rows") == 0, "empty")
            .otherwise("ok")
        )
        n_columns = array_size("columns").alias("n_columns")
        return self.checked.select(
            "path", status.alias("status"), "n_rows", n_columns, "error"
        )

    def skipped(self) -> DataFrame:
        """Return (path, error) for each unreadable file."""
        return self.checked.where(col("error").isNotNull()).select("path", "error")

    def rows(self, headers: Collection[str] | None = None) -> DataFrame:
        """Return the rows of the readable files, with the `ORIGIN_COLUMNS` and one column per variant of `headers`.

        For Parquet files, `_row` is a contiguous zero-based index.
        """
        if headers is not None and (
            pruned := [h for h in headers if h in self.variants and not self._keeps(h)]
        ):
            raise ValueError(f"The files were read without the column(s) {pruned}")
        selected = [
            header
            for header in self.variants
            if self._keeps(header) and (headers is None or header in headers)
        ]
        schema = table(
            ORIGIN_SCHEMA,
            **{
                variant.column: variant.data_type
                for header in selected
                for variant in self.variants[header]
            },
        )
        aligned_dfs = (
            df.selectExpr(*(n if n in df.columns else "NULL" for n in schema.names))
            for df in self._parts
        )
        return reduce(
            DataFrame.union, aligned_dfs, create_empty_df(self._spark, schema)
        )

    @cached_property
    def columns(self) -> dict[str, list[ColumnVariant]]:
        """The `variants`, with counts of non-null values and non-matching strings if the `maybe_typed` regex is set."""
        selected_variants = [
            variant
            for header, variants in self.variants.items()
            if self._keeps(header)
            for variant in variants
        ]
        if not (self._maybe_typed and selected_variants):
            return self.variants
        text_columns = [
            variant.column for variant in selected_variants if variant.kind == "text"
        ]
        mismatch_counts = (
            count_if(~col(name).rlike(self._maybe_typed)) for name in text_columns
        )
        counts = (
            self.rows()
            .agg(
                *(count(variant.column) for variant in selected_variants),
                *mismatch_counts,
            )
            .first()
        )
        n_values = dict(zip(selected_variants, counts))
        n_plain = dict(zip(text_columns, counts[len(selected_variants) :]))
        return {
            header: [
                replace(
                    variant,
                    n_values=n_values.get(variant),
                    n_plain=n_plain.get(variant.column, 0),
                )
                for variant in variants
            ]
            for header, variants in self.variants.items()
        }

    @property
    def inspected(self) -> DataFrame:
        """`checked`, with `n_nulls` populated for each file's selected columns."""
        variants_by_key = {
            "\0".join(key): variant
            for key, (variant, _) in self._forms.items()
            if self._keeps(key[0])
        }
        rows = self.rows()
        count_entries = [
            (lit(key), count(variant.column))
            for key, variant in variants_by_key.items()
            if variant.column in rows.columns
        ]
        non_null_counts_df = rows.groupBy(col("_path").alias("path")).agg(
            create_map(*chain(*count_entries)).alias("filled")
        )

        def add_null_count(column: Column) -> Column:
            key = concat_ws("\0", column["name"], column["kind"], column["data_type"])
            n_values = coalesce(
                try_element_at(col("filled").cast("map<string,long>"), key), lit(0)
            )
            is_selected = (
                lit(True)
                if self._headers is None
                else column["name"].isin(*self._headers)
            )
            return column.withField(
                "n_nulls", when(is_selected, col("n_rows") - n_values)
            )

        joined_df = self.checked.join(non_null_counts_df, "path", "left")
        return joined_df.withColumn(
            "columns", transform("columns", add_null_count)
        ).drop("filled")

    @cached_property
    def n_rows(self) -> int:
        """The total row count of the readable files."""
        return sum(row.n_rows or 0 for row in self._found)

    @property
    def n_leading_columns(self) -> int:
        """The number of columns in the first readable file."""
        readable_stats = [row for row in self._found if row.sound]
        return len(
            {
                row.name
                for row in readable_stats
                if row.first_seen.file == readable_stats[0].first_seen.file
            }
            - {None}
        )

    def _keeps(self, header: str) -> bool:
        return self._headers is None or header in self._headers

    def _outline(self, files: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized file metadata and the file count.

        Parquet file sizes do not affect the task count, since only their footers are read.
        """
        n_files, n_bytes = files.selectExpr(
            "count(*)", "sum(IF(kind = 'csv', size_bytes, 0))"
        ).first()
        parallelism = self._spark.sparkContext.defaultParallelism
        n_partitions = max(
            1,
            min(
                n_files,
                max(parallelism, math.ceil(estimate_task_load(n_files, n_bytes or 0))),
            ),
        )
        layout = when(
            is_spark_readable_path(concat(lit(self.folder.root), "path")), col("layout")
        )
        metadata_df = read_file_metadata(
            files.repartition(n_partitions), self.folder
        ).withColumn("layout", layout)
        return materialize(metadata_df, "outline"), n_files

    def _distinct_columns(self, files: DataFrame) -> list[Row]:
        """Collect statistics per (sound, name, form, data_type). A file's rows count only towards its first column."""
        is_readable = col("error").isNull()
        column_stats = (
            files.select("*", posexplode_outer("columns").alias("place", "column"))
            .groupBy(
                is_readable.alias("sound"),
                "column.name",
                col("column.kind").alias("form"),
                "column.data_type",
            )
            .agg(
                F.min(struct(struct(*self._file_order).alias("file"), "place")).alias(
                    "first_seen"
                ),
                expr("array(min(kind), max(kind)) AS file_kinds"),
                expr("sum(IF(place > 0, 0, n_rows)) AS n_rows"),
                expr("count(*) AS n_files"),
                expr("min(path) AS example"),
            )
            .limit(MAX_COLUMNS + 1)
            .collect()
        )
        if len(column_stats) > MAX_COLUMNS:
            raise ValueError(
                f"The files have over {MAX_COLUMNS} distinct columns; are some without a header?"
            )
        return sorted(column_stats, key=lambda row: row.first_seen)

    def _by_header(self, column_stats: Sequence[Row]) -> dict[str, list[ColumnVariant]]:
        """Group the variants by header. A header that is only ever stored as nulls has no variants."""
        variants: dict[str, list[ColumnVariant]] = {
            row.name: [] for row in column_stats if row.name is not None
        }
        for key in (
            key
            for row in column_stats
            if (key := (row.name, row.form, row.data_type)) in self._forms
        ):
            variants[key[0]].append(self._forms[key][0])
        return variants

    def _schema(self, kind: str | None = None) -> StructType:
        """Build a schema of the origin columns and the selected variants found in files of `kind` (any kind if None)."""
        variants = (
            variant
            for key, (variant, kinds) in self._forms.items()
            if self._keeps(key[0]) and kind in (None, *kinds)
        )
        return table(
            ORIGIN_SCHEMA, **{variant.column: variant.data_type for variant in variants}
        )

    def _load(self, batches: Iterable[tuple[ScanBatch, int]]) -> list[DataFrame]:
        """Stage the rows of all batches with their row status, and return one DataFrame per staged file format."""
        spark = self._spark
        staging_dir = new_scratch_folder(self._spark, "loaded")
        staged_kinds = set()

        def stage_batch(
            kind: str, files: ScanBatch, batch_index: int, n_rows: int
        ) -> None:
            variants: dict[str, list[ColumnVariant]] = {}
            for (header, _, _), (variant, kinds) in self._forms.items():
                if kind in kinds:
                    variants.setdefault(header, []).append(variant)
            rows = _SCANNERS[kind](
                spark, self.folder.root, files, variants, self._schema(kind)
            )
            if self._shortcut and kind == "parquet":
                if self._shortcut(
                    rows.where(f"_mark = {RowStatus.SOUND}"), self.variants, n_rows
                ):
                    return
                # Add a header row per file to distinguish files that yield no rows from files that took the fast path.
                paths_df = spark.createDataFrame(
                    pa.table({"_path": list(chain(*files.values()))})
                )
                rows = rows.unionByName(
                    paths_df.selectExpr("*", f"{RowStatus.HEADER} AS _mark"),
                    allowMissingColumns=True,
                )
            rows.write.parquet(f"{staging_dir}/{kind}/{batch_index}")
            staged_kinds.add(kind)

        for batch_index, (batch, n_rows) in enumerate(batches):
            files_by_kind: dict[str, ScanBatch] = {}
            for layout in batch:
                files_by_kind.setdefault("csv" if layout.delimiter else "parquet", {})[
                    layout
                ] = batch[layout]
            with temporary_settings(spark, get_scan_settings(spark, batch)):
                run_concurrently(
                    spark,
                    [
                        partial(
                            stage_batch,
                            kind,
                            files_by_kind.pop(kind),
                            batch_index,
                            n_rows,
                        )
                        for kind in list(files_by_kind)
                    ],
                )
        readers = (
            (spark.read.schema(table(self._schema(kind), _mark=IntegerType())), kind)
            for kind in sorted(staged_kinds)
        )
        return [
            reader.parquet(f"{staging_dir}/{kind}", recursiveFileLookup=True)
            for reader, kind in readers
        ]

    def _check(
        self, metadata_df: DataFrame, staged_dfs: list[DataFrame]
    ) -> tuple[DataFrame, list[DataFrame], bool]:
        """Return per-file validation results, the valid rows, and whether the metadata may have been wrong or incomplete."""
        reconciled_df = materialize(
            _reconcile_file_metadata(metadata_df, staged_dfs, bool(self._shortcut)),
            "checked",
        )
        n_splits = f"greatest(1, ceil(size_bytes / {self._spark._jconf.filesMaxPartitionBytes()}))"
        reconciled_df = reconciled_df.selectExpr(
            "*", f"IF(kind = 'parquet', {n_splits}, 1) AS n_shares"
        )
        totals = reconciled_df.selectExpr(
            "count_if(is_doubtful) AS doubtful",
            "count_if(is_doubtful AND n_shares > 1) AS shared",
            "count_if(has_late_breaks) AS with_late_breaks",
            "count_if(is_withdrawn) AS withdrawn",
            "count_if(n_headers > 1) AS with_echoes",
            "count_if(kind = 'csv') AS uncounted",
        ).first()
        checked_df = reconciled_df.where(
            "NOT is_doubtful AND NOT has_late_breaks"
        ).select(*INSPECTED_FILE_SCHEMA.names)

        def get_valid_scanned_rows() -> list[DataFrame]:
            dfs = staged_dfs
            if totals.withdrawn:
                excluded_files = LookupTable(
                    reconciled_df.where("is_withdrawn").selectExpr("path AS _path"),
                    ["_path"],
                )
                dfs = [excluded_files.join(rows, "left_anti") for rows in dfs]
            repeated_header_dfs = (
                list(map(_find_repeated_headers, dfs)) if totals.with_echoes else []
            )
            return [
                rows.where(f"_mark = {RowStatus.SOUND}") for rows in dfs
            ] + repeated_header_dfs

        def decode_unverified_files() -> DataFrame:
            column_names = {
                (key[0], variant.kind, variant.data_type): variant.column
                for key, (variant, _) in self._forms.items()
            }
            return materialize(
                decode(
                    reconciled_df.where("is_doubtful"),
                    self.folder,
                    self._schema(),
                    column_names,
                ),
                "decoded",
            )

        rescanned_dfs = []
        if totals.with_late_breaks:
            overrides = {
                "layout": to_multiline_layout(col("layout")),
                "n_rows": lit(None).cast("long"),
            }
            multiline_files_df = (
                reconciled_df.where("has_late_breaks")
                .withColumns(overrides)
                .select(*INSPECTED_FILE_SCHEMA.names)
            )
            rechecked_df, rescanned_dfs, _ = self._check(
                multiline_files_df,
                self._load(in_waves(multiline_files_df, totals.with_late_breaks)),
            )
            checked_df = checked_df.union(rechecked_df)
        if not totals.doubtful:
            return (
                checked_df,
                [*get_valid_scanned_rows(), *rescanned_dfs],
                bool(totals.uncounted),
            )
        scanned_dfs, decoded_df = run_concurrently(
            self._spark, [get_valid_scanned_rows, decode_unverified_files]
        )
        file_results_df, rows = decoded_df.where("_path IS NULL").select(
            "_file.*"
        ), decoded_df.where("_path IS NOT NULL")
        if totals.shared:
            file_results_df = materialize(
                merge_split_results(file_results_df), "verdicts"
            )
            corrupt_files = LookupTable(
                file_results_df.where("error IS NOT NULL").selectExpr("path AS _path"),
                ["_path"],
            )
            rows = corrupt_files.join(rows, "left_anti")
        return (
            checked_df.union(file_results_df),
            [*scanned_dfs, *rescanned_dfs, rows],
            True,
        )


def _reconcile_file_metadata(
    metadata_df: DataFrame, staged_dfs: Sequence[DataFrame], has_fast_path: bool
) -> DataFrame:
    """Reconcile file metadata with the scan results. Scanned rows of files flagged `is_withdrawn` must not be used."""
    empty_df = create_empty_df(
        metadata_df.sparkSession, table(ORIGIN_SCHEMA, _mark=IntegerType())
    )
    row_status_df = reduce(
        DataFrame.union,
        (rows.selectExpr("_path AS path", "_mark") for rows in (empty_df, *staged_dfs)),
    )
    agg_exprs = (
        "count(*) AS n_scanned",
        f"count_if(_mark = {RowStatus.HEADER}) AS n_headers",
        "max(_mark) AS worst",
    )
    file_stats_df = metadata_df.join(
        row_status_df.groupBy("path").agg(*map(expr, agg_exprs)), "path", "left"
    )
    n_records = expr(
        f"coalesce(n_scanned - least(n_headers, 1), IF({has_fast_path}, n_rows, NULL), 0)"
    )
    is_header_missing = expr("kind = 'csv' AND nvl(n_headers, 0) = 0")
    is_suspect = (
        expr(f"layout IS NULL OR worst = {RowStatus.DOUBTFUL}")
        | is_header_missing
        | (n_records != col("n_rows"))
    )
    error = coalesce(
        "error",
        first_matching_case(
            (col("worst") == int(status), message)
            for status, message in _ERROR_MESSAGES.items()
        ),
    )
    is_unverified = (error.isNull() & is_suspect).eqNullSafe(True)
    has_unclosed_quote = expr(f"kind = 'csv' AND worst = {RowStatus.DOUBTFUL}")
    needs_multiline_rescan = (
        has_unclosed_quote & (col("layout") != to_multiline_layout(col("layout")))
    ).eqNullSafe(True)
    return file_stats_df.withColumns(
        {
            "n_rows": when(error.isNull(), n_records),
            "columns": when(error.isNull(), col("columns")),
            "error": error,
            "has_late_breaks": needs_multiline_rescan,
            "is_doubtful": is_unverified & ~needs_multiline_rescan,
            "is_withdrawn": col("n_scanned").isNotNull()
            & (error.isNotNull() | is_unverified),
        }
    )


def _find_repeated_headers(rows: DataFrame) -> DataFrame:
    """Return the records that match their file's header line, excluding the first occurrence (the actual header)."""
    header_rows_df = rows.where(f"_mark = {RowStatus.HEADER}")
    position = struct("_split", "_row")
    first_header_df = header_rows_df.groupBy("_path").agg(
        F.min(position).alias("_header")
    )
    return header_rows_df.join(first_header_df, "_path").where(
        position > col("_header")
    )


def _parse_type(text: str) -> DataType:
    return StructField.fromJson({"name": "value", "type": json.loads(text)}).dataType
