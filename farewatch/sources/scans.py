"""Scan inspected files with Spark's native readers, which split a large file across many tasks.

A scan does not fail on bad data. Every row carries its file path, its position and a `_mark` status, so that each
file can be validated afterwards from the rows it produced.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from enum import IntEnum
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from farewatch.functions.columns import first_matching_case, quoted
from farewatch.functions.quoting import split_cells, has_unclosed_quote, split_records
from farewatch.operators.ordering import with_global_row_number
from farewatch.operators.variants import ColumnVariant
from farewatch.schemas import INSTANT, LONG, TEXT, table
from farewatch.session import run_concurrently
from farewatch.sources.folders import FILES_PER_TASK, estimate_task_load
from farewatch.sources.formats import INT96, NANOS, Layout
from farewatch.sources.line_breaks import MAX_RECORD_BYTES, join_records
from farewatch.sources.tables import create_empty_df
from farewatch.sources.workspace import materialize

FILES_PER_SCAN_BATCH_KEY = "spark.farewatch.filesPerWave"
DEFAULT_FILES_PER_SCAN_BATCH = 100_000

ORIGIN_SCHEMA = table(_path=TEXT, _split=LONG, _row=LONG)

# File sizes in bytes, keyed by path; and a batch of files, grouped by layout.
FileSizes = dict[str, int]
ScanBatch = dict[Layout, FileSizes]
Variants = Mapping[str, Sequence[ColumnVariant]]

# Each layout may add a separate scan to the query plan.
_MAX_LAYOUTS_PER_SCAN_BATCH = 128
# Files up to this size are not worth splitting, so a single task can read the whole text into memory.
_WHOLE_FILE_BYTES = 4 * 2**20
# This much compressed Parquet holds roughly 100,000 rows, which is enough work for one task.
_MIN_SPLIT_BYTES = 2**20
_SPLITS_PER_CORE = 3
# Hadoop's checksummed local file system cannot open file names that contain a colon, e.g. from a timestamp.
_ANY_FILE_NAME_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    "recursiveFileLookup": True,
}
# If a Parquet read fails partway for any reason, the file just returns fewer rows than its footer declares.
_PARQUET_READ_OPTIONS = {
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
    "parquet.page.verify-checksum.enabled": True,
    "datetimeRebaseMode": "CORRECTED",
    "int96RebaseMode": "CORRECTED",
}
_FILE_COLUMN = "_farewatch_file"
_TIMESTAMP_NTZ_TEMPLATE = (
    "timestampadd(MICROSECOND, {}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
)


class RowStatus(IntEnum):
    """Status of a scanned row. The highest in a file wins: an unclosed quote makes field counts unreliable."""

    SOUND = 0
    HEADER = 1
    TOO_LONG = 2
    DOUBTFUL = 3
    NOT_UTF8 = 4


def is_spark_readable_path(path: Column) -> Column:
    """Check that Spark can read the path: it skips names starting with '_' or '.' and expands glob characters."""
    return ~path.rlike(r"/[_.][^/]*\z|\._COPYING_\z|[{}\[\]*?\\\p{Cc}]")


def to_multiline_layout(layout: Column) -> Column:
    """Set `has_breaks`, the last field of a serialized `Layout`, to true."""
    return regexp_replace(layout, r"false\]\z", "true]")


def in_waves(files: DataFrame, max_files: int) -> Iterator[tuple[ScanBatch, int]]:
    """Yield inspected files in batches, each with its total footer row count. `files` has at most `max_files` rows.

    A scan holds its paths on the driver, so a batch is limited to `spark.farewatch.filesPerWave` files. Files are
    numbered in layout order, so each batch needs few scans and can skip the rest of the materialized table. Each
    batch is cleared before the next one is fetched.
    """
    batch_size = int(
        files.sparkSession.conf.get(
            FILES_PER_SCAN_BATCH_KEY, str(DEFAULT_FILES_PER_SCAN_BATCH)
        )
    )
    chunks = [files]
    if max_files > batch_size:
        metadata_df = files.select("path", "size_bytes", "layout", "n_rows")
        numbered_df = materialize(
            with_global_row_number(metadata_df, [xxhash64("layout"), "path"]), "waves"
        )
        chunks = (
            numbered_df.where(col("position").between(n + 1, n + batch_size))
            for n in range(0, max_files, batch_size)
        )
    sizes_by_path = map_from_entries(collect_list(struct("path", "size_bytes")))
    for chunk_df in chunks:
        layout_groups = sorted(
            chunk_df.groupBy("layout")
            .agg(sizes_by_path, expr("nvl(sum(n_rows), 0)"))
            .collect()
        )
        while layout_groups:
            batch = {
                Layout.from_json(layout): sizes
                for layout, sizes, _ in layout_groups[:_MAX_LAYOUTS_PER_SCAN_BATCH]
            }
            yield batch, sum(
                n_rows for _, _, n_rows in layout_groups[:_MAX_LAYOUTS_PER_SCAN_BATCH]
            )
            batch.clear()
            del layout_groups[:_MAX_LAYOUTS_PER_SCAN_BATCH]


def get_scan_settings(spark: SparkSession, wave: ScanBatch) -> dict[str, str]:
    """Return the Spark settings to apply while a batch is planned and read.

    By default, Spark lists files with one task per path and rejects nanosecond timestamps. It also packs only 32 small
    files into a partition, so a coalesced task would set up its joins, and reserve their memory, dozens of times.
    """
    listing_parallelism = spark.sparkContext.defaultParallelism + int(
        estimate_task_load(sum(map(len, wave.values())), 0)
    )
    split_bytes = _compute_split_bytes(spark, wave)
    open_cost = min(
        spark._jconf.filesOpenCostInBytes(), split_bytes // FILES_PER_TASK + 1
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(open_cost),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.legacy.parquet.nanosAsLong": "true",
    }


def scan_parquet(
    spark: SparkSession,
    root: str,
    wave: ScanBatch,
    variants: Variants,
    kept: StructType,
) -> DataFrame:
    """Scan Parquet files under `root` and return the `kept` columns plus `_mark`. Every page is decoded."""
    scans = [
        (partial(_scan, spark, root, *group, variants), group[1])
        for group in _merge_compatible_layouts(wave)
    ]
    all_variants = [variant for header in variants for variant in variants[header]]
    text_columns_sql = "".join(
        f", {variant.column}" for variant in all_variants if variant.kind == "text"
    )
    # Hash the unselected columns so Spark cannot prune them: corruption in any column invalidates the file.
    unselected_columns_sql = "".join(
        f", {variant.column}"
        for variant in all_variants
        if variant.column not in kept.names
    )
    is_valid_sql = f"is_valid_utf8(concat_ws(' '{text_columns_sql})) AND xxhash64(1{unselected_columns_sql}) <> 0"
    status_sql = f"IF({is_valid_sql}, {RowStatus.SOUND}, {RowStatus.DOUBTFUL}) AS _mark"
    return _union_scans(spark, scans, variants).selectExpr(*kept.names, status_sql)


def scan_csv(
    spark: SparkSession,
    root: str,
    wave: ScanBatch,
    variants: Variants,
    kept: StructType,
) -> DataFrame:
    """Like `scan_parquet`, but for CSV files. Files with similar column counts share a scan."""
    by_width, scans = defaultdict(dict), []
    for layout, sizes in wave.items():
        by_width[(len(layout.fields) // 32).bit_length()][layout] = sizes
    for group in by_width.values():
        sizes = {
            path: size
            for layout_sizes in group.values()
            for path, size in layout_sizes.items()
        }
        scans.append((partial(_scan_csv_as_text, spark, root, group, variants), sizes))
    return _union_scans(spark, scans, variants).selectExpr(*kept.names, "_mark")


def _compute_split_bytes(spark: SparkSession, wave: ScanBatch) -> int:
    """Return a split size that gives each core a few splits of the batch, capped at the session's setting.

    Spark packs the largest files together. If the split size were driven by the open cost of the many small files,
    the few files that hold most of the rows would all go to one task.
    """
    n_bytes = sum(sum(sizes.values()) for sizes in wave.values())
    target_bytes = n_bytes // (_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism)
    min_bytes = max(map(_get_min_split_bytes, wave), default=_MIN_SPLIT_BYTES)
    return min(spark._jconf.filesMaxPartitionBytes(), max(target_bytes, min_bytes))


def _get_min_split_bytes(layout: Layout) -> int:
    """Return the minimum split size. If a multiline record spans three splits, one task has to decode its file."""
    return (
        MAX_RECORD_BYTES
        if layout.has_breaks
        else _WHOLE_FILE_BYTES if layout.delimiter else _MIN_SPLIT_BYTES
    )


def _union_scans(
    spark: SparkSession, scans: Sequence[tuple[partial, FileSizes]], variants: Variants
) -> DataFrame:
    """Union the scans, giving each tasks in proportion to its load. By default even the smallest would use all cores."""
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    loads = [
        estimate_task_load(len(sizes), sum(sizes.values()), split_bytes)
        for _, sizes in scans
    ]
    task_counts = [
        math.ceil(load * max(1, spark.sparkContext.defaultParallelism / sum(loads)))
        for load in loads
    ]
    coalesced_dfs = (
        df.coalesce(n)
        for df, n in zip(
            run_concurrently(spark, [build_scan for build_scan, _ in scans]),
            task_counts,
        )
    )
    types = {
        variant.column: variant.data_type
        for header_variants in variants.values()
        for variant in header_variants
    }
    union_df = reduce(
        DataFrame.union,
        coalesced_dfs,
        create_empty_df(spark, table(ORIGIN_SCHEMA, _mark=IntegerType(), **types)),
    )
    # This merges no partitions. It stops later projections from being pushed into every scan and compiled for each.
    return union_df.coalesce(sum(task_counts) + 1)


def _merge_compatible_layouts(files: ScanBatch) -> list[tuple[Layout, FileSizes]]:
    """Merge Parquet layouts that have no conflicting columns.

    Spark fills missing columns with nulls, but it matches Parquet column names case-insensitively.
    """
    groups: list[tuple[Layout, FileSizes]] = []
    for layout, sizes in files.items():
        for index, (group_layout, group_sizes) in enumerate(groups):
            fields = tuple(dict.fromkeys(group_layout.fields + layout.fields))
            names = {field[0].lower() for field in fields}
            headers = {field[1] for field in fields}
            if len(fields) == len(names) == len(headers):
                groups[index] = (
                    group_layout._replace(fields=fields),
                    group_sizes | sizes,
                )
                break
        else:
            groups.append((layout, sizes))
    return groups


def _scan(
    spark: SparkSession,
    root: str,
    layout: Layout,
    paths: Iterable[str],
    variants: Variants,
) -> DataFrame:
    """Scan Parquet files that share a layout."""
    fields, value_exprs = [], {}
    for name, header, kind, type_name in layout.fields:
        candidates = [
            variant
            for variant in variants.get(header, ())
            if variant.data_type.simpleString() == type_name
        ]
        if variant := max(
            candidates, key=lambda variant: variant.kind == "text", default=None
        ):
            fields.append(
                StructField(
                    name, {NANOS: LONG, INT96: INSTANT}.get(kind, variant.data_type)
                )
            )
            value_exprs[variant.column] = _to_logical_type_sql(
                quoted(name), kind, type_name
            )

    reader = spark.read.schema(StructType(fields)).options(
        **_ANY_FILE_NAME_OPTIONS, **_PARQUET_READ_OPTIONS
    )
    df = reader.parquet(*(root + path for path in paths))
    columns = (
        f"{value_exprs.get(v.column, 'NULL')} AS {v.column}"
        for header_variants in variants.values()
        for v in header_variants
    )
    return _select_with_path(
        df,
        root,
        "0L AS _split",
        f"{_FILE_COLUMN}.row_index AS _row",
        f"{RowStatus.SOUND} AS _mark",
        *columns,
    )


def _scan_csv_as_text(
    spark: SparkSession, root: str, files: ScanBatch, variants: Variants
) -> DataFrame:
    """Scan CSV files of any layout as text, so that each record can be validated.

    Spark's CSV reader would silently drop lines that look blank and replace invalid UTF-8. The size of the
    broadcast tables is bounded by the batch size.
    """
    layout_ids = {
        path: layout_id
        for layout_id, sizes in enumerate(files.values())
        for path in sizes
    }
    output_columns = [
        (header, variant.column)
        for header, header_variants in variants.items()
        for variant in header_variants
    ]
    header_positions = [
        {field[1]: position for position, field in enumerate(layout.fields)}
        for layout in files
    ]
    layouts = {
        "layout": range(len(files)),
        "delimiter": [layout.delimiter for layout in files],
        "header_line": [layout.header_line for layout in files],
        "width": list(map(len, header_positions)),
        "places": pa.array(
            [
                [positions.get(header) for header, _ in output_columns]
                for positions in header_positions
            ],
            pa.list_(pa.int32()),
        ),
    }
    paths_df = broadcast(
        spark.createDataFrame(
            pa.table({"_path": list(layout_ids), "layout": list(layout_ids.values())})
        )
    )
    layouts_df = broadcast(spark.createDataFrame(pa.table(layouts)))

    def with_layout(df: DataFrame) -> DataFrame:
        return df.join(paths_df, "_path").join(layouts_df, "layout")

    line_sql = r"IF(is_valid_utf8(value), IF(endswith(value, '\r'), left(value, length(value) - 1), value), NULL) AS line"
    lines_df = (
        _read_raw_records(spark, root, files, with_layout)
        .selectExpr(*ORIGIN_SCHEMA.names, line_sql)
        .where("NOT line <=> ''")
    )
    cell_exprs = (
        f"nullif(get(cells, places[{index}]), '') AS {name}"
        for index, (_, name) in enumerate(output_columns)
    )
    return _parse_csv_records(with_layout(lines_df)).selectExpr(
        *ORIGIN_SCHEMA.names, "_mark", *cell_exprs
    )


def _read_raw_records(
    spark: SparkSession, root: str, files: ScanBatch, with_layout: Callable
) -> DataFrame:
    """Return the origin columns and `value` of each record. Only large files with quoted line breaks need a shuffle."""
    max_whole_file_bytes = min(_WHOLE_FILE_BYTES, spark._jconf.filesMaxPartitionBytes())
    paths_by_reader = defaultdict(list)

    def read_lines(paths: list[str]) -> DataFrame:
        position_exprs = (
            f"{_FILE_COLUMN}.file_block_start AS _split",
            "monotonically_increasing_id() AS _row",
        )
        return _select_with_path(
            spark.read.options(**_ANY_FILE_NAME_OPTIONS).text(paths, lineSep="\n"),
            root,
            *position_exprs,
            "value",
        )

    def read_multiline_records(paths: list[str]) -> DataFrame:
        return join_records(with_layout(read_lines(paths)))

    def read_whole_files(paths: list[str]) -> DataFrame:
        scan_df = spark.read.options(**_ANY_FILE_NAME_OPTIONS).text(
            paths, wholetext=True
        )
        # A file that has grown past the limit since it was listed returns no rows, which flags it as suspect.
        scan_df = scan_df.where(
            scan_df.metadataColumn("_metadata")["file_size"] <= max_whole_file_bytes
        )
        text_sql = r"IF(is_valid_utf8(value), IF(startswith(value, '\uFEFF'), substr(value, 2), value), NULL) AS text"
        records = posexplode_outer(split_records(col("text"), col("delimiter"))).alias(
            "place", "value"
        )
        records_df = with_layout(_select_with_path(scan_df, root, text_sql)).select(
            "_path", records
        )
        return records_df.selectExpr(
            "_path", "0L AS _split", "bigint(place) AS _row", "value"
        )

    for layout, sizes in files.items():
        for path, size in sizes.items():
            reader = (
                read_lines
                if not layout.has_breaks
                else (
                    read_whole_files
                    if size <= max_whole_file_bytes
                    else read_multiline_records
                )
            )
            paths_by_reader[reader].append(root + path)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(reader, paths) for reader, paths in paths_by_reader.items()]
        ),
    )


def _parse_csv_records(lines_df: DataFrame) -> DataFrame:
    """Split each line into `cells` and add its `_mark` status."""
    line = col("line")
    delimiter = col("delimiter")
    status_conditions = {
        RowStatus.NOT_UTF8: line.isNull(),
        RowStatus.DOUBTFUL: has_unclosed_quote(line, delimiter),
        RowStatus.TOO_LONG: F.size("cells") > col("width"),
        RowStatus.HEADER: line == col("header_line"),
    }
    status = first_matching_case(
        ((condition, int(status)) for status, condition in status_conditions.items()),
        "int",
    ).otherwise(int(RowStatus.SOUND))
    return lines_df.withColumn("cells", split_cells(line, delimiter)).withColumn(
        "_mark", status
    )


def _select_with_path(scan_df: DataFrame, root: str, *columns: str) -> DataFrame:
    """Select `_path`, formatted as in the file listing, followed by `columns`, which may reference file metadata."""
    uri = f"{_FILE_COLUMN}.file_path"
    # Decode only when needed: this runs for every row, and few paths are URL-encoded.
    decoded_uri = (
        f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )
    start = (
        f"{len(root) + 1} + IF(startswith({uri}, '{root.partition(':')[0]}:///'), 2, 0)"
    )
    with_metadata_df = scan_df.select(
        "*", scan_df.metadataColumn("_metadata").alias(_FILE_COLUMN)
    )
    return with_metadata_df.selectExpr(
        f"substr({decoded_uri}, {start}) AS _path", *columns
    )


def _to_logical_type_sql(value: str, kind: str, type_name: str) -> str:
    if kind not in (NANOS, INT96):
        return value
    micros = f"{value} DIV 1000" if kind == NANOS else f"unix_micros({value})"
    return (
        _TIMESTAMP_NTZ_TEMPLATE.format(micros)
        if type_name == "timestamp_ntz"
        else f"timestamp_micros({micros})"
    )
