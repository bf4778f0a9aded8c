"""Load a folder's Parquet and CSV files as a single typed DataFrame and compute its dashboard metrics."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, unix_micros
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from farewatch.functions.columns import column, record
from farewatch.functions.dates import to_instant
from farewatch.functions.files import FILE_KINDS, base_name
from farewatch.operators.categories import top_counts, top_sums
from farewatch.operators.inference import (
    MAYBE_TYPED_PATTERN,
    infer_column_roles,
    infer_typed_columns,
)
from farewatch.operators.variants import coalesce_variants
from farewatch.plans.datasets.catalog import filter_data_files
from farewatch.schemas import DOUBLE, HEADERS, INSTANT, TEXT, table
from farewatch.session import run_concurrently
from farewatch.sources.folders import Folder, list_files
from farewatch.sources.headers import (
    from_headers,
    get_original_headers,
    alias_with_headers,
)
from farewatch.sources.journal import Draft, Journal
from farewatch.sources.tabular import TabularFiles

SOURCE_FILE = HEADERS["source_file"]
TABULAR_KINDS = ("parquet", "csv")
PREVIEW_COLUMNS = 12
TOP_COUNTS, TOP_SUMS = 15, 30

_RANKING_INPUT_SCHEMA = table(seller=TEXT, route=TEXT, price=DOUBLE)


class Explorer:
    """Read a folder recursively, filtering files by kind and by a trimmed, case-insensitive name prefix.

    Columns are ordered by first appearance, taking Parquet files before CSV files, newest first. The source file
    column follows the columns of the first file. Pass an existing `listing` to avoid listing the folder again.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        kinds: Sequence[str] = FILE_KINDS,
        prefix: str = "",
        listing: DataFrame | None = None,
    ):
        folder = Folder.at(spark, location)
        listing = (
            list_files(spark, folder, recursive=True) if listing is None else listing
        )
        self.catalog = filter_data_files(listing, folder.name, kinds, prefix)
        sort_keys = [col("kind") == "csv", -unix_micros("modified_at"), col("path")]
        self.files = TabularFiles(
            folder,
            self.catalog.where(col("kind").isin(*TABULAR_KINDS)),
            sort_keys,
            MAYBE_TYPED_PATTERN,
        )

    def untyped(self) -> DataFrame:
        """Union all files by column name and add the source file. Strings, including all CSV values, are not cast."""
        columns = {
            header: coalesce_variants(variants)
            for header, variants in self.files.variants.items()
        }
        return self._with_source(self.files.rows(), columns, base_name)

    def combined(
        self,
        headers: Collection[str] | None = None,
        source_fn: Callable[[Column], Column] = base_name,
    ) -> DataFrame:
        """Return all rows with string columns cast to their inferred types, optionally selecting only `headers`.

        A cheap count identifies the plain-text columns. The rest are inferred in a single scan of the file kinds
        that store them as strings. `source_fn` maps a row's path to its source file value.
        """
        df = self.files.rows(headers)
        selected_columns = {
            name: variants
            for name, variants in self.files.columns.items()
            if headers is None or name in headers
        }
        return self._with_source(
            df, infer_typed_columns(df, selected_columns, self.files.n_rows), source_fn
        )

    def preview(self, headers: Sequence[str] = ()) -> DataFrame:
        """Select `headers` in order, or the first twelve columns by default. Only those undergo type inference."""
        selected_headers = headers or self._headers()[:PREVIEW_COLUMNS]
        return preview(self.combined(selected_headers), selected_headers)

    def preview_cells(self, headers: Sequence[str] = ()) -> DataFrame:
        """Return the preview in the long format of `unpivot_to_cells`."""
        selected_headers = headers or self._headers()[:PREVIEW_COLUMNS]
        return unpivot_to_cells(self.combined(selected_headers), selected_headers)

    def export(self, journal: Journal) -> DataFrame:
        """Commit the combined table and the list of skipped files, and return the stored table."""
        with journal.begin("export") as draft:
            return self.write(draft)

    def write(self, draft: Draft) -> DataFrame:
        """Write the same tables as `export`, but as part of the caller's commit."""
        write_skipped = partial(draft.overwrite, "skipped", self.files.skipped())
        return run_concurrently(
            draft.journal.spark,
            [lambda: draft.overwrite("combined", self.combined()), write_skipped],
        )[0]

    def metrics(self) -> DataFrame:
        """Return (position, label, amount): file counts by kind, including unreadable files, and the row count."""
        return folder_metrics(self.catalog, self.files.n_rows)

    def summary(self) -> DataFrame:
        """Return (section, position, label, amount): the metrics, top sellers and top routes by total price."""
        return build_summary(
            self.metrics(),
            compute_rankings(
                self.combined([HEADERS[name] for name in _RANKING_INPUT_SCHEMA.names])
            ),
        )

    def _headers(self) -> list[str]:
        headers = [header for header in self.files.variants if header != SOURCE_FILE]
        headers.insert(self.files.n_leading_columns, SOURCE_FILE)
        return headers

    def _with_source(
        self, df: DataFrame, columns: Mapping[str, Column], source_fn: Callable
    ) -> DataFrame:
        columns = {**columns, SOURCE_FILE: source_fn(col("_path"))}
        return df.select(
            *alias_with_headers(
                {
                    header: columns[header]
                    for header in self._headers()
                    if header in columns
                }
            )
        )


def folder_metrics(catalog: DataFrame, n_rows: int) -> DataFrame:
    """Return (position, label, amount): the catalog's file counts by kind and the number of rows loaded."""
    kind = col("kind")
    counts = {
        **{f"{name}_files": count_if(kind == name) for name in FILE_KINDS},
        "tabular_files": count_if(kind.isin(*TABULAR_KINDS)),
        "rows_loaded": lit(n_rows),
    }
    metric_structs = [
        record(position=lit(position), label=lit(label), amount=n.cast("double"))
        for position, (label, n) in enumerate(counts.items(), 1)
    ]
    return catalog.agg(array(*metric_structs).alias("metrics")).select(
        inline("metrics")
    )


def compute_rankings(combined_df: DataFrame) -> DataFrame:
    """Return (section, position, label, amount): top sellers by rows ('counts') and routes by total price ('sums')."""
    offers_df = from_headers(combined_df, _RANKING_INPUT_SCHEMA, across_kinds=False)
    counts_df = top_counts(offers_df, ["seller"], TOP_COUNTS).withColumn(
        "total", col("n_rows").cast("double")
    )
    sections = {
        "counts": counts_df,
        "sums": top_sums(offers_df, ["route"], ["price"], TOP_SUMS),
    }
    columns = "position", "category AS label", "total AS amount"
    section_dfs = (
        df.selectExpr(f"'{name}' AS section", *columns) for name, df in sections.items()
    )
    return reduce(DataFrame.union, section_dfs)


def build_summary(metrics_df: DataFrame, rankings_df: DataFrame) -> DataFrame:
    """Prepend the metrics to the rankings as a 'metrics' section."""
    return metrics_df.select(lit("metrics").alias("section"), "*").union(rankings_df)


def preview(combined_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Select columns by their original headers, defaulting to the first twelve."""
    header_to_name = {
        header: name for name, header in get_original_headers(combined_df).items()
    }
    if unknown_headers := [
        header for header in headers if header not in header_to_name
    ]:
        raise ValueError(f"No file has the column(s) {unknown_headers}")
    return combined_df.select(
        *(
            column(header_to_name[header])
            for header in headers or list(header_to_name)[:PREVIEW_COLUMNS]
        )
    )


def unpivot_to_cells(typed_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell: (source_file, column_no, column_name, text_value, number_value, time_value).

    Each value goes in the column matching its type, so the output schema is fixed for any input. Timestamps are UTC.
    """
    fields = {
        header: typed_df.schema[name]
        for name, header in get_original_headers(typed_df).items()
    }

    def build_cell_struct(column_no: int, header: str) -> Column:
        value, data_type = column(fields[header].name), fields[header].dataType
        if isinstance(data_type, (DateType, TimestampNTZType)):
            value, data_type = to_instant(value.cast("timestamp_ntz")), INSTANT
        target_type = DOUBLE if isinstance(data_type, NumericType) else data_type
        value_types = {
            "text_value": TEXT,
            "number_value": DOUBLE,
            "time_value": INSTANT,
        }
        values = {
            name: (value if dtype == target_type else lit(None)).cast(dtype)
            for name, dtype in value_types.items()
        }
        return record(column_no=lit(column_no), column_name=lit(header), **values)

    cells = array(
        *(
            build_cell_struct(column_no, header)
            for column_no, header in enumerate(headers, 1)
        )
    )
    return typed_df.select(
        column(fields[SOURCE_FILE].name).alias("source_file", metadata={}),
        inline(cells),
    )


def build_chart_data(combined_df: DataFrame, top_n: int = TOP_COUNTS) -> DataFrame:
    """Compute the data for every chart a typed table supports: top counts per category and top sums per measure.

    Returns (column_name, measure_name, position, category, amount), naming columns by their original headers.
    `measure_name` is null for counts.
    """
    categories, measures = infer_column_roles(combined_df, ignore=[SOURCE_FILE])
    if not categories:
        combined_df = combined_df.limit(0)
        categories = [SOURCE_FILE]
    null_measure = lit(None).cast("string").alias("measure_name")
    n_rows = col("n_rows").cast("double")
    counts_df = top_counts(combined_df, categories, top_n)
    charts_df = counts_df.select(
        "column_name", null_measure, "position", "category", n_rows.alias("amount")
    )
    if measures:
        charts_df = charts_df.union(
            top_sums(combined_df, categories, measures, TOP_SUMS)
        )
    return charts_df.replace(
        get_original_headers(combined_df), subset=["column_name", "measure_name"]
    )
