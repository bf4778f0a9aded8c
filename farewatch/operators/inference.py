"""Numeric and timestamp type inference for text columns, based on all values rather than a sample.

A column is numeric if every non-empty cell is a number. Otherwise, it is a timestamp if at least three cells, and
at least a tenth of the rows, are timestamps. Values already typed in the source file count toward their stored type.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from farewatch.functions.columns import column
from farewatch.functions.dates import HOUR, SIXTY, YEAR, to_instant
from farewatch.operators.variants import NUMBER_KINDS, ColumnVariant, coalesce_variants

MIN_TIMESTAMP_COUNT = 3
ROLE_BY_TYPE = {"number": "measure", "text": "category", "timestamp": "none"}

_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+([+-]?[0-9]++)(?:[.,]0*+)? *+\z"
_DATE_PATTERN = f"(?:{YEAR}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}/[0-9]{{2}}/{YEAR})"
_TIMESTAMP_PATTERN = (
    rf"\A *+{_DATE_PATTERN}(?: {HOUR}:{SIXTY}:{SIXTY}|, {HOUR}:{SIXTY})? *+\z"
)
# A looser, Arrow-compatible pattern that matches every empty cell, number and timestamp.
MAYBE_TYPED_PATTERN = r"\A *(?:[ 0-9eE+.,-]*\z|[0-9]+[-/])"
_COUNT_COLUMNS = ("n_rows", "n_filled", "n_numbers", "n_whole", "n_times")

ColumnVariants = Mapping[str, Sequence[ColumnVariant]]


def text_number(cell: Column) -> Column:
    """Parse a cell as a double, accepting a comma or dot as the decimal separator. Return null if it is not numeric."""
    return when(
        cell.rlike(_NUMBER_PATTERN), replace(cell, lit(","), lit(".")).cast("double")
    )


def text_integer(cell: Column) -> Column:
    """Parse a cell as a bigint without loss of precision. Return null if it is not an integer or overflows 64 bits."""
    return when(
        cell.rlike(_INTEGER_PATTERN),
        regexp_extract(cell, _INTEGER_PATTERN, 1).try_cast("bigint"),
    )


def text_time(cell: Column) -> Column:
    """Parse a valid yyyy-MM-dd or dd/MM/yyyy date, optionally followed by ' HH:mm:ss' or ', HH:mm', as timestamp_ntz."""
    iso_text = regexp_replace(
        replace(cell, lit(",")), "([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1"
    )
    return when(
        (octet_length(cell) >= len("yyyy-MM-dd")) & cell.rlike(_TIMESTAMP_PATTERN),
        iso_text.try_cast("timestamp_ntz"),
    )


def text_column_variants(col_names: Sequence[str]) -> ColumnVariants:
    """Build the variant mapping that `profile_columns` and `infer_typed_columns` expect for plain text columns."""
    return {name: [ColumnVariant(name)] for name in col_names}


def profile_columns(
    df: DataFrame, columns: ColumnVariants, n_rows: int | None = None
) -> DataFrame:
    """Return one row per column with its counts, `inferred_type` and `role`. Each column must have a text variant.

    If the table's `n_rows` is given, only rows with a non-null text variant are read, so Spark prunes scans with none.
    """
    cell = col("cell")
    is_number = col("cell").rlike(_NUMBER_PATTERN)
    name_by_text_col = {
        variant.column: name
        for name, variants in columns.items()
        for variant in variants
        if variant.kind == "text"
    }
    if n_rows is not None:
        df = df.where(coalesce(*map(column, name_by_text_col)).isNotNull())
    text_counts_df = (
        df.unpivot([], list(map(column, name_by_text_col)), "column_name", "cell")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(cell != "").alias("n_filled"),
            count_if(is_number).alias("n_numbers"),
            count(when(is_number, text_integer(cell))).alias("n_whole"),
            count(text_time(cell)).alias("n_times"),
        )
        .replace(name_by_text_col, subset=["column_name"])
    )
    typed_counts_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist([_stored(*item) for item in columns.items()])
    )
    counts_df = (
        text_counts_df.unionByName(typed_counts_df)
        .groupBy("column_name")
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )
    if n_rows is not None:
        counts_df = counts_df.withColumn("n_rows", lit(n_rows).cast("long"))
    inferred_type = (
        when((col("n_filled") > 0) & (col("n_filled") == col("n_numbers")), "number")
        .when(
            col("n_times")
            >= greatest(lit(MIN_TIMESTAMP_COUNT), floor(col("n_rows") / 10)),
            "timestamp",
        )
        .otherwise("text")
    )
    role_map = create_map(
        *(lit(text) for pair in ROLE_BY_TYPE.items() for text in pair)
    )
    return counts_df.withColumn("inferred_type", inferred_type).withColumn(
        "role", role_map[col("inferred_type")]
    )


def infer_typed_columns(
    df: DataFrame, columns: ColumnVariants, n_rows: int | None = None
) -> dict[str, Column]:
    """Return an expression for each column that casts it to its inferred type.

    Text columns whose type cannot be determined from their variant counts are profiled in a single scan, which is
    skipped if there are none. Pass the table's row count as `n_rows` if it is known.
    """
    known_text_cols = {
        name
        for name, variants in columns.items()
        if _is_definitely_text(variants, n_rows or 0)
    }
    cols_to_profile = {
        name: variants
        for name, variants in columns.items()
        if name not in known_text_cols
        and any(
            variant.kind == "text" and variant.n_values != 0 for variant in variants
        )
    }
    profiles = (
        {
            row.column_name: row
            for row in profile_columns(df, cols_to_profile, n_rows).collect()
        }
        if cols_to_profile
        else {}
    )
    return {
        name: (
            coalesce_variants(variants)
            if name in known_text_cols
            else _cast_to_inferred_type(variants, profiles.get(name))
        )
        for name, variants in columns.items()
    }


def cast_text_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Cast the given text columns to integers, doubles or timestamps where their values allow."""
    return df.withColumns(infer_typed_columns(df, text_column_variants(col_names)))


def list_converted_cells(
    typed_df: DataFrame, key: str, col_names: Sequence[str]
) -> DataFrame:
    """Return (key, column_name, number_value, time_value) for each cell cast by `cast_text_columns`. Times are UTC."""
    null_number = lit(None).cast("double")
    null_time = lit(None).cast("timestamp_ltz")
    cells = []
    for name in col_names:
        if isinstance(typed_df.schema[name].dataType, NumericType):
            cells.append((name, column(name).cast("double"), null_time))
        elif not isinstance(typed_df.schema[name].dataType, StringType):
            cells.append((name, null_number, to_instant(column(name))))
    array_type = (
        "array<struct<column_name:string,number_value:double,time_value:timestamp_ltz>>"
    )
    return typed_df.select(
        key,
        inline(
            array(*(struct(lit(name), *values) for name, *values in cells)).cast(
                array_type
            )
        ),
    )


def infer_column_roles(
    df: DataFrame, ignore: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the category (string) and measure (numeric or boolean) column names of a typed DataFrame."""
    fields = [field for field in df.schema if field.name not in ignore]
    category_cols = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    return category_cols, [
        field.name
        for field in fields
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]


def _is_definitely_text(variants: Sequence[ColumnVariant], n_rows: int) -> bool:
    """Return whether at least one cell is known to be non-numeric and too few of the others could be timestamps."""
    max_timestamps = sum(
        (variant.n_values or 0) - variant.n_plain
        for variant in variants
        if variant.kind in ("text", "time")
    )
    return any(variant.n_plain for variant in variants) and max_timestamps < max(
        MIN_TIMESTAMP_COUNT, n_rows // 10
    )


def _stored(name: str, variants: Sequence[ColumnVariant]) -> dict:
    typed_variants = [variant for variant in variants if variant.kind != "text"]
    return {
        "column_name": name,
        "n_rows": 0,
        "n_filled": sum(variant.n_values for variant in typed_variants),
        "n_numbers": sum(
            variant.n_values
            for variant in typed_variants
            if variant.kind in NUMBER_KINDS
        ),
        "n_whole": sum(
            variant.n_values
            for variant in typed_variants
            if variant.data_type.typeName() == "long"
        ),
        "n_times": sum(
            variant.n_values for variant in typed_variants if variant.kind == "time"
        ),
    }


def _cast_to_inferred_type(
    variants: Sequence[ColumnVariant], profile: Row | None
) -> Column:
    if profile is None:
        return coalesce_variants(
            [variant for variant in variants if variant.kind != "text"]
        )
    if profile.inferred_type == "text":
        return coalesce_variants(variants)
    if profile.inferred_type == "timestamp":
        parse, kinds, target_type = text_time, {"time"}, "timestamp_ntz"
    elif profile.n_whole == profile.n_filled:
        parse, kinds, target_type = text_integer, NUMBER_KINDS, "bigint"
    else:
        parse, kinds, target_type = text_number, NUMBER_KINDS, "double"
    typed_cols = [
        variant.cast(target_type) for variant in variants if variant.kind in kinds
    ]
    return coalesce(
        *typed_cols,
        *(
            parse(column(variant.column))
            for variant in variants
            if variant.kind == "text"
        ),
    )
