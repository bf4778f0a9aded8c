"""Counts, sums and top-N rankings by category. Null is its own category, distinct from the empty string."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from farewatch.functions.columns import column
from farewatch.functions.prices import is_finite


def finite_sum(measure_col: str) -> Column:
    """Sum a column's finite values, returning 0 if there are none."""
    value = column(measure_col).cast("double")
    return coalesce(F.sum(when(is_finite(value), value)), lit(0.0))


def totals_by(df: DataFrame, category_col: str, measure_col: str) -> DataFrame:
    """Return the row count (`n_rows`) and the sum of the measure (`total`) for each value of `category_col`."""
    return df.groupBy(column(category_col)).agg(
        count("*").alias("n_rows"), finite_sum(measure_col).alias("total")
    )


def top_counts(df: DataFrame, category_cols: Sequence[str], n: int = 15) -> DataFrame:
    """Return each column's `n` most frequent values in a single scan, as (column_name, position, category, n_rows)."""
    counts_df = (
        _unpivot_categories(df, category_cols)
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )
    return top_per_group(counts_df, ["column_name"], "n_rows", "category", n)


def top_sums(
    df: DataFrame,
    category_cols: Sequence[str],
    measure_cols: Sequence[str],
    n: int = 30,
) -> DataFrame:
    """Compute the `n` largest sums of each measure by each category column in a single scan, rounded to two decimals.

    Returns (column_name, measure_name, position, category, total).
    """
    sums_df = (
        _unpivot_categories(df, category_cols, measure_cols)
        .groupBy("column_name", "category")
        .agg(*(F.round(finite_sum(name), 2).alias(name) for name in measure_cols))
        .unpivot(
            ["column_name", "category"],
            [column(name) for name in measure_cols],
            "measure_name",
            "total",
        )
    )
    return top_per_group(
        sums_df, ["column_name", "measure_name"], "total", "category", n
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, label_col: str, n: int
) -> DataFrame:
    """Return each group's `n` largest values with their `position`. Ties are broken by label, nulls last.

    Spark applies the limit in each task before the shuffle, so only a few rows per group and task are shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(
        desc(value_col), asc_nulls_last(label_col)
    )
    ranked_df = df.select(
        *keys, row_number().over(window).alias("position"), label_col, value_col
    )
    return ranked_df.where(col("position") <= n)


def _unpivot_categories(
    df: DataFrame, category_cols: Sequence[str], measure_cols: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(
        list(map(column, measure_cols)),
        list(map(column, category_cols)),
        "column_name",
        "category",
    )
