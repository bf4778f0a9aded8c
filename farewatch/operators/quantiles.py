"""Exact per-group quantiles, computed without holding a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from farewatch.operators.ordering import with_running_total
from farewatch.operators.skew import HotKeys
from farewatch.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_conditions: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return each group's row count `n` and one column per named quantile of `value_col`, which must be finite.

    Quantile q is at position q * (n - 1) in the sorted values, with linear interpolation. Each entry in
    `count_conditions` is a predicate on the value and adds a column with the number of matching rows.

    Values are pre-aggregated into a histogram before the shuffle, and quantiles are derived from its
    cumulative counts. If `hot` is omitted, the histogram is materialized and scanned for hot keys, which
    suits a few large groups. Pass `hot` for many small groups, where the histogram is as large as the input.
    """
    histogram_df = df.groupBy(*keys, value_col).count()
    if hot is None:
        histogram_df = materialize(histogram_df, "histogram")
    cumulative_df = with_running_total(
        histogram_df, keys, [value_col], col("count"), hot
    )
    return cumulative_df.groupBy(*keys).agg(
        F.max("total").alias("n"),
        *(
            _interpolate_quantile(col(value_col), q).alias(name)
            for name, q in quantiles.items()
        ),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in (count_conditions or {}).items()
        ),
    )


def _interpolate_quantile(value: Column, q: float) -> Column:
    position = (col("total") - 1) * float(q)
    lower = F.max(when(col("before") <= floor(position), value))
    upper = F.max(when(col("before") <= ceil(position), value))
    fraction = F.max(position % 1)
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
