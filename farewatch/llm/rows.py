"""Helpers for passing input columns through an operator's joins without name collisions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def nest_columns(df: DataFrame, *helper_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so their names cannot collide with the added `helper_cols`."""
    return df.select(struct("*").alias("row"), *helper_cols)


def unnest_columns(
    df: DataFrame, field_names: Sequence[str], result_cols: Mapping[str, Column]
) -> DataFrame:
    """Select the given fields of `row`, then `result_cols`. A result column replaces a field of the same name."""
    input_cols = {name.lower(): col("row")[name].alias(name) for name in field_names}
    return df.select(
        *(
            input_cols
            | {name.lower(): value.alias(name) for name, value in result_cols.items()}
        ).values()
    )
