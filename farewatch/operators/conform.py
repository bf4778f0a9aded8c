"""Helpers to conform DataFrames to a target table's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit, upper
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from farewatch.functions.columns import all_of, column
from farewatch.functions.text import has_text


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, dropping extra columns and filling missing ones with null."""
    existing_cols = set(df.columns)
    exprs = {
        field.name: column(field.name) if field.name in existing_cols else lit(None)
        for field in schema
    }
    return df.select(
        *(exprs[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )


def has_required_values(schema: StructType, required_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when no required column is missing, null, NaN, empty or whitespace-only."""
    data_types = {field.name: field.dataType for field in schema}

    def has_value(name: str) -> Column:
        if name not in data_types:
            return lit(False)
        if isinstance(data_types[name], StringType):
            return has_text(column(name))
        if isinstance(data_types[name], (DoubleType, FloatType)):
            return column(name).isNotNull() & ~isnan(column(name))
        return column(name).isNotNull()

    return all_of(map(has_value, required_cols))


def uppercase_string_columns(df: DataFrame) -> DataFrame:
    """Convert every string column to uppercase."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: upper(column(name)) for name in string_cols})
