"""Map between the library's column names and the headers used in shared files.

Headers are case-sensitive ('TRECHO' is a route, 'Trecho' an excerpt), while Spark column names usually
are not. When headers collide, all but the first in code point order are stored with a suffix. Each
column keeps its original header in its metadata, which Parquet preserves and the library reads back.
"""

import re
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, rint, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farewatch.functions.columns import column
from farewatch.functions.dates import to_local_timestamp
from farewatch.schemas import HEADERS


def header_of(name: str) -> str:
    """Return the shared-file header for a column name. Unmapped names are returned unchanged."""
    return HEADERS.get(name) or re.sub(r"\Atime_([0-9]+)\Z", r"Horário\1", name)


def header_to_column_name(header: str) -> str:
    """Return the column name for a shared-file header. Unmapped headers are returned unchanged."""
    name_by_header = {known_header: name for name, known_header in HEADERS.items()}
    return name_by_header.get(header) or re.sub(
        r"\AHorário([0-9]+)\Z", r"time_\1", header
    )


def alias_with_headers(cols_by_header: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its header, adding a suffix if the header is empty or collides case-insensitively."""
    reserved_names = {header.lower() for header in cols_by_header}
    used_names = set()
    aliases = {}
    for header in sorted(cols_by_header):
        name = header
        if not header or header.lower() in used_names:
            name = next(
                f"{header}_{n}"
                for n in count(2)
                if f"{header}_{n}".lower() not in reserved_names | used_names
            )
        used_names.add(name.lower())
        aliases[header] = name
    return [
        col.alias(aliases[header], metadata={"header": header})
        for header, col in cols_by_header.items()
    ]


def rename_to_headers(df: DataFrame) -> DataFrame:
    """Rename all columns to their shared-file headers."""
    return df.select(
        *alias_with_headers({header_of(name): column(name) for name in df.columns})
    )


def get_original_headers(df: DataFrame) -> dict[str, str]:
    """Map each column name to its original header."""
    return {field.name: field.metadata.get("header", field.name) for field in df.schema}


def from_headers(
    df: DataFrame, schema: StructType, across_kinds: bool = True
) -> DataFrame:
    """Conform a DataFrame to `schema`, matching columns by exact header and filling missing ones with null.

    Values that cannot be cast become null. If `across_kinds` is False, a column is entirely null when
    its type category (text, number or time) differs from the one the schema declares.
    """
    field_by_header = {
        header: df.schema[name] for name, header in get_original_headers(df).items()
    }

    def resolve_column(name: str, target_type: DataType) -> Column:
        field = field_by_header.get(header_of(name))
        if field is None or not (
            across_kinds
            or _get_type_category(field.dataType) == _get_type_category(target_type)
        ):
            return lit(None).cast(target_type)
        return try_cast_column(column(field.name), field.dataType, target_type)

    return df.select(
        *(
            resolve_column(field.name, field.dataType).alias(field.name, metadata={})
            for field in schema
        )
    )


def _get_type_category(data_type: DataType) -> str:
    categories = {
        "text": StringType,
        "number": NumericType,
        "time": (DateType, TimestampType, TimestampNTZType),
    }
    return next(
        (
            category
            for category, types in categories.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def try_cast_column(
    col: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a column to `target_type`, returning null for invalid values. Casting to a date drops the time of day."""
    if source_type == target_type:
        return col
    if isinstance(source_type, TimestampType):
        col = to_local_timestamp(col)
    if _get_type_category(source_type) != _get_type_category(target_type):
        col = col.cast("string")
        if _get_type_category(target_type) == "time":
            col = when(col.rlike(r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]"), col)
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        double_col = col.try_cast("double")
        col = when(double_col == rint(double_col), double_col)
    return col.try_cast(target_type)
