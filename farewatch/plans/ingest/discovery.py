"""Read historical files, mapping headers to canonical column names and preserving any extra columns."""

from collections.abc import Collection
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farewatch.plans.datasets.merger import union_files
from farewatch.schemas import TEXT
from farewatch.sources.headers import try_cast_column, header_of, header_to_column_name
from farewatch.sources.tabular import ORIGIN_COLUMNS, TabularFiles


def read_with_extra_columns(
    files: TabularFiles, base_schema: StructType, reserved: Collection[str] = ()
) -> DataFrame:
    """Return the files' rows with the origin columns, the columns cast to `base_schema`, and then any extra columns.

    Extra columns keep the type merged across the files, except for extra time columns, which are cast to string.
    Each gets the canonical name for its header, if there is one. A name that is already used or `reserved`
    (case-insensitive) gets a numeric suffix.
    """
    targets = {
        header_of(field.name): (field.name, field.dataType) for field in base_schema
    }
    used_names = {
        "",
        *(name.lower() for name in (*base_schema.names, *reserved, *ORIGIN_COLUMNS)),
    }
    for header in (header for header in files.variants if header not in targets):
        base_name = header_to_column_name(header)
        name = next(
            name
            for name in chain([base_name], (f"{base_name}_{n}" for n in count(2)))
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        targets[header] = name, (
            TEXT if base_name.startswith("time_") and base_name != header else None
        )

    df, source_names = union_files(files, targets)
    source_types = {
        header: df.schema[name].dataType for header, name in source_names.items()
    }
    columns = (
        try_cast_column(
            col(source_names[header]),
            source_types[header],
            target_type or source_types[header],
        ).alias(name)
        for header, (name, target_type) in targets.items()
    )
    return df.select(*ORIGIN_COLUMNS, *columns)
