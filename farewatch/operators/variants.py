"""Columns whose type differs across files. Each type variant is kept as a separate column until coalesced."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType, StringType, TimestampType

from farewatch.functions.columns import column
from farewatch.functions.dates import to_local_timestamp

NUMBER_KINDS = frozenset({"integer", "float"})


@dataclass(frozen=True)
class ColumnVariant:
    """One physical type of a column. In each row, at most one of a column's variants is non-null."""

    column: str
    kind: str = "text"
    data_type: DataType = StringType()
    n_values: int | None = None
    # For a text variant, the number of values known to be non-empty and neither numeric nor temporal.
    n_plain: int = 0

    def cast(self, target_type: str) -> Column:
        """Cast the values to `target_type`, reading timezone-aware timestamps as UTC."""
        value = column(self.column)
        return (
            to_local_timestamp(value) if self.data_type == TimestampType() else value
        ).cast(target_type)


def coalesce_variants(variants: Sequence[ColumnVariant]) -> Column:
    """Coalesce variants, widening mixed numbers to double, mixed times to timestamp and any other mix to string."""
    if not variants:
        return lit(None).cast("string")
    if len(variants) == 1:
        return column(variants[0].column)
    kinds = {variant.kind for variant in variants}
    target_type = (
        "double"
        if kinds <= NUMBER_KINDS
        else "timestamp_ntz" if kinds == {"time"} else "string"
    )
    return coalesce(*(variant.cast(target_type) for variant in variants))
