"""Checks whether each run snapshot retains the offers from the previous snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    nanvl,
    translate,
    when,
)

from farewatch.functions.files import base_name, get_dataset_path
from farewatch.operators.ordering import with_global_row_number
from farewatch.operators.skew import LookupTable
from farewatch.plans.datasets.merger import read_with_schema
from farewatch.schemas import DOUBLE, HEADERS, TEXT, table
from farewatch.sources.tabular import TabularFiles

_COMPARED_OFFER_SCHEMA = table(file_name=TEXT, seller=TEXT, price=DOUBLE)
COMPARED_HEADERS = tuple(
    HEADERS[name] for name in (*_COMPARED_OFFER_SCHEMA.names, "source_path")
)


def snapshot_sort_keys(snapshot_path: Column) -> list[Column]:
    """Return sort keys that put snapshots in run order: by base name with time separators normalized, then by path."""
    return [translate(base_name(snapshot_path), ":", "-"), snapshot_path]


def snapshot_continuity(files: TabularFiles) -> DataFrame:
    """Diff each readable snapshot against the previous one by name, counting rows carried over, added and lost.

    Rows are compared as multisets on file name, seller and price, with null-safe equality. The `relation` is
    'cumulative' if no rows were lost, otherwise 'restarted' if none were carried over, otherwise 'partial'. A
    cumulative snapshot makes its predecessor redundant; a partial one indicates silent data loss.
    """
    readable_by_dataset = files.checked.where("error IS NULL").groupBy(
        get_dataset_path(col("path")).alias("path")
    )
    row_counts_df = readable_by_dataset.agg(F.sum("n_rows").alias("n_rows"))
    snapshot_lookup = LookupTable(
        with_global_row_number(row_counts_df, snapshot_sort_keys(col("path"))), ["path"]
    )
    rows_df = read_with_schema(
        files, table(_COMPARED_OFFER_SCHEMA, source_path=TEXT)
    ).withColumn("path", get_dataset_path(col("source_path")))
    offers_df = _duplicate_to_next_position(
        snapshot_lookup.join(rows_df).withColumn("price", nanvl("price", lit(None)))
    )
    overlap_count = least(count_if(_own()), count_if(~_own()))
    overlap_df = offers_df.groupBy("position", *_COMPARED_OFFER_SCHEMA.names).agg(
        overlap_count.alias("n")
    )
    carried_df = overlap_df.groupBy("position").agg(F.sum("n").alias("n_carried"))
    snapshot_pairs_df = (
        _duplicate_to_next_position(snapshot_lookup.table)
        .groupBy("position")
        .agg(
            F.max(when(_own(), col("path"))).alias("path"),
            F.max(when(~_own(), col("path"))).alias("previous_path"),
            F.sum(when(_own(), col("n_rows"))).alias("n_rows"),
            F.sum(when(~_own(), col("n_rows")).otherwise(0)).alias("n_before"),
        )
    )
    relation = (
        when(col("previous_path").isNull(), "first")
        .when(col("n_before") == col("n_carried"), "cumulative")
        .when(col("n_carried") == 0, "restarted")
        .otherwise("partial")
    )
    comparison_df = (
        snapshot_pairs_df.where("path IS NOT NULL")
        .join(carried_df, "position", "left")
        .fillna(0, ["n_carried"])
    )
    diff_cols = expr("n_rows - n_carried AS n_added"), expr(
        "n_before - n_carried AS n_lost"
    )
    return comparison_df.select(
        "path",
        "previous_path",
        "n_rows",
        "n_carried",
        *diff_cols,
        relation.alias("relation")
    )


def _duplicate_to_next_position(df: DataFrame) -> DataFrame:
    """Emit each row at its own position and again at the next, where it represents the previous snapshot."""
    exploded_df = df.withColumn("is_own", explode(lit([True, False])))
    return exploded_df.withColumn("position", col("position") + (~_own()).cast("int"))


def _own() -> Column:
    return col("is_own")
