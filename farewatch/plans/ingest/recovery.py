"""Rebuild the master offers table from the run snapshots in the data directory.

Snapshots overlap because cumulative ones repeat earlier rows, but a search can also legitimately list the same offer twice.
Deduplication therefore keeps each offer's maximum count in any one snapshot, taking each occurrence from the earliest that has it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    struct,
    translate,
    xxhash64,
)

from farewatch.functions.files import base_name, get_dataset_path
from farewatch.operators.ordering import with_running_total
from farewatch.operators.skew import LookupTable
from farewatch.plans.datasets.continuity import snapshot_sort_keys
from farewatch.plans.datasets.merger import RUN_FILE_PATTERN, load_run_files
from farewatch.plans.ingest.discovery import read_with_extra_columns
from farewatch.plans.store import Store
from farewatch.schemas import OFFER
from farewatch.sources.tabular import ORIGIN_COLUMNS, TabularFiles
from farewatch.sources.workspace import materialize

OFFER_DEDUP_KEY = ("file_name", "search_date", "time_1", "seller", "price")

_LINEAGE_COLUMNS = ("row_id", "run_id", "source_path", "row_no")


@dataclass(frozen=True)
class RecoveryReport:
    """The stored master offers and a report of which files were read or skipped."""

    offers: DataFrame
    files: DataFrame


def rebuild_history(
    store: Store, location: str, pattern: str = RUN_FILE_PATTERN, label: str = "rebuilt"
) -> RecoveryReport:
    """Populate a store that has no offers from snapshots found recursively under `location`, leaving them unmodified.

    Rows keep all source columns and are not validated. Each gets the snapshot's `source_path`, its `row_no` in that snapshot
    and a `run_id` derived from the snapshot name. Later runs can append as usual. Nothing is written if no file is readable.
    """
    draft = store.master.begin(label)
    if store.offer_schema(draft):
        raise ValueError(
            f"{store.root} has offers already, which a rebuild would double"
        )
    files = load_run_files(store.spark, location, pattern, recursive=True)
    if files.variants:
        with draft:
            store.append_offers(draft, label, deduplicate_snapshot_offers(files))
    return RecoveryReport(store.offers(), files.report())


def deduplicate_snapshot_offers(files: TabularFiles) -> DataFrame:
    """Keep an offer's k-th occurrence in a snapshot unless an earlier snapshot has at least k. `row_id` is the read order.

    Key comparison is null-safe. Counts are pre-aggregated before the shuffle, and only offers whose count exceeds that of every
    earlier snapshot are processed further. Row numbering is spread across tasks, even for a skewed key that fills whole snapshots.
    """
    rows = read_with_extra_columns(files, OFFER, _LINEAGE_COLUMNS)
    rows = rows.select(
        "_path",
        "_row",
        struct("*").dropFields(*ORIGIN_COLUMNS).alias("row"),
        *_normalized_offer_key(),
    )
    rows = LookupTable(_compute_file_offsets(files), ["_path"]).join(
        rows.withColumn("code", xxhash64(*OFFER_DEDUP_KEY))
    )
    rows = rows.selectExpr(
        "*", "first_id + _row AS row_id", "xxhash64(code, snapshot) AS entry"
    )
    keys = ["entry", "snapshot", *OFFER_DEDUP_KEY]

    prior_window = (
        Window.partitionBy(*OFFER_DEDUP_KEY)
        .orderBy("snapshot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        rows.groupBy(*keys)
        .count()
        .withColumn("n_known", coalesce(F.max("count").over(prior_window), lit(0)))
    )
    increased_counts = LookupTable(
        counts.where(col("count") > col("n_known")).drop("count"), keys
    )
    candidates = materialize(increased_counts.pick(rows), "gains")
    duplicates = with_running_total(
        candidates.where("n_known > 0"), keys, ["row_id"], lit(1)
    )
    deduplicated = candidates.where("n_known = 0").unionByName(
        duplicates.where("before >= n_known").drop("before", "total")
    )
    run_id = translate(
        regexp_replace(base_name(col("source_path")), r"\AOFERTAS_|\.parquet\z", ""),
        ":",
        "-",
    )
    return deduplicated.select(
        "row_id",
        run_id.alias("run_id"),
        "row.*",
        "source_path",
        expr("row_id - snapshot AS row_no"),
    )


def _normalized_offer_key() -> list[Column]:
    return [
        *map(col, OFFER_DEDUP_KEY[:-1]),
        expr("IF(price = 0, 0, nanvl(price, NULL)) AS price"),
    ]


def _compute_file_offsets(files: TabularFiles) -> DataFrame:
    """Return each file's first row ID, snapshot path and `snapshot` offset (the number of rows in all earlier snapshots)."""
    part_files = files.checked.where("n_rows > 0").select(
        "path", get_dataset_path(col("path")).alias("source_path"), "n_rows"
    )
    offsets = with_running_total(
        part_files, [], [*snapshot_sort_keys(col("source_path")), "path"], col("n_rows")
    )
    snapshot_offset = (
        F.min("before").over(Window.partitionBy("source_path")).alias("snapshot")
    )
    return offsets.select(
        col("path").alias("_path"),
        expr("before + 1 AS first_id"),
        snapshot_offset,
        "source_path",
    )
