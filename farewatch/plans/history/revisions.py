"""Handle re-extracted captures, which appear in several runs because the history is append-only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lit, struct, when

from farewatch.functions.prices import is_finite
from farewatch.operators.latest import keep_latest_version
from farewatch.schemas import OFFER_HISTORY_SCHEMA
from farewatch.sources.journal import Journal
from farewatch.sources.upserts import DatePartitionedTable

# Scrapers reuse file names, so the search date and time are also needed to identify a capture.
CAPTURE_KEY = ("file_name", "search_date", "time_1")


class CurrentOffers:
    """A persisted table that holds only the rows from each capture's latest run."""

    def __init__(self, journal: Journal, period_days: int = 7):
        self._table = DatePartitionedTable(
            journal, "current_offers", OFFER_HISTORY_SCHEMA, "search_date", period_days
        )

    def merge(self, label: str, runs_df: DataFrame) -> None:
        """Upsert complete runs, idempotently and in any order. A capture's latest run replaces all of its rows."""

        def resolve_conflicts(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            combined_df = existing_df.withColumn("is_new", lit(False)).union(
                incoming_df.withColumn("is_new", lit(True))
            )
            versioned_df = combined_df.withColumn("version", struct("run_id", "is_new"))
            return keep_latest_version(versioned_df, CAPTURE_KEY, "version").select(
                *incoming_df.columns
            )

        self._table.merge(label, runs_df, resolve_conflicts)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read()


def reextraction_diff(offers: DataFrame) -> DataFrame:
    """Return the sellers that were added, removed or repriced between the last two runs of each file."""
    min_prices_df = (
        offers.where(
            is_finite(col("price"))
            & col("file_name").isNotNull()
            & col("seller").isNotNull()
        )
        .groupBy("file_name", "run_id", "seller")
        .agg(F.min("price").alias("price"))
    )
    # Spark also applies the rank limit before the shuffle, so each task emits at most two runs per reused file name.
    file_window = Window.partitionBy("file_name")
    is_latest_run = col("age") == 1
    comparison_df = (
        min_prices_df.withColumn(
            "age", dense_rank().over(file_window.orderBy(desc("run_id")))
        )
        .where(col("age") <= 2)
        .withColumns(
            {
                "old_run": F.min("run_id").over(file_window),
                "new_run": F.max("run_id").over(file_window),
            }
        )
        .where(col("old_run") != col("new_run"))
        .groupBy("file_name", "seller", "old_run", "new_run")
        .agg(
            F.min(when(~is_latest_run, col("price"))).alias("old_price"),
            F.min(when(is_latest_run, col("price"))).alias("new_price"),
        )
    )
    old_price = col("old_price")
    new_price = col("new_price")
    change_type = (
        when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return comparison_df.where(~old_price.eqNullSafe(new_price)).withColumn(
        "change", change_type
    )
