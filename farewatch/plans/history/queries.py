"""Maintenance and reporting queries for the master tables, over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farewatch.operators.categories import top_counts, top_sums, totals_by
from farewatch.operators.latest import keep_last
from farewatch.operators.ordering import (
    asc_nulls_last_keys,
    sort_for_writing,
    with_stored_row_number,
)
from farewatch.plans.history import monitoring, quality, revisions
from farewatch.schemas import OFFER_TEXT_COLUMNS
from farewatch.sources.journal import Journal
from farewatch.sources.tables import read_offers, read_table
from farewatch.sources.workspace import new_work_folder, write_and_read

MAIN_CATEGORIES = ("file_name", "airline", "stop_type", "seller", "route")
MEASURES = ("price", "advance_days", "price_rank")
LATER_RUNS_FROM = "2025-12-10"


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate offers by file name and seller, keeping the last appended row.

    Re-extracting a file appends its rows to the history again; this view counts each of its sellers once.
    """
    return keep_last(
        read_offers(spark, tables_dir), ["file_name", "seller"], ["row_id"]
    )


def stable_sort_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history sorted by route, flight date, price and append order, and return each row's stored position.

    The sort is deterministic, and the layout lets filters on route and date skip most files.
    """
    offers = read_offers(spark, tables_dir)
    sorted_df = sort_for_writing(
        offers, asc_nulls_last_keys(offers, ["route", "flight_date", "price", "row_id"])
    )
    stored_df = with_stored_row_number(
        write_and_read(sorted_df, new_work_folder(spark, "sorted-offers"))
    )
    return stored_df.select(
        "row_id", "position", "route", "flight_date", "price", "seller"
    )


def replace_reprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current offers table from the earlier runs, upsert the later runs into it, and return it.

    Unlike deduplication by seller, this also removes sellers that appear only in an earlier extraction.
    """
    offers = read_offers(spark, tables_dir)
    is_later_run = col("run_id") >= LATER_RUNS_FROM
    current_offers = revisions.CurrentOffers(
        Journal(spark, new_work_folder(spark, "current-offers"))
    )
    current_offers.merge("earlier-runs", offers.where(~is_later_run))
    current_offers.merge("later-runs", offers.where(is_later_run))
    return current_offers.read()


def reextraction_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the differences between the last two extractions of each file.

    Shows how a re-uploaded capture or a rule change affected the data.
    """
    return revisions.reextraction_diff(read_offers(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row count and total price for each file name.

    This is the dashboard's breakdown without the top-N limit.
    """
    return totals_by(
        read_offers(spark, tables_dir), "file_name", "price"
    ).withColumnRenamed("total", "total_price")


def top_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 15 most frequent values of each text column.

    A single scan feeds all of the dashboard's count charts.
    """
    return top_counts(read_offers(spark, tables_dir), OFFER_TEXT_COLUMNS)


def top_category_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 30 largest sums of each measure for each main category.

    A single scan feeds all of the dashboard's sum charts.
    """
    return top_sums(read_offers(spark, tables_dir), MAIN_CATEGORIES, MEASURES)


def history_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the data quality violations in each run.

    The history includes rows from legacy tools and manual edits, so the run identifies where bad data was introduced.
    """
    return quality.audit_runs(read_offers(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the prices that are far from the median of their search.

    A price parsed with an adjacent number attached, or with a digit missing, would distort means and minimums.
    """
    return quality.price_outliers(read_offers(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's start time and row counts.

    Useful for spotting low-volume runs and snapshots that have grown too large.
    """
    return monitoring.run_metrics(
        read_offers(spark, tables_dir), read_table(spark, tables_dir, "error_history")
    )


def error_rate_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the capture failure rate per route and run day.

    Shows on which routes the scrapers are being blocked, and since when.
    """
    errors = read_table(spark, tables_dir, "error_history")
    return monitoring.error_rate_by_route(read_offers(spark, tables_dir), errors)


def open_capture_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the captures that are still failing, with the run they started failing in and their latest error.

    This is the scrapers' retry list, so errors resolved by a later run are excluded.
    """
    return monitoring.open_failures(
        read_offers(spark, tables_dir), read_table(spark, tables_dir, "error_history")
    )


def seller_presence_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each seller's daily appearances with its share over the previous two weeks, and flag sudden dropouts.

    When a site renames a seller, its prices are silently dropped. This shortfall is the only signal.
    """
    return monitoring.seller_presence_drift(read_offers(spark, tables_dir))


def monitoring_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date ranges in which a monitored route had no offers.

    Trends have no underlying data on those days, and an ongoing gap means that a scraper is down.
    """
    return monitoring.monitoring_gaps(read_offers(spark, tables_dir))
