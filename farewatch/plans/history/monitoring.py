"""Pipeline health metrics: run volumes, capture failures, coverage gaps and seller dropouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lit,
    max_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
)

from farewatch.functions.dates import format_iso_utc, parse_run_label
from farewatch.functions.files import is_monitored, route_of
from farewatch.operators.ordering import with_running_total
from farewatch.rules import LOCAL_ZONE, MONITORED_ROUTES, ROBOT_CHECK
from farewatch.schemas import SEARCH_KEY


def run_metrics(
    offers: DataFrame,
    errors: DataFrame,
    routes: Sequence[str] = MONITORED_ROUTES,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return each run's UTC start time, offer and error counts, and cumulative snapshot size."""
    combined_df = offers.select(
        "run_id", "route", lit(True).alias("is_offer")
    ).unionByName(
        errors.select("run_id", lit(False).alias("is_offer")), allowMissingColumns=True
    )
    run_counts_df = combined_df.groupBy("run_id").agg(
        count_if("is_offer").alias("n_offers"),
        count_if(~col("is_offer")).alias("n_errors"),
        count_if(is_monitored(col("route"), routes)).alias("n_published"),
    )
    return with_running_total(run_counts_df, [], ["run_id"], col("n_published")).select(
        "run_id",
        format_iso_utc(parse_run_label(col("run_id"), time_zone)).alias("run_utc"),
        "n_offers",
        "n_errors",
        "n_published",
        (col("before") + col("n_published")).alias("n_snapshot"),
    )


def error_rate_by_route(offers: DataFrame, errors: DataFrame) -> DataFrame:
    """Count capture attempts per route and run day, and those that failed, hit an anti-bot check or had no offers."""
    combined_df = offers.select(*SEARCH_KEY, lit(True).alias("is_offer")).unionByName(
        errors.select(*SEARCH_KEY, "error_code", lit(False).alias("is_offer")),
        allowMissingColumns=True,
    )
    attempts_df = (
        combined_df.where(col("file_name").isNotNull())
        .groupBy(*SEARCH_KEY)
        .agg(
            bool_or("is_offer").alias("offered"),
            bool_or(~col("is_offer")).alias("failed"),
            bool_or(col("error_code") == ROBOT_CHECK).alias("blocked"),
        )
    )
    route = route_of(col("file_name")).alias("route")
    run_day = substring("run_id", 1, 10).alias("run_day")
    daily_counts_df = attempts_df.groupBy(route, run_day).agg(
        count("*").alias("n_attempts"),
        count_if("failed").alias("n_failed"),
        count_if("blocked").alias("n_antibot"),
        count_if(~col("offered")).alias("n_lost"),
    )
    return daily_counts_df.withColumn(
        "failure_rate", col("n_failed") / col("n_attempts")
    )


def open_failures(offers: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the file names that have only failed since their last successful run, or that never succeeded.

    `error_code` comes from the latest run, taking the minimum if it logged two. Errors are deduplicated
    to one row per file name and run before the join to the last successful run.
    """
    has_file_name = col("file_name").isNotNull()
    last_success_df = (
        offers.where(has_file_name)
        .groupBy("file_name")
        .agg(F.max("run_id").alias("last_good_run"))
    )
    failed_runs_df = (
        errors.where(has_file_name)
        .groupBy(*SEARCH_KEY)
        .agg(F.min("error_code").alias("error_code"))
    )
    return (
        failed_runs_df.join(last_success_df, "file_name", "left")
        .where(col("last_good_run").isNull() | (col("run_id") > col("last_good_run")))
        .groupBy(
            "file_name", route_of(col("file_name")).alias("route"), "last_good_run"
        )
        .agg(
            F.min("run_id").alias("failing_since"),
            F.max("run_id").alias("last_run"),
            count("*").alias("n_failed_runs"),
            max_by("error_code", "run_id").alias("error_code"),
        )
    )


def seller_presence_drift(
    offers: DataFrame, baseline_days: int = 14, sigma_threshold: float = 4.0
) -> DataFrame:
    """Compare the number of searches each seller appears in per day with the number expected from its baseline share.

    The baseline covers the preceding `baseline_days`. `sigmas` is the difference in Poisson standard deviations, and
    a dropout is a shortfall of more than `sigma_threshold` and more than 50%. Each daily count is exploded onto the
    days whose baseline includes it, so a seller that disappears still has rows without a seller-by-day cross join.
    """
    day, seller, n_present, expected = map(
        col, ("search_date", "seller", "n_present", "expected")
    )
    # A null seller marks the rollup over all of the day's searches.
    seller_with_rollup = explode(array(seller, lit(None))).alias("seller")
    appearances_df = offers.dropna(
        subset=["file_name", "seller", "search_date"]
    ).select(day, *SEARCH_KEY, seller_with_rollup)
    daily_counts_df = appearances_df.distinct().groupBy(day, seller).count()
    rolling_counts_df = (
        daily_counts_df.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add(day, "age").alias("search_date"), seller)
        .agg(
            F.sum(when(col("age") == 0, col("count")).otherwise(0)).alias("n_present"),
            F.sum(when(col("age") > 0, col("count"))).alias("n_earlier"),
        )
    )

    def get_rollup_total(column_name: str) -> Column:
        return F.max(when(seller.isNull(), col(column_name))).over(
            Window.partitionBy(day)
        )

    baseline_share = col("n_earlier") / get_rollup_total("n_earlier")
    comparison_df = rolling_counts_df.withColumns(
        {
            "n_searches": get_rollup_total("n_present"),
            "expected": baseline_share * get_rollup_total("n_present"),
        }
    )
    sigmas = (n_present - expected) / sqrt(expected)
    is_dropout = (sigmas < -sigma_threshold) & (n_present < expected / 2)
    return comparison_df.where(seller.isNotNull() & (expected > 0)).select(
        day,
        seller,
        "n_searches",
        n_present,
        expected,
        sigmas.alias("sigmas"),
        is_dropout.alias("is_dropout"),
    )


def monitoring_gaps(
    offers: DataFrame, routes: Sequence[str] = MONITORED_ROUTES
) -> DataFrame:
    """Return the date ranges with no offers for each monitored route, within the date range of the full history."""
    day = col("search_date")
    observed_route = when(is_monitored(col("route"), routes), upper("route")).alias(
        "seen"
    )
    monitored_route = explode(lit(sorted({route.upper() for route in routes}))).alias(
        "route"
    )
    # After this distinct, the row count is bounded by days times monitored routes, regardless of the number of offers.
    route_days_df = offers.where(day.isNotNull()).select(observed_route, day).distinct()
    coverage_df = (
        route_days_df.select("*", monitored_route)
        .groupBy("route")
        .agg(
            collect_set(when(col("seen") == col("route"), day)).alias("covered"),
            array(date_sub(F.min(day), 1), date_add(F.max(day), 1)).alias("edges"),
        )
        .select("route", sort_array(concat("covered", "edges")).alias("marks"))
    )
    gap_ranges = transform(
        "marks",
        lambda boundary, index: struct(
            date_add(boundary, 1).alias("gap_start"),
            date_sub(get("marks", index + 1), 1).alias("gap_end"),
        ),
    )
    gaps_df = coverage_df.select("route", inline(gap_ranges)).withColumn(
        "n_days", datediff("gap_end", "gap_start") + 1
    )
    return gaps_df.where(col("n_days") > 0)
