"""Approximate reports, each computed in a single scan using bounded-size summaries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from farewatch.functions.columns import all_of
from farewatch.plans.market.offers import filter_usable_offers

PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# Limits the rank error of a percentile to 1/1000 of the group size.
_RANK_ACCURACY = 1_000
# 2^14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def price_percentiles(offers: DataFrame) -> DataFrame:
    """Compute the exact offer count and approximate price percentiles per route and airline."""
    estimates = percentile_approx(
        "price", list(PERCENTILES.values()), _RANK_ACCURACY
    ).alias("estimates")
    grouped = filter_usable_offers(offers, "route", "airline").groupBy(
        "route", "airline"
    )
    percentile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return grouped.agg(count("*").alias("n_offers"), estimates).select(
        "route", "airline", "n_offers", *percentile_columns
    )


def coverage_sketches(offers: DataFrame) -> DataFrame:
    """Compute the offer count and HyperLogLog sketches of files and flights per route and search month."""

    def build_sketch(*columns: str) -> Column:
        # Hashing combines multiple columns into one value and preserves empty strings, which the sketch would otherwise ignore.
        all_non_null = all_of(col(name).isNotNull() for name in columns)
        return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _LOG2_REGISTERS)

    return (
        offers.where(col("route").isNotNull() & col("search_date").isNotNull())
        .groupBy("route", trunc("search_date", "month").alias("month"))
        .agg(
            count("*").alias("n_offers"),
            build_sketch("file_name").alias("files"),
            build_sketch("flight_date", "airline", "time_2").alias("flights"),
        )
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct files and flights per route, by month and overall ('all'), from `coverage_sketches` output.

    Sketches from separate batches can be passed together; files and flights present in several batches are counted once.
    """
    period = explode(array(date_format("month", "yyyy-MM"), lit("all"))).alias("period")
    return (
        sketches.select("*", period)
        .groupBy("route", "period")
        .agg(
            F.sum("n_offers").alias("n_offers"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("files", "flights")
            ),
        )
    )


def frequent_trips(offers: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each (route, flight_date) that accounts for more than `min_share` of the offers.

    Trip cardinality is bounded by routes and dates, so each task's partial counts are already small and can stay exact.
    Fewer than 1 / `min_share` trips can qualify, so only that many top trips are compared with the grand total.
    """
    valid_offers = offers.where(
        col("route").isNotNull() & col("flight_date").isNotNull()
    )
    counts = valid_offers.groupBy("route", "flight_date").agg(count("*").alias("n"))
    with_total = counts.groupingSets(
        [["route", "flight_date"], []], "route", "flight_date"
    ).agg(F.sum("n").alias("n"))
    top_counts = with_total.orderBy(desc("n")).limit(math.ceil(1 / min_share) + 1)
    collected = top_counts.agg(
        F.max("n").alias("total"), collect_list(struct("*")).alias("top")
    )
    trips = collected.select("total", inline("top"))
    frequent = trips.where(
        col("route").isNotNull() & (col("n") > col("total") * min_share)
    )
    return frequent.select("route", "flight_date", col("n").alias("approx_rows"))
