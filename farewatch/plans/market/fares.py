"""Fare trend reports.

Window functions run on data pre-aggregated to one row per day, or per day and seller, so partition
size is bounded by the date range rather than by the number of offers on a route.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lag,
    lead,
    posexplode,
    row_number,
    struct,
    substring,
    try_divide,
    unix_date,
    when,
)

from farewatch.functions.columns import first_matching_case
from farewatch.functions.prices import is_valid_fare
from farewatch.operators.quantiles import exact_quantiles
from farewatch.plans.market.offers import filter_usable_offers
from farewatch.schemas import FLIGHT_LISTING_KEY, SEARCH_KEY


def advance_purchase_curve(offers: DataFrame) -> DataFrame:
    """Compute the minimum and exact quartiles of each search's lowest fare, grouped by route and `advance_days`."""
    keys = ["route", "advance_days"]
    fares = (
        filter_usable_offers(offers, "file_name", "route")
        .where(col("advance_days") >= 0)
        .groupBy(*SEARCH_KEY, *keys)
        .agg(F.min("price").alias("fare"))
    )
    quantiles = {"min_fare": 0, "p25_fare": 0.25, "median_fare": 0.5, "p75_fare": 0.75}
    return exact_quantiles(fares, keys, "fare", quantiles).withColumnRenamed(
        "n", "n_searches"
    )


def daily_route_fares(offers: DataFrame) -> DataFrame:
    """Compute daily minimum and median prices per route, with the median's 7-day moving average and week-over-week ratio."""
    keys = ["route", "search_date"]
    daily_fares = exact_quantiles(
        filter_usable_offers(offers, *keys),
        keys,
        "price",
        {"min_price": 0, "median_price": 0.5},
    )
    route_window = Window.partitionBy("route").orderBy(unix_date("search_date"))
    return daily_fares.withColumnRenamed("n", "n_offers").withColumns(
        {
            "median_7d": avg("median_price").over(route_window.rangeBetween(-6, 0)),
            "week_ratio": col("median_price")
            / F.max("median_price").over(route_window.rangeBetween(-7, -7)),
        }
    )


def fare_periods(offers: DataFrame) -> DataFrame:
    """Collapse the lowest daily price of each flight and seller into validity intervals (SCD Type 2)."""
    daily_prices = (
        filter_usable_offers(offers, *FLIGHT_LISTING_KEY, "search_date")
        .groupBy(*FLIGHT_LISTING_KEY, "search_date")
        .agg(F.min("price").alias("price"))
    )
    listing_window = Window.partitionBy(*FLIGHT_LISTING_KEY).orderBy("search_date")
    numbered = daily_prices.withColumns(
        {
            "previous_price": lag("price").over(listing_window),
            "day_no": row_number().over(listing_window),
            "n_observed": count("*").over(
                listing_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    # Keep only the first day of each period; its end date and length are derived from the start of the next period.
    return numbered.where(~col("price").eqNullSafe(col("previous_price"))).select(
        *FLIGHT_LISTING_KEY,
        col("search_date").alias("valid_from"),
        lead("search_date").over(listing_window).alias("valid_to"),
        "price",
        "previous_price",
        (
            coalesce(lead("day_no").over(listing_window), col("n_observed") + 1)
            - col("day_no")
        ).alias("n_days"),
    )


def price_leadership(offers: DataFrame, reaction_days: int = 3) -> DataFrame:
    """Count price changes per seller and direction, and how many follow, coincide with or lead a competitor's change.

    Changes in a seller's lowest daily price for a flight are classified by when a competitor changed that flight's price in the
    same direction. In order of precedence: following (up to `reaction_days` earlier), joint (same day), leading (up to
    `reaction_days` later). Competitor changes are detected by comparing total and own counts, which avoids a self-join.
    """
    direction = when(col("price") < col("previous_price"), "cut").otherwise("rise")
    price_changes = (
        fare_periods(offers)
        .where(col("previous_price").isNotNull())
        .withColumn("direction", direction)
    )
    flight_key = [name for name in FLIGHT_LISTING_KEY if name != "seller"]

    def has_competitor_change(start_offset: int, end_offset: int) -> Column:
        window = Window.orderBy(unix_date("valid_from")).rangeBetween(
            start_offset, end_offset
        )
        own_count, total_count = (
            count("*").over(window.partitionBy(*keys, "direction"))
            for keys in (FLIGHT_LISTING_KEY, flight_key)
        )
        return own_count < total_count

    role_offsets = {
        "n_following": (-reaction_days, -1),
        "n_joint": (0, 0),
        "n_leading": (1, reaction_days),
    }
    role = first_matching_case(
        (has_competitor_change(*offsets), name)
        for name, offsets in role_offsets.items()
    )
    return (
        price_changes.withColumn("role", role)
        .groupBy("seller", "direction")
        .agg(
            count("*").alias("n_moves"),
            *(count_if(col("role") == name).alias(name) for name in role_offsets),
        )
    )


def fare_rollup(offers: DataFrame) -> DataFrame:
    """Roll up offers by route, airline and stop type. `depth` is the number of dimensions a row is grouped by."""
    dimensions = ["route", "airline", "stop_type"]
    fare = when(is_valid_fare(col("price")), col("price"))
    # Pre-aggregate by file, because the rollup expands each input row into four grouping sets.
    file_stats = offers.groupBy(*dimensions, "file_name").agg(
        count("*").alias("n_offers"),
        count(fare).alias("n_fares"),
        F.sum(fare).alias("total"),
        F.min(fare).alias("lowest"),
        F.max(fare).alias("highest"),
    )
    summary = file_stats.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("n_offers").alias("n_offers"),
        count_distinct("file_name").alias("n_files"),
        F.min("lowest").alias("min_price"),
        try_divide(F.sum("total"), F.sum("n_fares")).alias("mean_price"),
        F.max("highest").alias("max_price"),
    )
    return summary.select(
        "depth",
        *dimensions,
        "n_offers",
        "n_files",
        "min_price",
        "mean_price",
        "max_price",
    )


def cheapest_round_trips(
    offers: DataFrame, min_stay: int = 1, max_stay: int = 30
) -> DataFrame:
    """Match each one-way fare to the cheapest return from the same search date departing `min_stay` to `max_stay` days later.

    Each leg is exploded into two rows: an outbound on its route and a return on the reverse route. A single
    sliding window then finds the cheapest return, which avoids a range join between outbound and return dates.
    """
    legs = (
        filter_usable_offers(offers, "route", "search_date", "flight_date")
        .where(col("route").rlike(r"\A[A-Z]{6}\z"))
        .groupBy("route", "search_date", "flight_date")
        .agg(F.min("price").alias("price"))
    )
    reverse_route = concat(substring("route", 4, 3), substring("route", 1, 3))
    both_routes = posexplode(array("route", reverse_route)).alias("role", "route")
    exploded_legs = legs.select("search_date", "flight_date", "price", both_routes)
    is_return = col("role") == 1
    route_window = Window.partitionBy("route", "search_date").orderBy(
        unix_date("flight_date")
    )
    stay_window = route_window.rangeBetween(min_stay, max_stay)
    matched = exploded_legs.withColumn(
        "back", F.min(when(is_return, struct("price", "flight_date"))).over(stay_window)
    )
    return matched.where(~is_return & col("back").isNotNull()).select(
        "route",
        "search_date",
        "flight_date",
        col("price").alias("outbound_price"),
        col("back.flight_date").alias("return_date"),
        col("back.price").alias("return_price"),
        (col("price") + col("back.price")).alias("total_price"),
    )
