"""Seller price comparison reports.

Every report first reduces a search to one row per seller with a partial aggregation, so the size of
subsequent window partitions is bounded by the number of sellers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lead,
    row_number,
    struct,
    upper,
    when,
)

from farewatch.operators.contests import compute_pairwise_totals
from farewatch.operators.quantiles import exact_quantiles
from farewatch.plans.market.offers import min_price_per_seller, filter_usable_offers
from farewatch.rules import collect_seller_names
from farewatch.schemas import SEARCH_KEY


def best_offer_per_search(offers: DataFrame) -> DataFrame:
    """Return each search's cheapest offer and the lowest price from any other seller. Ties go to the lowest `row_id`."""
    cheapest_offer = F.min(struct("price", "row_id", "route", "flight_date")).alias(
        "offer"
    )
    seller_offers = (
        filter_usable_offers(offers, "file_name", "seller")
        .groupBy(*SEARCH_KEY, "seller")
        .agg(cheapest_offer)
    )
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy(
        "offer.price", "offer.row_id"
    )
    ranked = seller_offers.select(
        *SEARCH_KEY,
        "offer.route",
        "offer.flight_date",
        col("seller").alias("best_seller"),
        col("offer.price").alias("best_price"),
        lead("offer.price").over(search_window).alias("next_price"),
        count("*")
        .over(
            search_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("n_sellers"),
        row_number().over(search_window).alias("place"),
    )
    return ranked.where(col("place") == 1).drop("place")


def seller_rank_share(offers: DataFrame) -> DataFrame:
    """Compute each seller's share of searches, top-three rank counts and mean ratio to the best price, per route."""
    seller_prices = (
        filter_usable_offers(offers, "file_name", "route", "seller")
        .groupBy(*SEARCH_KEY, "route", "seller")
        .agg(F.min("price").alias("price"), F.min("price_rank").alias("rank"))
    )
    search_window = Window.partitionBy(*SEARCH_KEY, "route")
    # Flag exactly one seller per search so that distinct searches per route can be counted in the same pass.
    with_ratios = seller_prices.withColumns(
        {
            "ratio": col("price") / F.min("price").over(search_window),
            "stands_for_search": col("seller") == F.min("seller").over(search_window),
        }
    )
    rank_columns = {"n_first": 1, "n_second": 2, "n_third": 3}
    seller_stats = with_ratios.groupBy("route", "seller").agg(
        count("*").alias("n_searches"),
        count_if("stands_for_search").alias("n_stood_for"),
        *(
            count_if(col("rank") == rank).alias(name)
            for name, rank in rank_columns.items()
        ),
        avg("ratio").alias("mean_price_ratio"),
    )
    presence = col("n_searches") / F.sum("n_stood_for").over(
        Window.partitionBy("route")
    )
    return seller_stats.select(
        "route",
        "seller",
        "n_searches",
        presence.alias("presence"),
        *rank_columns,
        "mean_price_ratio",
    )


def pairwise_seller_totals(offers: DataFrame) -> DataFrame:
    """Apply `compute_pairwise_totals` to sellers, comparing their lowest prices within each search."""
    return compute_pairwise_totals(
        min_price_per_seller(offers), SEARCH_KEY, "seller", "price"
    )


def seller_head_to_head(offers: DataFrame) -> DataFrame:
    """For each pair of sellers with shared searches, count how often each was cheaper and compute the geometric mean price ratio."""
    return (
        pairwise_seller_totals(offers)
        .where(col("a") != col("b"))
        .select(
            col("a").alias("seller_a"),
            col("b").alias("seller_b"),
            col("n_met").alias("n_searches"),
            col("a_lower").alias("a_cheaper"),
            (col("n_met") - col("a_lower") - col("n_ties")).alias("b_cheaper"),
            "n_ties",
            exp(col("log_ratio") / col("n_met")).alias("price_ratio"),
        )
    )


def airline_vs_agencies(offers: DataFrame, seller_names: DataFrame) -> DataFrame:
    """Compute how often the cheapest agency undercuts the direct price, and the median price ratio, per route and airline."""
    agencies = sorted(
        {
            row.seller.upper()
            for row in collect_seller_names(seller_names)
            if row.airline_priority is None
        }
    )
    normalized = filter_usable_offers(
        offers, "file_name", "route", "airline", "seller"
    ).withColumns({name: upper(name) for name in ("route", "airline", "seller")})
    is_direct = col("seller") == col("airline")
    price = col("price")
    ratio = F.min(when(~is_direct & col("seller").isin(agencies), price)) / F.min(
        when(is_direct, price)
    )
    search_ratios = (
        normalized.groupBy(*SEARCH_KEY, "route", "airline")
        .agg(ratio.alias("ratio"))
        .where(col("ratio").isNotNull())
    )
    count_conditions = {"n_undercut": col("ratio") < 1, "n_equal": col("ratio") == 1}
    summary = exact_quantiles(
        search_ratios,
        ["route", "airline"],
        "ratio",
        {"median_ratio": 0.5},
        count_conditions,
    )
    return summary.select(
        "route",
        "airline",
        col("n").alias("n_searches"),
        *count_conditions,
        "median_ratio",
    )
