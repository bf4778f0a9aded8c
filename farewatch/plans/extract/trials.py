"""Backtest rule changes on historical captures before deploying them.

Seller names match as substrings, so a new seller can take prices from a listed one as well as recover unmatched prices.
Both rule sets are applied to each capture within the same row, so only the aggregates are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    substring_index,
    transform,
    upper,
)

from farewatch.functions.columns import record
from farewatch.functions.text import build_longest_match_pattern, normalize_name
from farewatch.plans.extract.blind_spots import find_unmatched_prices
from farewatch.plans.extract.findings import parse_and_validate
from farewatch.rules import MAX_SELLER_NAMES, Rules

# A candidate seller name: letters, optionally with digits, dots, ampersands and hyphens, but no other punctuation.
_SELLER_NAME_PATTERN = r"\A(?=.*\p{L}{2})[\p{L}\p{M}0-9.&-]+\z"


def suggest_sellers(
    captures: DataFrame,
    rules: Rules,
    min_captures: int = 2,
    max_price_ratio: float = 2.0,
) -> DataFrame:
    """Return the candidate seller names that precede unmatched prices, each with a `plausible` flag.

    A price is fare-like if it is within a factor of `max_price_ratio` of the listed sellers' price range in the same
    capture, which rules out baggage fees and instalments. `n_compared` counts the captures where this comparison is
    possible, and `n_fare_like` those where all of the candidate's prices pass. A candidate is plausible if
    `n_fare_like` is at least `min_captures` and at least 80% of `n_compared`.
    """
    is_fare_like = col("price").between(
        col("lowest") / max_price_ratio, col("highest") * max_price_ratio
    )
    candidates_df = find_unmatched_prices(captures, rules).where(
        col("candidate").rlike(_SELLER_NAME_PATTERN)
    )
    per_capture_df = candidates_df.groupBy("candidate", "path").agg(
        bool_and(is_fare_like).alias("fare_like")
    )
    counts_df = per_capture_df.groupBy("candidate").agg(
        count("*").alias("n_captures"),
        count("fare_like").alias("n_compared"),
        count_if("fare_like").alias("n_fare_like"),
    )
    is_plausible = (col("n_fare_like") >= min_captures) & (
        5 * col("n_fare_like") >= 4 * col("n_compared")
    )
    return counts_df.withColumn("plausible", is_plausible)


def collect_plausible_sellers(captures: DataFrame, rules: Rules) -> list[str]:
    """Collect the plausible seller names for manual review. Raise ValueError if they exceed `MAX_SELLER_NAMES`."""
    plausible_df = suggest_sellers(captures, rules).where("plausible")
    rows = plausible_df.select("candidate").limit(MAX_SELLER_NAMES + 1).collect()
    if len(rows) > MAX_SELLER_NAMES:
        raise ValueError(f"Over {MAX_SELLER_NAMES} texts look like sellers")
    return sorted(name for (name,) in rows)


def filter_captures_mentioning(
    captures: DataFrame, sellers: Iterable[str]
) -> DataFrame:
    """Return the captures that mention any of `sellers`. Adding or removing those sellers affects no other capture."""
    return captures.where(
        normalize_name(array_join("pages", "")).rlike(
            build_longest_match_pattern(sellers)
        )
    )


def rule_change_impact(
    captures: DataFrame, current_rules: Rules, proposed_rules: Rules
) -> DataFrame:
    """Count each seller's valid and rank-1 offers under both rule sets, and the offers it would gain and lose."""
    baseline_df = parse_and_validate(
        captures.select("file_name", "pages", col("pages").alias("same_pages")),
        current_rules,
    )
    reparse_input_df = baseline_df.select(
        "file_name", col("same_pages").alias("pages"), col("accepted").alias("before")
    )
    before, after = col("before"), col("accepted")
    sellers_by_measure = {
        "n_before": before["seller"],
        "n_after": after["seller"],
        "n_gained": _sellers_of_unmatched_offers(after, before),
        "n_lost": _sellers_of_unmatched_offers(before, after),
        "n_first_before": _cheapest_sellers(before),
        "n_first_after": _cheapest_sellers(after),
    }
    measure_structs = array(
        *(
            record(measure=lit(name), sellers=sellers)
            for name, sellers in sellers_by_measure.items()
        )
    )
    exploded_df = (
        parse_and_validate(reparse_input_df, proposed_rules)
        .select(inline(measure_structs))
        .select("measure", explode("sellers").alias("seller"))
    )
    count_exprs = (
        count_if(col("measure") == name).alias(name) for name in sellers_by_measure
    )
    return exploded_df.groupBy(upper("seller").alias("seller")).agg(*count_exprs)


def _cheapest_sellers(offers: Column) -> Column:
    return F.filter(offers, lambda offer: offer["price_rank"] == 1)["seller"]


def _sellers_of_unmatched_offers(offers: Column, other_offers: Column) -> Column:
    """Return the seller of each offer missing from `other_offers`. Uses string keys, which Spark hashes, unlike structs."""

    def to_offer_keys(offer_array: Column) -> Column:
        return transform(
            offer_array, lambda offer: concat_ws(" ", offer["line_no"], offer["seller"])
        )

    return transform(
        array_except(to_offer_keys(offers), to_offer_keys(other_offers)),
        lambda key: substring_index(key, " ", -1),
    )
