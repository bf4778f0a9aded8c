"""Detect what the extraction rules miss: duplicate captures and unlisted sellers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    get,
    inline,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from farewatch.functions import lines
from farewatch.functions.columns import record
from farewatch.functions.prices import CURRENCY
from farewatch.functions.text import normalize_name
from farewatch.operators.skew import join_skew_aware
from farewatch.plans.extract.parsing import with_lines
from farewatch.rules import DEFAULT_RULES, Rules
from farewatch.sources.workspace import materialize


def find_duplicate_captures(captures: DataFrame) -> DataFrame:
    """Return (path, original_path, n_copies) for each capture whose pages are identical to another capture's.

    The original is the earliest copy. A SHA-256 digest is shuffled instead of the full text.
    """
    pages = transform("pages", lambda page: coalesce(page, lit("")))
    digest = unhex(sha2(to_json(pages), 256)).alias("digest")
    non_empty_df = captures.where(exists("pages", lambda page: page != ""))
    digests_df = materialize(
        non_empty_df.select("path", "modified_at", digest), "digests"
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min(struct("modified_at", "path"))["path"].alias("original_path"),
        count("*").alias("n_copies"),
    )
    duplicates_df = join_skew_aware(
        digests_df, groups_df.where(col("n_copies") > 1), ["digest"]
    )
    return duplicates_df.select("path", "original_path", "n_copies")


def find_unmatched_prices(
    captures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each price with no matching seller, along with a `candidate` seller name.

    The candidate is the text before the price on the same line, falling back to the previous line. `lowest` and
    `highest` are the minimum and maximum prices of listed sellers in the same capture.
    """

    def build_candidate_struct(price: Column) -> Column:
        line_prefix = normalize_name(
            substring_index(get("lines", price["line_no"] - 1), CURRENCY, 1)
        )
        candidate = when(line_prefix != "", line_prefix).otherwise(
            normalize_name(get("lines", price["line_no"] - 2))
        )
        return record(candidate=candidate, price=price["price"])

    prices_df = with_lines(captures, rules).withColumn(
        "prices", lines.assign_prices_to_sellers(col("lines"), rules.sellers)
    )
    matched_prices = F.filter("prices", lambda price: price["seller"] != "")["price"]
    unmatched_prices = transform(
        F.filter("prices", lambda price: price["seller"] == ""), build_candidate_struct
    )
    bounds = array_min(matched_prices).alias("lowest"), array_max(matched_prices).alias(
        "highest"
    )
    return prices_df.select("path", *bounds, inline(unmatched_prices)).where(
        col("candidate").isNotNull()
    )


def unlisted_seller_candidates(
    captures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the unmatched prices and captures for each candidate seller name."""
    capture_counts_df = (
        find_unmatched_prices(captures, rules).groupBy("candidate", "path").count()
    )
    return capture_counts_df.groupBy("candidate").agg(
        F.sum("count").alias("n_prices"),
        count("*").alias("n_captures"),
        F.min("path").alias("example_path"),
    )
