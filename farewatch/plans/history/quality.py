"""Data quality checks that verify stored offers against the extraction invariants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    upper,
    when,
)

from farewatch.functions.columns import any_of
from farewatch.functions.dates import advance_days
from farewatch.functions.files import route_of
from farewatch.functions.prices import is_finite
from farewatch.operators.conform import has_required_values
from farewatch.operators.quantiles import exact_quantiles
from farewatch.operators.skew import LookupTable, find_hot_keys, join_skew_aware
from farewatch.schemas import OFFER_COLUMNS, OFFER_TEXT_COLUMNS, SEARCH_KEY
from farewatch.sources.workspace import materialize


def audit_runs(offers: DataFrame) -> DataFrame:
    """Count each run's rows that are incomplete, not uppercase, incorrectly derived, or duplicates of earlier rows."""
    violation_conditions = {
        "n_incomplete": ~has_required_values(offers.schema, OFFER_COLUMNS),
        "n_not_upper": any_of(col(name) != upper(name) for name in OFFER_TEXT_COLUMNS),
        "n_wrong_advance": col("advance_days")
        != advance_days(col("flight_date"), col("search_date")),
        "n_wrong_route": upper("route") != route_of(col("file_name")),
    }
    violation_counts_df = offers.groupBy("run_id").agg(
        count("*").alias("n_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        )
    )
    # Duplicates are all rows minus first occurrences. Counting the latter avoids a window over each duplicate group.
    first_seen_counts_df = (
        offers.groupBy(*OFFER_COLUMNS)
        .agg(min_by("run_id", "row_id").alias("run_id"))
        .groupBy("run_id")
        .count()
    )
    n_duplicates = col("n_rows") - coalesce("count", lit(0))
    return violation_counts_df.join(first_seen_counts_df, "run_id", "left").select(
        *violation_counts_df.columns, n_duplicates.alias("n_repeated")
    )


def price_outliers(
    offers: DataFrame, factor: float = 5.0, min_offers: int = 3
) -> DataFrame:
    """Return offers priced more than `factor` times above or below their search's median, likely from misparsed digits.

    A search can only contain an outlier if its max/min price ratio exceeds `factor`. A cheap aggregation
    finds those few searches first, so exact medians are computed only for them.
    """
    price = col("price")
    median = col("median_price")
    priced_df = offers.where(is_finite(price) & col("file_name").isNotNull()).select(
        "row_id", *SEARCH_KEY, "seller", price
    )
    has_wide_range = (count("*") >= min_offers) & (F.max(price) > F.min(price) * factor)
    wide_range_keys_df = (
        priced_df.groupBy(*SEARCH_KEY)
        .agg(has_wide_range.alias("is_wide"))
        .where("is_wide")
        .select(*SEARCH_KEY)
    )
    candidates_df = materialize(
        LookupTable(wide_range_keys_df, SEARCH_KEY).join(priced_df, "left_semi"),
        "suspect-offers",
    )

    hot_keys = find_hot_keys(candidates_df, SEARCH_KEY)
    medians_df = exact_quantiles(
        candidates_df, SEARCH_KEY, "price", {"median_price": 0.5}, hot=hot_keys
    ).where(median > 0)
    direction = (
        when(price > median * factor, "high")
        .when(price * factor < median, "low")
        .alias("direction")
    )
    joined_df = join_skew_aware(candidates_df, medians_df, SEARCH_KEY, hot=hot_keys)
    return joined_df.select(
        "row_id", "file_name", "seller", price, median, direction
    ).dropna(subset="direction")
