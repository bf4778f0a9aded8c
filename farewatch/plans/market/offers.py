"""Base views of the offer history shared by the market reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farewatch.functions.columns import all_of
from farewatch.functions.prices import is_valid_fare
from farewatch.schemas import SEARCH_KEY


def filter_usable_offers(offers: DataFrame, *required_columns: str) -> DataFrame:
    """Return offers with a finite, positive price and no nulls in the required columns."""
    return offers.where(
        is_valid_fare(col("price"))
        & all_of(col(name).isNotNull() for name in required_columns)
    )


def min_price_per_seller(offers: DataFrame) -> DataFrame:
    """Return each seller's lowest `price` in each search.

    The result has at most one row per search and seller, regardless of how many offers a search has.
    """
    return (
        filter_usable_offers(offers, "file_name", "seller")
        .groupBy(*SEARCH_KEY, "seller")
        .agg(F.min("price").alias("price"))
    )
