"""Market reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farewatch.plans.market import fares, sellers, sketches
from farewatch.sources.tables import read_offers, read_table
from farewatch.sources.workspace import new_work_folder, write_and_read


def best_offer_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cheapest seller in each search, with its price and the next-best price.

    The gap between the two is how much more the seller could have charged while remaining the cheapest.
    """
    return sellers.best_offer_per_search(read_offers(spark, tables_dir))


def seller_rank_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return seller ranking statistics for each route.

    Shows how often each seller is listed, how often it ranks in the top three, and its markup over the best price.
    """
    return sellers.seller_rank_share(read_offers(spark, tables_dir))


def seller_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare prices for each pair of sellers that appear in the same search.

    Only shared searches count, so a seller does not look cheap merely for serving cheap routes.
    """
    return sellers.seller_head_to_head(read_offers(spark, tables_dir))


def airline_vs_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare agency prices with each airline's direct price.

    Shows the routes on which agencies undercut the airline's own site.
    """
    return sellers.airline_vs_agencies(
        read_offers(spark, tables_dir), read_table(spark, tables_dir, "seller_names")
    )


def advance_purchase_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of the lowest fare by route and days before departure.

    The curve indicates how early to book, and the quartiles show how much fares vary around it.
    """
    return fares.advance_purchase_curve(read_offers(spark, tables_dir))


def daily_route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily fare trend for each route.

    The 7-day moving average and week-over-week ratio remove day-of-week seasonality to expose the underlying trend.
    """
    return fares.daily_route_fares(read_offers(spark, tables_dir))


def fare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validity interval of each price.

    Most prices are unchanged from the previous day, so this represents the same price history in far fewer rows.
    """
    return fares.fare_periods(read_offers(spark, tables_dir))


def price_leadership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which sellers cut or raise a flight's price first and which follow.

    Changes by price leaders are an early indicator of how other sellers' fares will move.
    """
    return fares.price_leadership(read_offers(spark, tables_dir))


def fare_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate offers by route, airline and stop type, with subtotals and a grand total.

    Distinct file counts are non-additive, so a dashboard cannot sum them and every level is precomputed here.
    """
    return fares.fare_rollup(read_offers(spark, tables_dir))


def cheapest_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the cheapest return flight for each outbound fare.

    The scrapers only search one-way fares, but most travellers need a round trip.
    """
    return fares.cheapest_round_trips(read_offers(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate price percentiles per route and airline.

    This takes a single scan and no sort, so it is cheap enough to recompute after every run.
    """
    return sketches.price_percentiles(read_offers(spark, tables_dir))


def approx_distinct_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per route and month, then estimate distinct file and flight counts from them.

    Sketches are mergeable, so totals for any range of months can be computed without rescanning the offers.
    """
    stored_sketches = write_and_read(
        sketches.coverage_sketches(read_offers(spark, tables_dir)),
        new_work_folder(spark, "coverage"),
    )
    return sketches.coverage(stored_sketches)


def approx_frequent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most frequent combinations of route and flight date.

    Shows where the scrapers concentrate their searches. Memory use does not grow with the number of trips.
    """
    return sketches.frequent_trips(read_offers(spark, tables_dir))
