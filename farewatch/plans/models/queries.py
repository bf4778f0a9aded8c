"""Entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farewatch.plans.defaults import HOLDOUT_FROM
from farewatch.plans.models import curves, forecasts, ratings
from farewatch.sources.journal import Journal
from farewatch.sources.tables import read_offers
from farewatch.sources.workspace import new_work_folder


def seller_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a competitiveness rating for each seller.

    A raw win rate would overrate sellers that only face weak competitors.
    """
    return ratings.seller_strength(read_offers(spark, tables_dir))


def seller_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a like-for-like price index for each seller.

    A raw mean price would mostly reflect which routes and dates a seller serves.
    """
    return ratings.seller_price_index(read_offers(spark, tables_dir))


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the price of each held-out offer. Model and baseline error metrics are logged and stored.

    An offer far below its predicted price is a bargain.
    """
    scored = forecasts.predict_fares(read_offers(spark, tables_dir), HOLDOUT_FROM)
    journal = Journal(spark, new_work_folder(spark, "models"))
    return forecasts.record(
        journal, "expected_fares", scored, forecasts.fare_errors
    ).drop("baseline_price")


def fare_drop_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability of a fare drop at each held-out trip's next search. Error metrics are logged and stored.

    A high probability suggests waiting before buying.
    """
    scored = forecasts.predict_drops(read_offers(spark, tables_dir), HOLDOUT_FROM)
    journal = Journal(spark, new_work_folder(spark, "models"))
    return forecasts.record(journal, "fare_drops", scored, forecasts.drop_errors).drop(
        "baseline_probability"
    )


def route_curve_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each route's fare profile and cluster assignment.

    Routes in the same cluster can share a recommendation on when to book.
    """
    return curves.cluster_routes(read_offers(spark, tables_dir))
