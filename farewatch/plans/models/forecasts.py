"""Forecasting models, trained on searches before a cutoff date and evaluated on searches from that date onward."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    exp,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    percentile,
    percentile_approx,
    rint,
    upper,
    xxhash64,
)

from farewatch.functions.dates import advance_days
from farewatch.operators.skew import LookupTable
from farewatch.plans.market.offers import filter_usable_offers
from farewatch.schemas import TRIP
from farewatch.sources.journal import Journal
from farewatch.sources.workspace import materialize

log = logging.getLogger(__name__)

_ITERATIONS = 15
# Ridge penalty, expressed as a pseudo-count of baseline-priced offers per category.
_PRIOR_OFFERS = 3
# Histogram bin width for training log prices, about 1% of the price.
_PRICE_STEP = 0.01


def predict_fares(offers: DataFrame, holdout_from: date) -> DataFrame:
    """Return (row_id, price, predicted_price, baseline_price) for each offer searched on or after `holdout_from`.

    The baseline is the route's median training price. A ridge regression predicts a multiplier on it
    from airline, stops, seller, weekday and lead time. Categorical features are hashed, so null and
    unseen values need no vocabulary. Training aggregates the history in one scan into a price
    histogram per feature combination, so the cost of the fit plateaus as the history grows.
    """
    feature_exprs = {
        **{name: upper(name) for name in ("airline", "stop_type", "seller")},
        "weekday": dayofweek("flight_date"),
        "lead": _lead_time_bucket(steps_per_doubling=2),
        "route_lead": xxhash64(
            "route", floor(_lead_time_bucket(steps_per_doubling=2) / 3)
        ),
    }
    feature_cols = ["route", *feature_exprs]
    is_training = col("search_date") < lit(holdout_from)
    features_df = filter_usable_offers(offers, *TRIP, "search_date").withColumns(
        feature_exprs
    )

    price_bin = (rint(F.log("price") / _PRICE_STEP) * _PRICE_STEP).alias("level")
    histogram = materialize(
        features_df.where(is_training).groupBy(*feature_cols, price_bin).count(),
        "fare-histogram",
    )
    medians = histogram.rollup("route").agg(
        percentile("level", 0.5, col("count")).alias("median")
    )
    medians = LookupTable(medians, ["route"])
    global_row = medians.table.where(col("route").isNull()).first()
    if global_row is None:
        log.warning(
            "No offer was searched before %s, so every prediction is a placeholder of 1",
            holdout_from,
        )
        placeholders = dict.fromkeys(["predicted_price", "baseline_price"], lit(1.0))
        return features_df.select("row_id", "price").withColumns(placeholders)

    # Clip outliers so that misparsed prices, which are off by 100x, do not bias the fit.
    markup = F.sum(
        _clip_log_ratio(col("level") - col("median")) * col("count")
    ) / F.sum("count")
    grouped = medians.join(histogram).groupBy(*feature_cols)
    model = _fit_markups(
        grouped.agg(markup.alias("label"), F.sum("count").alias("n")), feature_cols
    )

    holdout_df = features_df.where(~is_training).select(
        "row_id", "price", *feature_cols
    )
    scored = model.transform(medians.join(holdout_df, "left"))
    baseline = exp(coalesce("median", lit(global_row["median"])))
    predicted = baseline * exp(_clip_log_ratio(col("prediction")))
    return scored.select(
        "row_id",
        "price",
        predicted.alias("predicted_price"),
        baseline.alias("baseline_price"),
    )


def fare_errors(scored: DataFrame) -> DataFrame:
    """Compute the median absolute log error of `predict_fares` and its baseline."""

    def median_abs_log_error(prediction_col: str) -> Column:
        return _approx_median(F.abs(F.log(col(prediction_col) / col("price"))))

    return scored.agg(
        count("*").alias("n_judged"),
        median_abs_log_error("predicted_price").alias("model_error"),
        median_abs_log_error("baseline_price").alias("baseline_error"),
    )


def predict_drops(offers: DataFrame, holdout_from: date) -> DataFrame:
    """Predict the probability that a trip's lowest fare drops at the next search.

    Returns one row per trip and search date on or after `holdout_from`, with the day's `fare`, whether it
    `dropped`, the `drop_probability`, and the `baseline_probability` (the drop rate in the training set).
    A logistic regression models mean reversion in fares. To avoid leakage, its features use only the
    current day, the trip's earlier days and the training period.
    """
    trip_days = materialize(_build_trip_day_features(offers), "trip-days")
    cutoff = lit(holdout_from)
    is_training = col("next_search") < cutoff
    label = col("dropped").cast("double").alias("label")
    (drop_rate,) = trip_days.where(is_training).agg(avg(label)).first()

    by_route = trip_days.where(col("search_date") < cutoff).groupBy("route")
    route_stats = by_route.agg(
        _approx_median(F.log("fare")).alias("usual_level"),
        avg("breadth").alias("usual_breadth"),
    )
    feature_exprs = {
        "above_usual": _clip_log_ratio(F.log("fare") - col("usual_level")),
        "broader_than_usual": coalesce(col("breadth") - col("usual_breadth"), lit(0.0)),
        **{f"weekday_{day}": dayofweek("flight_date") == day for day in range(2, 8)},
        **{f"lead_{bucket}": col("lead") >= bucket for bucket in range(2, 7)},
    }
    assembler = VectorAssembler(
        inputCols=["above_previous", "above_earlier", *feature_exprs],
        outputCol="features",
    )
    features_df = assembler.transform(
        LookupTable(route_stats, ["route"])
        .join(trip_days, "left")
        .withColumns(feature_exprs)
    )

    scored = features_df.where(col("search_date") >= cutoff)
    probability = baseline = lit(0.5 if drop_rate is None else drop_rate)
    if drop_rate is not None and 0 < drop_rate < 1:
        training_df = materialize(
            features_df.where(is_training).select("features", label), "drop-training"
        )
        scored = (
            LogisticRegression(regParam=0.001, maxIter=_ITERATIONS)
            .fit(training_df)
            .transform(scored)
        )
        probability = vector_to_array(col("probability"))[1]
    probability_cols = probability.alias("drop_probability"), baseline.alias(
        "baseline_probability"
    )
    return scored.select(*TRIP, "search_date", "fare", "dropped", *probability_cols)


def drop_errors(scored: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of `predict_drops` and its baseline over labeled rows."""

    def mean_squared_error(prediction_col: str) -> Column:
        return avg((col(prediction_col) - col("dropped").cast("double")) ** 2)

    return scored.agg(
        count("dropped").alias("n_judged"),
        mean_squared_error("drop_probability").alias("model_error"),
        mean_squared_error("baseline_probability").alias("baseline_error"),
    )


def record(
    journal: Journal,
    name: str,
    scored: DataFrame,
    errors: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Commit predictions with their error metrics, log the metrics, and return the stored predictions."""
    with journal.begin(name) as draft:
        stored_df = draft.overwrite(name, scored)
        metrics = draft.overwrite(f"{name}_errors", errors(stored_df)).first()
    log.info("%s on held-out searches: %s", name, metrics.asDict())
    return stored_df


def _fit_markups(training_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    training_df = materialize(training_df, "fare-cells")
    (n_offers,) = training_df.agg(F.sum("n")).first()
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        numFeatures=2**15,
        outputCol="features",
    )
    ridge = LinearRegression(
        weightCol="n",
        regParam=_PRIOR_OFFERS / n_offers,
        standardization=False,
        solver="l-bfgs",
        maxIter=_ITERATIONS,
    )
    return Pipeline(stages=[hasher, ridge]).fit(training_df)


def _build_trip_day_features(offers: DataFrame) -> DataFrame:
    """Return one row per trip and search date with its lowest fare, lag features and `dropped` label."""
    log_fare = F.log("fare")
    trip_window = Window.partitionBy(*TRIP).orderBy("search_date")
    preceding_window = trip_window.rowsBetween(Window.unboundedPreceding, -1)
    by_trip_day = filter_usable_offers(offers, *TRIP, "search_date").groupBy(
        *TRIP, "search_date"
    )
    return by_trip_day.agg(
        F.min("price").alias("fare"), F.log(count("*")).alias("breadth")
    ).withColumns(
        {
            "dropped": lead("fare").over(trip_window) < col("fare"),
            "next_search": lead("search_date").over(trip_window),
            "above_previous": _clip_log_ratio(
                log_fare - lag(log_fare).over(trip_window)
            ),
            "above_earlier": _clip_log_ratio(
                log_fare - avg(log_fare).over(preceding_window)
            ),
            "lead": _lead_time_bucket(steps_per_doubling=1),
        }
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, accuracy=1000)


def _lead_time_bucket(steps_per_doubling: int) -> Column:
    """Bucket the days from search to flight on a log scale, since fares change most just before departure."""
    days = greatest(advance_days(col("flight_date"), col("search_date")), lit(0))
    return floor(log2(days + 1) * steps_per_doubling)


def _clip_log_ratio(log_ratio: Column) -> Column:
    return least(greatest(coalesce(log_ratio, lit(0.0)), lit(-1.0)), lit(1.0))
