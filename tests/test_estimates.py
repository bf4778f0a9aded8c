"""Check approximate and model-based queries against error bounds and invariants on sample and edge-case tables."""

import numpy as np
import pandas as pd
import pytest

from farewatch.plans.extract.queries import (
    discover_failure_pages,
    new_sellers_impact,
    proposed_error_rules,
)
from farewatch.plans.extract.sql import (
    CAPTURE_OUTCOMES,
    OFFERS_BY_PATH,
    SUGGESTED_SELLERS,
)
from farewatch.plans.market import queries as market
from farewatch.plans.market.sql import SELLER_HEAD_TO_HEAD
from farewatch.plans.models import queries as models
from farewatch.plans.sql import IS_VALID_FARE, not_null
from tests.support import assert_rows, collect_rows, run_sql, get_sample_tables_dir

HOLDOUT_DATE = pd.Timestamp("2025-11-20").date()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, odd_tables) -> str:
    return (
        odd_tables if request.param == "odd" else get_sample_tables_dir(request.param)
    )


def fares(tables_dir: str, *required_columns: str) -> pd.DataFrame:
    return run_sql(
        f"FROM offer_history WHERE {IS_VALID_FARE} AND {not_null(*required_columns)}",
        tables_dir,
    ).to_pandas()


def test_price_quantiles(spark, tables):
    sorted_prices = {
        key: np.sort(prices)
        for key, prices in fares(tables, "route", "airline")
        .groupby(["route", "airline"])
        .price
    }
    result = collect_rows(market.approx_price_quantiles(spark, tables))
    assert {row[:2]: row[2] for row in result} == {
        key: len(prices) for key, prices in sorted_prices.items()
    }
    for route, airline, n, *estimates in result:
        for percentile, estimate in zip((10, 50, 90, 99), estimates):
            low, high = (
                np.clip(
                    [(percentile - 1) * n // 100, -(-(percentile + 1) * n // 100)], 1, n
                )
                - 1
            )
            assert (
                sorted_prices[route, airline][low]
                <= estimate
                <= sorted_prices[route, airline][high]
            )


def test_distinct_coverage(spark, tables):
    sql = f"""
    SELECT route, period, count(*), count(DISTINCT file_name),
        count(DISTINCT (flight_date, airline, time_2)) FILTER ({not_null("flight_date", "airline", "time_2")})
    FROM (SELECT *, unnest([strftime(search_date, '%Y-%m'), 'all']) AS period FROM offer_history)
    WHERE {not_null("route", "search_date")} GROUP BY ALL
    """
    exact_rows = sorted(collect_rows(run_sql(sql, tables)))
    approx_rows = sorted(collect_rows(market.approx_distinct_coverage(spark, tables)))
    for exact, approx in zip(exact_rows, approx_rows, strict=True):
        assert exact[:3] == approx[:3] and approx[3:] == pytest.approx(
            exact[3:], rel=0.05
        )


def test_frequent_trips(spark, tables):
    keys_not_null = not_null("route", "flight_date")
    sql = f"SELECT route, flight_date, count(*) FROM offer_history WHERE {keys_not_null} GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in collect_rows(run_sql(sql, tables))}
    approx_counts = {
        row[:2]: row[2]
        for row in collect_rows(market.approx_frequent_trips(spark, tables))
    }
    total = sum(exact_counts.values())
    assert all(
        trip in approx_counts
        for trip, count in exact_counts.items()
        if count > 0.002 * total
    )
    assert all(
        exact_counts[trip] >= 0.001 * total >= abs(count - exact_counts[trip])
        for trip, count in approx_counts.items()
    )


def test_seller_strength(spark, tables):
    result = models.seller_strength(spark, tables).toPandas().set_index("seller")
    wins = pd.DataFrame(0.0, result.index, result.index)
    for a, b, _, a_cheaper, b_cheaper, ties, _ in collect_rows(
        run_sql(SELLER_HEAD_TO_HEAD, tables)
    ):
        wins.loc[a, b], wins.loc[b, a] = a_cheaper + ties / 2, b_cheaper + ties / 2
    wins = wins.to_numpy()
    strength = result.strength.to_numpy()
    assert (result.wins == wins.sum(axis=1)).all() and (
        result.n_games == (wins + wins.T).sum(axis=1)
    ).all()
    expected_wins = (
        (wins + wins.T + 1) * strength[:, None] / (strength[:, None] + strength)
    ).sum(axis=1)
    assert np.allclose(
        expected_wins, (wins + 0.5).sum(axis=1), rtol=1e-11, atol=0
    ) and np.isclose(strength.sum(), 1)


def test_seller_price_index(spark, tables):
    result = (
        models.seller_price_index(spark, tables)
        .toPandas()
        .set_index("seller")
        .sort_index()
    )
    seller_effects = np.log(result.price_index / 100)
    search_keys = ["run_id", "file_name"]
    min_prices = (
        fares(tables, "file_name", "seller")
        .groupby([*search_keys, "seller"], as_index=False)
        .price.min()
    )
    min_prices = min_prices[
        min_prices.groupby(search_keys).price.transform("size") > 1
    ].assign(rest=lambda df: np.log(df.price) - df.seller.map(seller_effects))
    residuals = (
        min_prices.rest - min_prices.groupby(search_keys).rest.transform("mean")
    ).groupby(min_prices.seller)
    assert (residuals.size() == result.n_searches).all() and np.allclose(
        residuals.sum(), seller_effects, rtol=0, atol=1e-8
    )


def test_fare_model(spark, tables):
    offers = fares(tables, "route", "flight_date", "search_date")
    training = offers[offers.search_date < HOLDOUT_DATE]
    holdout = offers[offers.search_date >= HOLDOUT_DATE]
    scored = holdout.merge(
        models.fare_model(spark, tables).toPandas(),
        "outer",
        ["row_id", "price"],
        validate="1:1",
    )
    assert (
        len(scored) == len(holdout)
        and np.isfinite(np.log(scored.predicted_price)).all()
    )
    baseline = scored.route.map(training.groupby("route").price.median()).fillna(
        training.price.median()
    )
    model_error, baseline_error = (
        np.log(prediction / scored.price).abs().median()
        for prediction in (scored.predicted_price, baseline)
    )
    assert len(training) < 20_000 or model_error <= 0.9 * baseline_error


@pytest.mark.parametrize(
    "tables, has_enough_to_learn",
    [("sf0.1", True), ("odd", False)],
    indirect=["tables"],
)
def test_fare_drop_forecast(spark, tables, has_enough_to_learn):
    sql = f"""
    SELECT route, flight_date, search_date, min(price) AS fare, lead(min(price)) OVER trip < min(price) AS dropped,
        lead(search_date) OVER trip < DATE '{HOLDOUT_DATE}' AS is_training
    FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("route", "flight_date", "search_date")}
    GROUP BY route, flight_date, search_date WINDOW trip AS (PARTITION BY route, flight_date ORDER BY search_date)
    """
    daily_fares = collect_rows(run_sql(sql, tables))
    result = collect_rows(models.fare_drop_forecast(spark, tables))
    assert_rows(
        [row[:5] for row in result],
        [row[:5] for row in daily_fares if row[2] >= HOLDOUT_DATE],
    )
    assert all(0 <= row[5] <= 1 for row in result)
    if has_enough_to_learn:
        training_labels = [row[4] for row in daily_fares if row[5]]
        labels, probabilities = np.array(
            [row[4:] for row in result if row[4] is not None], float
        ).T
        assert np.mean((probabilities - labels) ** 2) <= 0.95 * np.mean(
            (np.mean(training_labels) - labels) ** 2
        )


def test_route_clusters(spark, tables):
    offers = fares(tables, "route", "advance_days").query("advance_days >= 0")
    means = (
        np.log(offers.price)
        .groupby([offers.route, np.digitize(offers.advance_days, [7, 21, 45])])
        .mean()
        .unstack()
        .dropna()
    )
    result = (
        models.route_curve_clusters(spark, tables)
        .toPandas()
        .set_index("route")
        .sort_index()
    )
    profiles = result.drop(columns="cluster").to_numpy()
    centroids = result.groupby("cluster").mean()
    assert list(result.index) == list(means.index) and np.allclose(
        profiles, means.sub(means.mean(axis=1), axis=0)
    )
    distances = np.linalg.norm(profiles[:, None] - centroids.to_numpy(), axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == result.cluster).all()
    )


def test_each_unclassified_capture_has_exactly_one_group(spark, tables):
    unclassified = run_sql(
        f"SELECT path, outcome FROM ({CAPTURE_OUTCOMES}) WHERE n_offers + n_errors = 0",
        tables,
    )
    groups_df = discover_failure_pages(spark, tables).where("page_group IS NOT NULL")
    assert_rows(groups_df.select("path", "outcome"), collect_rows(unclassified))


def test_each_proposed_rule_matches_at_least_its_reported_capture_count(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    unclassified_join = f"SEMI JOIN (FROM ({CAPTURE_OUTCOMES}) WHERE n_offers + n_errors = 0) USING (path)"
    pages_df = spark.createDataFrame(
        run_sql(
            f"SELECT lower(pages[1]) AS page FROM captures {unclassified_join}",
            tables_dir,
        )
    )
    proposals = collect_rows(
        proposed_error_rules(spark, tables_dir), "proposed_rule", "n_captures"
    )
    assert proposals and all(
        pages_df.where(pages_df.page.rlike(f"(?U){rule}")).count() >= n > 0
        for rule, n in proposals
    )


def test_new_sellers_impact_matches_before_and_after_extractions(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    totals_sql = f"SELECT seller, count(*), count(*) FILTER (price_rank = 1) FROM ({OFFERS_BY_PATH}) GROUP BY seller"
    new_sellers_sql = (
        f"SELECT candidate AS seller FROM ({SUGGESTED_SELLERS}) WHERE plausible"
    )
    all_sellers_cte = f"WITH more AS MATERIALIZED (FROM seller_names UNION ALL BY NAME {new_sellers_sql})"
    after = run_sql(
        f"{all_sellers_cte} FROM (WITH seller_names AS (FROM more) FROM ({totals_sql}))",
        tables_dir,
    )
    impact_df = spark.createDataFrame(new_sellers_impact(spark, tables_dir).toArrow())
    before = run_sql(totals_sql, tables_dir)
    assert_rows(
        impact_df.where("n_before > 0").select("seller", "n_before", "n_first_before"),
        collect_rows(before),
    )
    assert_rows(
        impact_df.where("n_after > 0").select("seller", "n_after", "n_first_after"),
        collect_rows(after),
    )
    assert impact_df.where("n_before = 0").count() > 0
    assert impact_df.where(
        "n_after <> n_before + n_gained - n_lost OR seller LIKE 'MALA%'"
    ).isEmpty()
