"""Test the fitted models against their defining equations and on held-out synthetic offers."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from random import Random

import numpy as np
import pytest

from farewatch.plans.models.curves import cluster_routes
from farewatch.plans.models.forecasts import (
    drop_errors,
    fare_errors,
    predict_drops,
    predict_fares,
    record,
)
from farewatch.plans.models.ratings import seller_price_index, seller_strength
from farewatch.schemas import OFFER_HISTORY_SCHEMA
from farewatch.sources.journal import Journal
from tests.odd_tables import make_edge_case_offers
from tests.prints import make_df
from tests.support import assert_rows, collect_rows

HOLDOUT_DATE = date(2025, 11, 20)


def make_search_offers(name: str, **prices: float) -> list[dict]:
    return [
        {"run_id": "r", "file_name": name, "seller": seller, "price": float(price)}
        for seller, price in prices.items()
    ]


# Edge-case rows, plus an undefeated seller with a single competitor and a seller with no competitors.
COMPETING_OFFERS = make_edge_case_offers(Random(1), 400) + make_search_offers(
    "alone", HERMIT=1
)
COMPETING_OFFERS += [
    row
    for i in range(300)
    for row in make_search_offers(f"apart {i}", WINNER=1, LOSER=2)
]


def lowest_prices(offers: list[dict]) -> list[dict[str, float]]:
    searches = defaultdict(dict)
    for row in offers:
        if (
            None not in (row["file_name"], row["seller"], row["price"])
            and 0 < row["price"] < math.inf
        ):
            prices = searches[row["run_id"], row["file_name"]]
            prices[row["seller"]] = min(
                row["price"], prices.get(row["seller"], math.inf)
            )
    return [prices for prices in searches.values() if len(prices) > 1]


def market(rng: Random) -> list[dict]:
    """Generate offers priced by route, seller and advance days, with daily noise and rare 100x outliers."""
    rows = []
    for route, base_price in {"GRUREC": 900, "CGHGIG": 300, "BELGRU": 1500}.items():
        for flight_date in (
            HOLDOUT_DATE + timedelta(days) for days in range(-10, 30, 2)
        ):
            for advance_days in range(0, 40, 2):
                daily_price = (
                    base_price
                    * (1.5 - 0.15 * math.log1p(advance_days))
                    * rng.lognormvariate(0, 0.08)
                )
                for seller, markup in {"GOL": 0.8, "TAP": 1.3, None: 1.0}.items():
                    price = daily_price * markup * (100 if rng.random() < 0.01 else 1)
                    trip = {
                        "route": route,
                        "flight_date": flight_date,
                        "search_date": flight_date - timedelta(advance_days),
                    }
                    rows.append(
                        trip | {"row_id": len(rows), "seller": seller, "price": price}
                    )
    return rows


def test_seller_strength_satisfies_bradley_terry_equations(spark):
    games, wins = Counter(), Counter()
    for prices in lowest_prices(COMPETING_OFFERS):
        for seller, rival in permutations(prices, 2):
            games[seller, rival] += 1
            wins[seller] += (prices[seller] < prices[rival]) + (
                prices[seller] == prices[rival]
            ) / 2

    result = collect_rows(
        seller_strength(make_df(spark, COMPETING_OFFERS, OFFER_HISTORY_SCHEMA))
    )
    strength = {seller: value for seller, _, _, value in result}
    assert strength.keys() == wins.keys() and sum(strength.values()) == pytest.approx(1)
    for seller, n_games, n_wins, value in result:
        assert (n_games, n_wins) == (
            sum(games[seller, rival] for rival in strength),
            wins[seller],
        )
        expected = sum(
            (games[seller, rival] + 1) * value / (value + strength[rival])
            for rival in strength
            if rival != seller
        )
        assert n_wins + (len(strength) - 1) / 2 == pytest.approx(expected, rel=1e-10)


def test_price_index_matches_penalised_least_squares_fit(spark):
    searches = lowest_prices(COMPETING_OFFERS)
    search_counts = Counter(seller for prices in searches for seller in prices)
    sellers = list(search_counts)
    one_hot = np.eye(len(sellers) + len(searches))
    equations = [(one_hot[index], 0.0) for index in range(len(sellers))]
    for search_index, prices in enumerate(searches, len(sellers)):
        equations += [
            (one_hot[sellers.index(name)] + one_hot[search_index], math.log(price))
            for name, price in prices.items()
        ]
    effects = np.linalg.lstsq(*map(np.array, zip(*equations)))[0]
    expected = [
        (seller, search_counts[seller], 100 * math.exp(effect))
        for seller, effect in zip(sellers, effects)
    ]
    assert_rows(
        seller_price_index(make_df(spark, COMPETING_OFFERS, OFFER_HISTORY_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("rating", [seller_strength, seller_price_index])
def test_ratings_are_empty_without_competing_sellers(spark, rating):
    assert rating(
        make_df(
            spark,
            make_search_offers("1", A=1) + make_search_offers("2", A=3),
            OFFER_HISTORY_SCHEMA,
        )
    ).isEmpty()


def test_seller_strength_scales_to_thousands_of_sellers(spark):
    rng = Random(6)
    sellers = [f"{i:04d}" for i in range(3000)]
    rows = [
        row
        for search_id in range(6000)
        for row in make_search_offers(
            str(search_id),
            **{s: 1 + int(s) + 3000 * rng.random() for s in rng.sample(sellers, 4)},
        )
    ]
    result = sorted(
        collect_rows(seller_strength(make_df(spark, rows, OFFER_HISTORY_SCHEMA)))
    )
    seller_index, (wins, strength) = {
        row[0]: i for i, row in enumerate(result)
    }, np.array([row[2:] for row in result]).T
    games = 1 - np.eye(len(result))
    for prices in lowest_prices(rows):
        for seller, rival in permutations(prices, 2):
            games[seller_index[seller], seller_index[rival]] += 1
    expected = (games * strength[:, None] / (strength[:, None] + strength)).sum(axis=1)
    assert len(result) > 2900 and np.allclose(
        expected, wins + (len(result) - 1) / 2, rtol=1e-10, atol=0
    )


def test_fare_model_beats_route_median_without_data_leakage(spark, tmp_path):
    unseen_offer = {
        "row_id": -1,
        "route": "NEW",
        "seller": "NEW",
        "flight_date": date(2020, 1, 1),
        "search_date": HOLDOUT_DATE,
    }
    rows = [*market(Random(2)), unseen_offer | {"price": 1.0}]
    journal = Journal(spark, tmp_path)
    scored_df = record(
        journal,
        "fares",
        predict_fares(make_df(spark, rows, OFFER_HISTORY_SCHEMA), HOLDOUT_DATE),
        fare_errors,
    )

    errors = spark.read.parquet(journal.latest("fares_errors")).first()
    assert errors.n_judged == sum(row["search_date"] >= HOLDOUT_DATE for row in rows)
    assert errors.model_error < 0.5 * errors.baseline_error
    predictions = collect_rows(scored_df, "row_id", "predicted_price")
    assert all(0 < price < math.inf for _, price in predictions)
    perturbed_rows = [
        row | {"price": 7.0} if row["search_date"] >= HOLDOUT_DATE else row
        for row in rows
    ]
    rescored_df = predict_fares(
        make_df(spark, perturbed_rows, OFFER_HISTORY_SCHEMA), HOLDOUT_DATE
    )
    assert_rows(
        rescored_df.select("row_id", "predicted_price"), predictions, tolerance=1e-6
    )


def test_drop_forecast_beats_base_rate_without_data_leakage(spark):
    offers_df = make_df(spark, market(Random(3)), OFFER_HISTORY_SCHEMA)
    scored_df = predict_drops(offers_df, HOLDOUT_DATE)
    errors = drop_errors(scored_df).first()
    assert errors.model_error < 0.85 * errors.baseline_error

    daily_rows = sorted(collect_rows(scored_df))
    for row, next_row in zip(daily_rows, [*daily_rows[1:], (None, None)]):
        assert (
            row[4] == (next_row[3] < row[3] if next_row[:2] == row[:2] else None)
            and 0 <= row[5] <= 1
        )
    cutoff_filter = f"search_date <= '{HOLDOUT_DATE + timedelta(4)}'"
    rescored_df = predict_drops(offers_df.where(cutoff_filter), HOLDOUT_DATE).drop(
        "dropped"
    )
    assert_rows(
        rescored_df,
        collect_rows(scored_df.where(cutoff_filter).drop("dropped")),
        tolerance=1e-6,
    )


def test_forecasts_return_defaults_without_training_rows(spark):
    offers_df = make_df(spark, market(Random(4))[:6], OFFER_HISTORY_SCHEMA)
    assert (
        collect_rows(predict_fares(offers_df, date(2000, 1, 1)), "predicted_price")
        == [(1.0,)] * 6
    )
    assert (
        collect_rows(predict_drops(offers_df, date(2000, 1, 1)), "drop_probability")
        == [(0.5,)] * 2
    )


def test_routes_cluster_by_curve_shape_regardless_of_price_level(spark):
    rng = Random(5)
    shapes = {
        "flat": [0, 0, 0, 0],
        "falling": [0.6, 0.2, -0.2, -0.6],
        "rising": [-0.6, 0, 0, 0.6],
        "dip": [0.4, -0.4] * 2,
    }
    curves = {
        f"{name} {n}": [x + rng.gauss(0, 0.02) for x in shape]
        for name, shape in shapes.items()
        for n in range(5)
    }
    rows = [
        {
            "route": route,
            "advance_days": advance_days,
            "price": (100 + 50 * route_index) * math.exp(log_offset),
        }
        for route_index, (route, curve) in enumerate(curves.items())
        for log_offset, band in zip(curve, [(0, 6), (7, 20), (21, 44), (45, 400)])
        for advance_days in band
    ]
    rows += [
        {"route": "flat 0", "advance_days": -1, "price": 1e6},
        {"route": "partial", "advance_days": 3, "price": 1.0},
    ]
    offers_df = make_df(spark, rows, OFFER_HISTORY_SCHEMA)

    result = collect_rows(cluster_routes(offers_df))
    assert_rows(
        [row[:5] for row in result],
        [
            (route, *(curve - np.mean(curve)).tolist())
            for route, curve in curves.items()
        ],
    )
    assignments = {(route.split()[0], cluster) for route, *_, cluster in result}
    assert len(assignments) == 4 and {cluster for _, cluster in assignments} == {
        0,
        1,
        2,
        3,
    }
    assert sorted(
        collect_rows(
            cluster_routes(offers_df.where("route IN ('dip 0', 'dip 1')")), "cluster"
        )
    ) == [(0,), (1,)]
    assert collect_rows(
        cluster_routes(offers_df.where("route = 'dip 0'")), "cluster"
    ) == [(0,)]
