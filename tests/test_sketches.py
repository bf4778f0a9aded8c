"""Compare approximate reports with exact results, using enough synthetic offers to exceed the sketches' capacity."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from farewatch.plans.market.sketches import (
    PERCENTILES,
    coverage,
    coverage_sketches,
    frequent_trips,
    price_percentiles,
)
from farewatch.schemas import OFFER_HISTORY_SCHEMA
from tests.odd_tables import make_edge_case_offers
from tests.prints import make_df
from tests.support import collect_rows


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = Random(11)
    bulk_rows = [
        {
            "row_id": row_id,
            "route": "GRU REC",
            "airline": "GOL",
            "time_2": "06:00",
            "file_name": f"{rng.randrange(25_000)}.PDF",
            "search_date": date(2025, 9, 1) + timedelta(rng.randrange(90)),
            "flight_date": date(1960, 1, 1)
            + timedelta(
                rng.randrange(30_000) if row_id % 2 else int(rng.expovariate(0.02))
            ),
            "price": rng.lognormvariate(6, 1),
        }
        for row_id in range(60_000)
    ]
    sparse_row = {"row_id": 0, "route": "NAMELESS", "search_date": date(2025, 9, 1)}
    return [
        dict.fromkeys(OFFER_HISTORY_SCHEMA.names) | row
        for row in [*bulk_rows, *make_edge_case_offers(rng, 500), sparse_row]
    ]


@pytest.fixture(scope="module")
def offers(spark, rows):
    return make_df(spark, rows, OFFER_HISTORY_SCHEMA)


def test_percentile_rank_error_is_within_one_percent(offers, rows):
    prices_by_group = defaultdict(list)
    for row in rows:
        if (
            None not in (row["route"], row["airline"], row["price"])
            and 0 < row["price"] < math.inf
        ):
            prices_by_group[row["route"], row["airline"]].append(row["price"])
    result = collect_rows(price_percentiles(offers))
    assert {row[:2]: row[2] for row in result} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for route, airline, n, *estimates in result:
        prices = sorted(prices_by_group[route, airline])
        for q, estimate in zip(PERCENTILES.values(), estimates):
            assert (
                prices[max(1, math.floor((q - 0.01) * n)) - 1]
                <= estimate
                <= prices[min(n, math.ceil((q + 0.01) * n)) - 1]
            )


def test_merged_sketches_deduplicate_files_across_batches(offers, rows):
    counts = Counter()
    files = defaultdict(set)
    flights = defaultdict(set)
    for row in (row for row in rows if None not in (row["route"], row["search_date"])):
        for key in (
            (row["route"], f"{row['search_date']:%Y-%m}"),
            (row["route"], "all"),
        ):
            counts[key] += 1
            files[key].add((row["file_name"],))
            flights[key].add((row["flight_date"], row["airline"], row["time_2"]))
    sketch_dfs = [
        coverage_sketches(offers.where(condition))
        for condition in ("row_id < 30000", "row_id >= 30000")
    ]
    result = collect_rows(coverage(sketch_dfs[0].union(sketch_dfs[1])))
    assert {row[:2]: row[2] for row in result} == counts
    for route, period, _, *estimates in result:
        for estimate, distinct_values in zip(estimates, (files, flights)):
            exact_count = sum(
                None not in item for item in distinct_values[route, period]
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_frequent_trips_include_all_heavy_hitters_and_exclude_rare_trips(offers, rows):
    exact = Counter(
        (row["route"], row["flight_date"])
        for row in rows
        if None not in (row["route"], row["flight_date"])
    )
    total = exact.total()
    result = collect_rows(frequent_trips(offers))
    estimates = {
        (route, flight_date): estimate for route, flight_date, estimate in result
    }
    assert len(exact) > 10_000 and len(estimates) == len(result)
    assert all(
        trip in estimates for trip, count in exact.items() if count > 0.002 * total
    )
    assert all(
        exact[trip] >= 0.001 * total >= abs(estimate - exact[trip])
        for trip, estimate in estimates.items()
    )
    assert frequent_trips(offers.where("route IS NULL")).isEmpty()
