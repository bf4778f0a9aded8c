"""Test that the monitoring reports detect events injected into a synthetic history."""

from datetime import date, timedelta

from farewatch.plans.history.monitoring import open_failures, seller_presence_drift
from farewatch.plans.market.fares import price_leadership
from farewatch.schemas import ERROR_HISTORY_SCHEMA, OFFER_HISTORY_SCHEMA
from tests.prints import make_df
from tests.support import assert_rows


def day(offset: int) -> date:
    return date(2025, 9, 1) + timedelta(days=offset)


def test_only_failures_after_latest_offers_are_open(spark):
    offer_rows = [("A_1", "r2"), ("B_1", "r3"), (None, "r9")]
    error_rows = [
        ("A_1", "r1", "x"),
        ("A_1", "r3", "x"),
        ("A_1", "r4", "z"),
        ("A_1", "r4", "y"),
        ("A_1", "r4", "y"),
    ]
    error_rows += [("B_1", "r3", "x"), ("c.pdf", "r1", None), (None, "r1", "x")]
    offers_df = make_df(
        spark,
        [dict(zip(("file_name", "run_id"), row)) for row in offer_rows],
        OFFER_HISTORY_SCHEMA,
    )
    errors_df = make_df(
        spark,
        [dict(zip(("file_name", "run_id", "error_code"), row)) for row in error_rows],
        ERROR_HISTORY_SCHEMA,
    )
    expected = [
        ("A_1", "A", "r2", "r3", "r4", 2, "y"),
        ("c.pdf", "C", None, "r1", "r1", 1, None),
    ]
    assert_rows(open_failures(offers_df, errors_df), expected)


def test_presence_drift_flags_missing_seller_but_not_low_volume_day(spark):
    searches_by_day = {
        0: (40, ["GOL", "CVC"]),
        1: (2, ["GOL", "CVC", "CVC"]),
        3: (25, ["GOL", None]),
        40: (30, ["TAP"]),
    }
    offers = [
        {
            "search_date": day(offset),
            "run_id": "r",
            "file_name": str(search_id),
            "seller": seller,
        }
        for offset, (n_searches, sellers) in searches_by_day.items()
        for search_id in range(n_searches)
        for seller in sellers
    ]
    low_volume_rows = [
        (day(1), seller, 2, 2, 2.0, 0.0, False) for seller in ("GOL", "CVC")
    ]
    dropout_day_rows = [
        (day(3), "GOL", 25, 25, 25.0, 0.0, False),
        (day(3), "CVC", 25, 0, 25.0, -5.0, True),
    ]
    assert_rows(
        seller_presence_drift(make_df(spark, offers, OFFER_HISTORY_SCHEMA)),
        low_volume_rows + dropout_day_rows,
    )


def test_first_mover_leads_same_direction_price_changes_within_window(spark):
    price_changes = {
        "FIRST": (1, 90),
        "SOON": (4, 95),
        "LATE": (8, 80),
        "UP": (2, 110),
        "ALSO_UP": (2, 120),
        "STILL": (2, 100),
    }
    flight = {
        "route": "GRUREC",
        "flight_date": day(30),
        "airline": "GOL",
        "time_2": "06:00",
    }
    offers = [
        flight | {"seller": seller, "search_date": day(offset), "price": float(price)}
        for seller, change in price_changes.items()
        for offset, price in ((0, 100), change, (3, "nan"))
    ]
    cuts = [
        ("FIRST", "cut", 1, 0, 0, 1),
        ("SOON", "cut", 1, 1, 0, 0),
        ("LATE", "cut", 1, 0, 0, 0),
    ]
    rises = [(seller, "rise", 1, 0, 1, 0) for seller in ("UP", "ALSO_UP")]
    assert_rows(
        price_leadership(make_df(spark, offers, OFFER_HISTORY_SCHEMA)), cuts + rises
    )
