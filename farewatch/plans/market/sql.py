"""Reference DuckDB SQL for the exact market reports. Favors readability, using self-joins and full-partition windows."""

from farewatch.plans.sql import IS_VALID_FARE, not_null

_FLIGHT_LISTING_KEY = "route, flight_date, airline, time_2, seller"

BEST_OFFER_PER_SEARCH = f"""
WITH offers AS (FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("file_name", "seller")}),
best AS (FROM offers QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY price, row_id) = 1)
SELECT run_id, file_name, best.route, best.flight_date, best.seller AS best_seller, best.price AS best_price,
    min(offers.price) FILTER (offers.seller <> best.seller) AS next_price, count(DISTINCT offers.seller) AS n_sellers
FROM best JOIN offers USING (run_id, file_name) GROUP BY ALL
"""

SELLER_RANK_SHARE = f"""
WITH entries AS (
    SELECT run_id, file_name, route, seller, min(price) AS price, min(price_rank) AS rank
    FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("file_name", "route", "seller")} GROUP BY ALL
), searches AS (SELECT run_id, file_name, route, min(price) AS best FROM entries GROUP BY ALL),
routes AS (SELECT route, count(*) AS n_route_searches FROM searches GROUP BY route)
SELECT route, seller, count(*) AS n_searches, count(*) / max(n_route_searches) AS presence,
    count(*) FILTER (rank = 1) AS n_first, count(*) FILTER (rank = 2) AS n_second,
    count(*) FILTER (rank = 3) AS n_third, avg(price / best) AS mean_price_ratio
FROM entries JOIN searches USING (run_id, file_name, route) JOIN routes USING (route)
GROUP BY route, seller
"""

SELLER_HEAD_TO_HEAD = f"""
WITH entries AS (
    SELECT run_id, file_name, seller, min(price) AS price
    FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("file_name", "seller")} GROUP BY ALL
)
SELECT a.seller AS seller_a, b.seller AS seller_b, count(*) AS n_searches,
    count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (a.price > b.price) AS b_cheaper,
    count(*) FILTER (a.price = b.price) AS n_ties, exp(avg(ln(a.price / b.price))) AS price_ratio
FROM entries AS a JOIN entries AS b USING (run_id, file_name)
WHERE a.seller < b.seller GROUP BY ALL
"""

AIRLINE_VS_AGENCIES = f"""
WITH searches AS (
    SELECT run_id, file_name, route, airline, min(price) FILTER (seller = airline) AS direct,
        min(price) FILTER (seller <> airline AND is_agency) AS agency
    FROM (
        SELECT run_id, file_name, upper(route) AS route, upper(airline) AS airline, upper(seller) AS seller, price,
            upper(seller) IN (SELECT upper(seller) FROM seller_names WHERE airline_priority IS NULL) AS is_agency
        FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("file_name", "route", "airline", "seller")}
    )
    GROUP BY ALL
)
SELECT route, airline, count(*) AS n_searches, count(*) FILTER (agency < direct) AS n_undercut,
    count(*) FILTER (agency = direct) AS n_equal, median(agency / direct) AS median_ratio
FROM searches WHERE {not_null("direct", "agency")} GROUP BY ALL
"""

ADVANCE_PURCHASE_CURVE = f"""
SELECT route, advance_days, count(*) AS n_searches, min(fare) AS min_fare, quantile_cont(fare, 0.25) AS p25_fare,
    quantile_cont(fare, 0.5) AS median_fare, quantile_cont(fare, 0.75) AS p75_fare
FROM (
    SELECT run_id, file_name, route, advance_days, min(price) AS fare
    FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("file_name", "route")} AND advance_days >= 0 GROUP BY ALL
)
GROUP BY route, advance_days
"""

DAILY_ROUTE_FARES = f"""
WITH days AS (
    SELECT route, search_date, count(*) AS n_offers, min(price) AS min_price, median(price) AS median_price
    FROM offer_history WHERE {IS_VALID_FARE} AND {not_null("route", "search_date")} GROUP BY ALL
)
SELECT today.*, avg(past.median_price) FILTER (today.search_date - past.search_date < 7) AS median_7d,
    max(today.median_price / past.median_price) FILTER (today.search_date - past.search_date = 7) AS week_ratio
FROM days AS today JOIN days AS past
    ON today.route = past.route AND today.search_date - past.search_date BETWEEN 0 AND 7
GROUP BY ALL
"""

FARE_PERIODS = f"""
WITH days AS (
    SELECT {_FLIGHT_LISTING_KEY}, search_date, min(price) AS price FROM offer_history
    WHERE {IS_VALID_FARE} AND {not_null(*_FLIGHT_LISTING_KEY.split(", "), "search_date")} GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY {_FLIGHT_LISTING_KEY} ORDER BY search_date)
        - row_number() OVER (PARTITION BY {_FLIGHT_LISTING_KEY}, price ORDER BY search_date) AS island
    FROM days
), periods AS (
    SELECT {_FLIGHT_LISTING_KEY}, price, island, min(search_date) AS valid_from, count(*) AS n_days FROM islands GROUP BY ALL
)
SELECT {_FLIGHT_LISTING_KEY}, valid_from, lead(valid_from) OVER listing AS valid_to, price,
    lag(price) OVER listing AS previous_price, n_days
FROM periods WINDOW listing AS (PARTITION BY {_FLIGHT_LISTING_KEY} ORDER BY valid_from)
"""

PRICE_LEADERSHIP = f"""
WITH moves AS (
    SELECT *, if(price < previous_price, 'cut', 'rise') AS direction FROM ({FARE_PERIODS})
    WHERE previous_price IS NOT NULL
), timed AS (
    SELECT route, flight_date, airline, time_2, own.seller, own.valid_from, direction,
        min(other.valid_from - own.valid_from) FILTER (other.seller <> own.seller) AS first_rival
    FROM moves AS own JOIN moves AS other USING (route, flight_date, airline, time_2, direction)
    WHERE abs(other.valid_from - own.valid_from) <= 3 GROUP BY ALL
)
SELECT seller, direction, count(*) AS n_moves, count(*) FILTER (first_rival < 0) AS n_following,
    count(*) FILTER (first_rival = 0) AS n_joint, count(*) FILTER (first_rival > 0) AS n_leading
FROM timed GROUP BY ALL
"""

FARE_ROLLUP = f"""
SELECT (3 - grouping(route) - grouping(airline) - grouping(stop_type))::INTEGER AS depth, route, airline, stop_type,
    count(*) AS n_offers, count(DISTINCT file_name) AS n_files,
    min(fare) AS min_price, avg(fare) AS mean_price, max(fare) AS max_price
FROM (SELECT *, CASE WHEN {IS_VALID_FARE} THEN price END AS fare FROM offer_history)
GROUP BY ROLLUP (route, airline, stop_type) HAVING count(*) > 0
"""

CHEAPEST_ROUND_TRIPS = f"""
WITH legs AS (
    SELECT route, search_date, flight_date, min(price) AS price FROM offer_history
    WHERE {IS_VALID_FARE} AND {not_null("search_date", "flight_date")} AND regexp_full_match(route, '[A-Z]{{6}}') GROUP BY ALL
)
SELECT there.route, there.search_date, there.flight_date, there.price AS outbound_price,
    back.flight_date AS return_date, back.price AS return_price, there.price + back.price AS total_price
FROM legs AS there JOIN legs AS back
    ON back.route = there.route[4:6] || there.route[1:3] AND back.search_date = there.search_date
    AND back.flight_date - there.flight_date BETWEEN 1 AND 30
QUALIFY row_number() OVER (
    PARTITION BY there.route, there.search_date, there.flight_date ORDER BY back.price, back.flight_date
) = 1
"""
