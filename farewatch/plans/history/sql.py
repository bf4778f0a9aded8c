"""DuckDB SQL versions of the reports on the master tables."""

from farewatch.plans.sql import (
    IS_MONITORED,
    OFFER_SELECT_LIST,
    ROUTE_FROM_FILE_NAME,
    filled,
    not_null,
    run_time,
)
from farewatch.rules import MONITORED_ROUTES
from farewatch.schemas import OFFER_COLUMNS, OFFER_TEXT_COLUMNS

LAST_ROW_PER_FILE_AND_SELLER = """
SELECT * FROM offer_history QUALIFY row_id = max(row_id) OVER (PARTITION BY file_name, seller)
"""

SORTED_OFFERS = """
SELECT row_id,
    row_number() OVER (
        ORDER BY route NULLS LAST, flight_date NULLS LAST, if(isnan(price), NULL, price) NULLS LAST, row_id
    ) AS position,
    route, flight_date, price, seller
FROM offer_history
"""

CURRENT_OFFERS = """
SELECT * FROM offer_history QUALIFY run_id = max(run_id) OVER (PARTITION BY file_name, search_date, time_1)
"""

REEXTRACTION_DIFF = f"""
WITH priced AS (FROM offer_history WHERE isfinite(price) AND {not_null("file_name", "seller")}),
files AS (
    SELECT file_name, runs[-2] AS old_run, runs[-1] AS new_run
    FROM (SELECT file_name, list_sort(list(DISTINCT run_id)) AS runs FROM priced GROUP BY file_name)
    WHERE len(runs) > 1
), sellers AS (
    SELECT file_name, seller, old_run, new_run,
        min(price) FILTER (run_id = old_run) AS old_price, min(price) FILTER (run_id = new_run) AS new_price
    FROM priced JOIN files USING (file_name) GROUP BY ALL
)
SELECT *, CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END AS change
FROM sellers WHERE old_price IS DISTINCT FROM new_price
"""

TOTALS_BY_FILE = """
SELECT file_name, count(*) AS n_rows, coalesce(sum(price) FILTER (isfinite(price)), 0) AS total_price
FROM offer_history GROUP BY file_name
"""

TOP_CATEGORY_COUNTS = " UNION ALL ".join(f"""(
    SELECT '{name}' AS column_name,
        (row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST))::INTEGER AS position,
        {name} AS category, count(*) AS n_rows
    FROM offer_history GROUP BY {name} QUALIFY position <= 15
    )""" for name in OFFER_TEXT_COLUMNS)

TOP_CATEGORY_SUMS = " UNION ALL ".join(
    f"""(
    SELECT '{name}' AS column_name, '{measure}' AS measure_name,
        (row_number() OVER (ORDER BY total DESC, category NULLS LAST))::INTEGER AS position, category, total
    FROM (
        SELECT {name} AS category, round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total
        FROM (SELECT {name}, {measure}::DOUBLE AS amount FROM offer_history) GROUP BY {name}
    )
    QUALIFY position <= 30
    )"""
    for name in ("file_name", "airline", "stop_type", "seller", "route")
    for measure in ("price", "advance_days", "price_rank")
)

RUN_AUDIT = f"""
SELECT run_id, count(*) AS n_rows,
    count(*) FILTER (NOT ({filled(*OFFER_COLUMNS)}) OR isnan(price)) AS n_incomplete,
    count(*) FILTER ({" OR ".join(f"{name} <> upper({name})" for name in OFFER_TEXT_COLUMNS)}) AS n_not_upper,
    count(*) FILTER (advance_days <> flight_date - search_date) AS n_wrong_advance,
    count(*) FILTER (upper(route) <> {ROUTE_FROM_FILE_NAME}) AS n_wrong_route,
    count(*) FILTER (copy_no > 1) AS n_repeated
FROM (SELECT *, row_number() OVER (PARTITION BY {OFFER_SELECT_LIST} ORDER BY row_id) AS copy_no FROM offer_history)
GROUP BY run_id
"""

PRICE_OUTLIERS = """
SELECT row_id, file_name, seller, price, median_price,
    CASE WHEN price > 5 * median_price THEN 'high' WHEN price * 5 < median_price THEN 'low' END AS direction
FROM (
    SELECT *, median(price) OVER search AS median_price, count(*) OVER search AS n_offers
    FROM offer_history WHERE isfinite(price) AND file_name IS NOT NULL
    WINDOW search AS (PARTITION BY run_id, file_name)
)
WHERE n_offers >= 3 AND median_price > 0 AND direction IS NOT NULL
"""

RUN_METRICS = f"""
SELECT run_id, strftime(timezone('UTC', {run_time("run_id")}), '%Y-%m-%dT%H:%M:%SZ') AS run_utc,
    coalesce(offers.n, 0) AS n_offers, coalesce(errors.n, 0) AS n_errors, coalesce(monitored, 0) AS n_published,
    (sum(coalesce(monitored, 0)) OVER (ORDER BY run_id))::BIGINT AS n_snapshot
FROM (
    SELECT run_id, count(*) AS n, count(*) FILTER ({IS_MONITORED}) AS monitored FROM offer_history GROUP BY 1
) AS offers
FULL JOIN (SELECT run_id, count(*) AS n FROM error_history GROUP BY 1) AS errors USING (run_id)
"""

ERROR_RATE_BY_ROUTE = f"""
WITH failures AS (
    SELECT run_id, file_name, true AS failed, bool_or(error_code = 'ERRO ANTIBOT') AS blocked
    FROM error_history GROUP BY run_id, file_name
), successes AS (SELECT DISTINCT run_id, file_name, true AS offered FROM offer_history)
SELECT {ROUTE_FROM_FILE_NAME} AS route, run_id[1:10] AS run_day, count(*) AS n_attempts, count(failed) AS n_failed,
    count(*) FILTER (blocked) AS n_antibot, count(*) FILTER (offered IS NULL) AS n_lost,
    count(failed) / count(*) AS failure_rate
FROM failures FULL JOIN successes USING (run_id, file_name)
WHERE file_name IS NOT NULL GROUP BY route, run_day
"""

OPEN_FAILURES = f"""
SELECT file_name, {ROUTE_FROM_FILE_NAME} AS route, last_good_run, min(run_id) AS failing_since, max(run_id) AS last_run,
    count(DISTINCT run_id) AS n_failed_runs, first(error_code ORDER BY run_id DESC, error_code NULLS LAST) AS error_code
FROM (
    SELECT *, (SELECT max(run_id) FROM offer_history WHERE file_name = errors.file_name) AS last_good_run
    FROM error_history AS errors WHERE file_name IS NOT NULL
)
WHERE coalesce(run_id > last_good_run, true) GROUP BY file_name, last_good_run
"""

SELLER_PRESENCE_DRIFT = f"""
WITH seen AS (
    SELECT DISTINCT search_date, run_id, file_name, seller FROM offer_history
    WHERE {not_null("search_date", "file_name", "seller")}
), days AS (SELECT search_date, count(DISTINCT (run_id, file_name)) AS n FROM seen GROUP BY ALL),
present AS (SELECT search_date, seller, count(*) AS n FROM seen GROUP BY ALL),
totals AS (
    SELECT today.search_date, today.n AS n_searches, sum(past.n) AS n_earlier
    FROM days AS today JOIN days AS past ON today.search_date - past.search_date BETWEEN 1 AND 14 GROUP BY ALL
), baselines AS (
    SELECT totals.search_date, seller, n_searches, sum(past.n) / max(n_earlier) * max(n_searches) AS expected
    FROM totals JOIN present AS past ON totals.search_date - past.search_date BETWEEN 1 AND 14 GROUP BY ALL
)
SELECT search_date, seller, n_searches, coalesce(n, 0) AS n_present, expected,
    (n_present - expected) / sqrt(expected) AS sigmas, sigmas < -4 AND n_present < expected / 2 AS is_dropout
FROM baselines LEFT JOIN present USING (search_date, seller)
"""

MONITORING_GAPS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(search_date), max(search_date), INTERVAL 1 DAY))::DATE AS day FROM offer_history
), missed AS (
    SELECT unnest({list(MONITORED_ROUTES)}) AS route, day FROM calendar
    EXCEPT SELECT upper(route), search_date FROM offer_history
)
SELECT route, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS n_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY route ORDER BY day))::INTEGER AS stretch FROM missed)
GROUP BY route, stretch
"""
