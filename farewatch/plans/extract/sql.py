"""Extraction in DuckDB SQL, using one row per line and window functions where the Spark code uses arrays."""

from farewatch.functions.first_page import MONTHS
from farewatch.plans.sql import (
    OFFER_SELECT_LIST,
    ROUTE_FROM_FILE_NAME,
    WHITESPACE_CHARS,
    filled,
)
from farewatch.rules import BLOCKED_PAGE_RULES, DEFAULT_RULES, LANDING_PAGE_RULES
from farewatch.schemas import OFFER_COLUMNS

_SPACE = f"[{WHITESPACE_CHARS}]"
_PAGE_RULES = ", ".join(
    f"('{kind}', {priority}, '(?i){pattern}', '{code}')".replace(r"\s", _SPACE)
    for kind, rules in (
        ("blocked", BLOCKED_PAGE_RULES),
        ("landing", LANDING_PAGE_RULES),
    )
    for priority, (pattern, code) in enumerate(rules)
)

CAPTURE_LINES = rf"""
WITH texts AS (
    SELECT path, array_to_string([coalesce(page, '') FOR page IN pages], chr(10)) AS text FROM captures
), split AS (
    SELECT path, regexp_split_to_array(
        regexp_replace(text, '([0-9])\n([0-9])', '\1\2', 'g'), '[\n-\r\x1c-\x1e\x{{85}}\x{{2028}}\x{{2029}}]'
    ) AS parts
    FROM texts
), stripped AS (
    SELECT path, place, regexp_replace(part, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS line
    FROM (SELECT path, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM split)
)
SELECT path, (row_number() OVER capture)::INTEGER AS line_no, line
FROM stripped WHERE line <> ''
WINDOW capture AS (PARTITION BY path ORDER BY place)
QUALIFY NOT bool_or(contains(lower(line), '{DEFAULT_RULES.offers_end}')) OVER capture
"""

TAGGED_LINES = rf"""
WITH lines AS (
    SELECT *, regexp_replace(lower(line), '{_SPACE}', '', 'g') AS squeezed,
        regexp_replace(regexp_extract(line, 'R\$[0-9.,{WHITESPACE_CHARS}]+'), '[^0-9,]', '', 'g') AS amount
    FROM ({CAPTURE_LINES})
), named AS (
    SELECT path, line_no, first(seller ORDER BY instr(squeezed, seller), length(seller) DESC) AS seller
    FROM lines JOIN seller_names ON seller <> '' AND contains(squeezed, seller)
    GROUP BY ALL
)
SELECT path, line_no, seller, try_cast(replace(amount, ',', '.') AS DOUBLE) AS price
FROM lines LEFT JOIN named USING (path, line_no)
WHERE seller IS NOT NULL OR price IS NOT NULL
"""

PAIRED_OFFERS = f"""
WITH spells AS (
    SELECT *, count(seller) OVER (PARTITION BY path ORDER BY line_no) AS spell FROM ({TAGGED_LINES})
), offers AS (
    SELECT path, min(line_no) FILTER (price IS NOT NULL) AS line_no, max(seller) AS seller,
        first(price ORDER BY line_no) FILTER (price IS NOT NULL) AS price
    FROM spells WHERE spell > 0 GROUP BY path, spell HAVING count(price) > 0
), stamps AS (
    SELECT path, try_strptime(first(stamp ORDER BY line_no), '%d/%m/%Y')::DATE AS day
    FROM (
        SELECT *, regexp_extract(line, '([0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}),{_SPACE}*[0-9]{{2}}:[0-9]{{2}}', 1) AS stamp
        FROM ({CAPTURE_LINES})
    )
    WHERE line_no <= 10 AND stamp <> '' GROUP BY path
)
SELECT path, line_no, seller, price, rank() OVER (PARTITION BY path ORDER BY price) AS price_rank,
    {ROUTE_FROM_FILE_NAME} AS route, CASE WHEN year(day) > 0 THEN day END AS search_date
FROM offers JOIN captures USING (path) LEFT JOIN stamps USING (path)
"""

CAPTURE_ERRORS = f"""
WITH rules (kind, number, pattern, error_code) AS (VALUES {_PAGE_RULES}),
hits AS (
    SELECT path, file_name, kind, error_code, pages[1] AS page, regexp_extract(pages[1], pattern) AS hit
    FROM captures JOIN rules ON regexp_matches(pages[1], pattern)
    QUALIFY row_number() OVER (PARTITION BY path, kind ORDER BY number) = 1
), errors AS (
    SELECT path, error_code, file_name,
        if(kind = 'landing', '', page[greatest(1, instr(page, hit) - 25) : instr(page, hit) + length(hit) + 24]) AS text
    FROM hits
    UNION ALL
    SELECT path, 'ERRO DE LEITURA', file_name, '' FROM captures WHERE coalesce(len(pages), 0) = 0
)
SELECT path, error_code, upper(file_name) AS file_name,
    upper(regexp_replace(replace(text, chr(10), ' '), '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS snippet,
    1::BIGINT AS page_no
FROM errors
"""

# DuckDB's \b is ASCII-only, so non-ASCII letters are replaced with '_' before matching times and stops.
FLIGHT_HEADERS = rf"""
WITH first_pages AS (
    SELECT path, lower(coalesce(pages[1], '')) AS page
    FROM captures ANTI JOIN (FROM ({CAPTURE_ERRORS}) WHERE error_code LIKE 'ERROPAGINA%') USING (path)
    WHERE len(pages) > 0
), parts AS (
    SELECT path, page,
        regexp_replace(split_part(page, '{DEFAULT_RULES.header_end}', 1), '[^\x00-\x7f\PL]|\pM', '_', 'g') AS top,
        regexp_extract_all(top, '\b\d\d:\d\d\b') AS times,
        regexp_extract(top, '(?s)\b\d\d:\d\d\b.*?\b\d\d:\d\d\b(.*)', 1)[1:200] AS stops,
        regexp_extract(
            page, 'ida\D*(\d\d?){_SPACE}+de{_SPACE}+([a-zç]+)\.?{_SPACE}+de{_SPACE}+(\d{{4}})', ['d', 'm', 'y']
        ) AS outbound
    FROM first_pages
)
SELECT path,
    (
        SELECT upper(first(seller ORDER BY airline_priority, seller)) FROM seller_names
        WHERE airline_priority IS NOT NULL AND seller <> '' AND contains(page, seller)
    ) AS airline,
    times[1] AS time_1, times[2] AS time_2, times[3] AS time_3, len(times)::INTEGER AS n_times,
    coalesce(
        CASE WHEN regexp_matches(stops, '\bdireto\b') THEN 'DIRETO' END,
        nullif(regexp_extract(stops, '(\d+){_SPACE}*escala', 1), '') || ' ESCALAS',
        nullif(regexp_extract(stops, '(\d+){_SPACE}*parada', 1), '') || ' PARADAS'
    ) AS stop_type,
    try_cast(
        nullif(outbound.y, '0000') || '-' || list_position({list(MONTHS)}, outbound.m[1:3]) || '-' || outbound.d AS DATE
    ) AS flight_date
FROM parts
"""

_CANDIDATE_OFFERS = f"""
SELECT path, line_no, file_name, airline, time_1, time_2, time_3, n_times, stop_type, flight_date, search_date,
    seller, price, route, flight_date - search_date AS advance_days, price_rank
FROM ({PAIRED_OFFERS}) JOIN captures USING (path) LEFT JOIN ({FLIGHT_HEADERS}) USING (path)
"""

OFFERS_BY_PATH = f"""
SELECT * EXCLUDE (line_no, n_times) REPLACE (upper(file_name) AS file_name, upper(seller) AS seller)
FROM ({_CANDIDATE_OFFERS})
WHERE {filled(*OFFER_COLUMNS)} AND lower(seller) <> 'skyscanner'
"""

RANKED_OFFERS = f"SELECT {OFFER_SELECT_LIST} FROM ({OFFERS_BY_PATH})"

REJECTED_OFFERS = f"""
SELECT path, line_no, seller, price, price_rank,
    CASE
        WHEN n_times IS NULL THEN 'landing_page'
        WHEN NOT {filled("airline")} THEN 'no_airline'
        WHEN n_times < 3 THEN 'too_few_times'
        WHEN stop_type IS NULL THEN 'no_stop_type'
        WHEN flight_date IS NULL THEN 'no_flight_date'
        WHEN search_date IS NULL THEN 'no_search_date'
        WHEN NOT {filled("route")} THEN 'no_route'
        WHEN lower(seller) = 'skyscanner' THEN 'excluded_seller'
    END AS reason
FROM ({_CANDIDATE_OFFERS})
WHERE reason IS NOT NULL
"""

CAPTURE_OUTCOMES = f"""
SELECT path, coalesce(len(pages), 0)::INTEGER AS n_pages,
    coalesce(found.n, 0) AS n_found, coalesce(offers.n, 0) AS n_offers, coalesce(errors.n, 0) AS n_errors,
    CASE
        WHEN offers.n > 0 AND errors.n > 0 THEN 'both' WHEN offers.n > 0 THEN 'offers' WHEN errors.n > 0 THEN 'error'
        WHEN found.n > 0 THEN 'all_rejected' ELSE 'silent'
    END AS outcome
FROM captures
LEFT JOIN (SELECT path, count(*) AS n FROM ({PAIRED_OFFERS}) GROUP BY path) AS found USING (path)
LEFT JOIN (SELECT path, count(*) AS n FROM ({OFFERS_BY_PATH}) GROUP BY path) AS offers USING (path)
LEFT JOIN (SELECT path, count(*) AS n FROM ({CAPTURE_ERRORS}) GROUP BY path) AS errors USING (path)
"""

REPEATED_CAPTURES = """
SELECT path, first(path) OVER (PARTITION BY texts ORDER BY modified_at, path) AS original_path,
    count(*) OVER (PARTITION BY texts) AS n_copies
FROM (SELECT *, [coalesce(page, '') FOR page IN pages] AS texts FROM captures)
WHERE array_to_string(texts, '') <> ''
QUALIFY n_copies > 1
"""

_UNMATCHED_PRICES = f"""
WITH lines AS (
    SELECT path, line_no,
        regexp_replace(lower(split_part(line, 'R$', 1)), '{_SPACE}', '', 'g') AS own,
        regexp_replace(lower(lag(line) OVER (PARTITION BY path ORDER BY line_no)), '{_SPACE}', '', 'g') AS above
    FROM ({CAPTURE_LINES})
), orphans AS (
    FROM ({TAGGED_LINES}) ANTI JOIN ({PAIRED_OFFERS}) USING (path, line_no) WHERE price IS NOT NULL
)
SELECT coalesce(nullif(own, ''), above) AS candidate, path, price
FROM orphans JOIN lines USING (path, line_no)
WHERE candidate IS NOT NULL
"""

UNLISTED_SELLER_CANDIDATES = f"""
SELECT candidate, count(*) AS n_prices, count(DISTINCT path) AS n_captures, min(path) AS example_path
FROM ({_UNMATCHED_PRICES}) GROUP BY candidate
"""

SUGGESTED_SELLERS = rf"""
WITH per_capture AS (
    SELECT candidate, bool_and(price BETWEEN lowest / 2 AND highest * 2) AS fare_like
    FROM ({_UNMATCHED_PRICES})
    LEFT JOIN (SELECT path, min(price) AS lowest, max(price) AS highest FROM ({PAIRED_OFFERS}) GROUP BY path)
        USING (path)
    WHERE regexp_full_match(candidate, '[\pL\pM0-9.&-]+') AND regexp_matches(candidate, '\pL\pL')
    GROUP BY candidate, path
)
SELECT candidate, count(*) AS n_captures, count(fare_like) AS n_compared, count(*) FILTER (fare_like) AS n_fare_like,
    n_fare_like >= 2 AND 5 * n_fare_like >= 4 * n_compared AS plausible
FROM per_capture GROUP BY candidate
"""
