"""DuckDB reference queries that define the expected output of extractor runs."""

from farewatch.plans.collect.sql import FETCH_LIST
from farewatch.plans.extract.sql import (
    CAPTURE_ERRORS,
    CAPTURE_OUTCOMES,
    OFFERS_BY_PATH,
    SUGGESTED_SELLERS,
)
from farewatch.plans.sql import (
    IS_MONITORED,
    OFFER_SELECT_LIST,
    ROUTE_FROM_FILE_NAME,
    WHITESPACE_CHARS,
    filled,
)
from farewatch.schemas import OFFER_COLUMNS, OFFER_TEXT_COLUMNS

_RUN_ID = "'2026-01-05_06-00-00'"
_CURRENT_LEDGER = """
FROM file_ledger QUALIFY row_number() OVER (PARTITION BY path ORDER BY run_id DESC, signature DESC) = 1
"""

PENDING_CAPTURES = f"""
SELECT path, files.signature, ledger.signature AS previous_signature,
    if(ledger.signature IS NULL, 'new', 'changed') AS reason, row_number() OVER (ORDER BY path) AS position
FROM (SELECT path, size_bytes || '-' || floor(epoch(modified_at))::BIGINT AS signature FROM captures) AS files
LEFT JOIN ({_CURRENT_LEDGER}) AS ledger USING (path)
WHERE files.signature IS DISTINCT FROM ledger.signature
"""

UPSERTED_LEDGER = f"""
SELECT path, coalesce(pending.signature, ledger.signature) AS signature,
    if(pending.signature IS NULL, run_id, {_RUN_ID}) AS run_id
FROM ({PENDING_CAPTURES}) AS pending FULL JOIN ({_CURRENT_LEDGER}) AS ledger USING (path)
"""

_NEW_OFFERS = f"SELECT {OFFER_SELECT_LIST} FROM ({OFFERS_BY_PATH}) SEMI JOIN ({PENDING_CAPTURES}) USING (path)"

DELTA_SNAPSHOT = f"SELECT * FROM ({_NEW_OFFERS}) WHERE {IS_MONITORED}"

OFFERS_AFTER_RUN = f"""
SELECT run_id, {OFFER_SELECT_LIST} FROM offer_history UNION ALL SELECT {_RUN_ID}, * FROM ({_NEW_OFFERS})
"""

ERRORS_AFTER_RUN = f"""
SELECT *, if(file_name IN (SELECT file_name FROM ({OFFERS_AFTER_RUN})), 'SIM', 'NÃO') AS in_both
FROM (
    SELECT run_id, file_name, error_code, snippet, page_no FROM error_history
    UNION ALL
    SELECT {_RUN_ID}, file_name, error_code, snippet, page_no
    FROM ({CAPTURE_ERRORS}) SEMI JOIN ({PENDING_CAPTURES}) USING (path)
)
"""

ERRORS_AFTER_BACKLOG = f"SELECT * EXCLUDE (run_id) FROM ({ERRORS_AFTER_RUN})"

BACKLOG_RUN_TOTALS = f"""
SELECT run_no, count(*) AS n_files, min(path) AS first_path, max(path) AS last_path,
    sum(n_offers)::BIGINT AS n_offers, sum(n_errors)::BIGINT AS n_errors
FROM (SELECT path, ((position - 1) // ((count(*) OVER () + 3) // 4) + 1)::INTEGER AS run_no FROM ({PENDING_CAPTURES}))
JOIN ({CAPTURE_OUTCOMES}) USING (path)
GROUP BY run_no
"""

BACKFILLED_OFFERS = f"""
WITH added AS MATERIALIZED (SELECT candidate AS seller FROM ({SUGGESTED_SELLERS}) WHERE plausible),
extended AS MATERIALIZED (FROM seller_names UNION ALL BY NAME FROM added),
affected AS (
    SELECT path FROM (
        SELECT path, regexp_replace(lower(array_to_string(pages, '')), '[{WHITESPACE_CHARS}]', '', 'g') AS text FROM captures
    )
    SEMI JOIN added ON contains(text, seller)
)
SELECT run_id, {OFFER_SELECT_LIST} FROM offer_history
UNION ALL
SELECT {_RUN_ID}, {OFFER_SELECT_LIST}
FROM (WITH seller_names AS (FROM extended) FROM ({OFFERS_BY_PATH})) SEMI JOIN affected USING (path)
"""

OFFERS_OF_NEW_UPLOADS = f"""
SELECT file_id, {OFFER_SELECT_LIST}
FROM ({FETCH_LIST}) JOIN ({OFFERS_BY_PATH}) ON path = 'inbox/' || local_name
WHERE kept AND ends_with(local_name, '.pdf') AND NOT starts_with(local_name, '.') AND {IS_MONITORED}
"""

SHEET_OFFERS = rf"""
WITH typed AS (
    SELECT file_name, airline, time_1, time_2, time_3, stop_type, seller, {ROUTE_FROM_FILE_NAME} AS route,
        try_strptime(regexp_extract(flight_date, '^\d\d/\d\d/\d{{4}}$'), '%d/%m/%Y')::DATE AS flight_date,
        try_strptime(regexp_extract(search_stamp, '\d\d/\d\d/\d{{4}}'), '%d/%m/%Y')::DATE AS search_date,
        try_cast(replace(regexp_extract(price, '^ *(\d+([.,]\d+)?) *$', 1), ',', '.') AS DOUBLE) AS price
    FROM report_rows
), ranked AS (
    SELECT *, flight_date - search_date AS advance_days,
        rank() OVER (PARTITION BY file_name ORDER BY price NULLS LAST) AS price_rank
    FROM typed
)
SELECT {", ".join(f"upper({name}) AS {name}" if name in OFFER_TEXT_COLUMNS else name for name in OFFER_COLUMNS)}
FROM ranked WHERE {filled(*OFFER_COLUMNS)} AND lower(seller) <> 'skyscanner'
"""

FLAGGED_ERRORS = """
SELECT file_name, error_code, snippet, page_no, run_id,
    if(file_name IN (SELECT file_name FROM offer_history), 'SIM', 'NÃO') AS in_both
FROM error_history
"""

PUBLISHED_OFFERS = f"SELECT {OFFER_SELECT_LIST} FROM offer_history WHERE {IS_MONITORED}"

REPORTED_OFFERS = f"""
SELECT * REPLACE (
    strftime(flight_date, '%d/%m/%Y') AS flight_date, strftime(search_date, '%d/%m/%Y') AS search_date,
    {", ".join(f"nullif({name}, '') AS {name}" for name in OFFER_TEXT_COLUMNS)}
)
FROM ({PUBLISHED_OFFERS})
"""
