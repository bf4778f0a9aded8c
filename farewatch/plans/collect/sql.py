"""DuckDB reference queries for the collector."""

from farewatch.plans.sql import run_time

_IS_WATCHED = """
list_contains(parents, 'fld_capturas') AND NOT trashed AND mime_type = 'application/pdf'
AND created_at >= TIMESTAMPTZ '2025-08-26 17:00:00+00'
"""

WATCHED_ROWS = rf"""
SELECT file_id, created_at, name, regexp_replace(name, '[\\/:*?"<>|]+', '_', 'g') AS local_name
FROM upload_manifest WHERE {_IS_WATCHED}
"""

_WATCHED_UPLOADS = f"""
SELECT file_id, created_at, local_name FROM ({WATCHED_ROWS})
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY created_at, name) = 1
"""

FETCH_LIST = f"""
SELECT *, row_number() OVER (ORDER BY created_at, file_id) AS fetch_order,
    row_number() OVER (PARTITION BY local_name ORDER BY created_at DESC, file_id DESC) = 1 AS kept
FROM ({_WATCHED_UPLOADS}) ANTI JOIN id_ledger USING (file_id)
"""

DAILY_PULL_METRICS = f"""
SELECT timezone('America/Sao_Paulo', created_at)::DATE AS upload_day, count(*) FILTER (NOT is_new) AS n_listed,
    count(*) FILTER (is_found) AS n_found, count(*) FILTER (is_new) AS n_new
FROM (
    SELECT created_at, {_IS_WATCHED} AS is_found, false AS is_new FROM upload_manifest
    UNION ALL SELECT created_at, false, true FROM ({FETCH_LIST})
)
GROUP BY upload_day
"""

INGEST_LAG = f"""
WITH uploads AS (SELECT *, file_id IN (FROM id_ledger) AS fetched FROM ({_WATCHED_UPLOADS})),
runs AS (SELECT path, run_id, {run_time("run_id")} AS run_at FROM file_ledger)
SELECT file_id, local_name, created_at,
    CASE WHEN NOT fetched THEN 'not_fetched' WHEN count(run_at) > 0 THEN 'extracted' ELSE 'waiting' END AS state,
    first(run_id ORDER BY run_at, run_id) AS run_id,
    (epoch_us(min(run_at)) - epoch_us(created_at)) // 1000000 AS lag_seconds
FROM uploads LEFT JOIN runs ON path = if(fetched, 'inbox/' || local_name, NULL) AND run_at >= created_at
GROUP BY file_id, local_name, created_at, fetched
"""
