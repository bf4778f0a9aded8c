"""DuckDB SQL equivalents of the file catalog, mirror plan and type inference queries."""

from farewatch.schemas import REPORT_CELL_COLUMNS

_FILE_KIND_EXPR = r"regexp_extract(lower(path), '\.(parquet|csv|pdf)$', 1)"
_TIME_FORMATS = [
    date_fmt + time_fmt
    for date_fmt in ("%Y-%m-%d", "%d/%m/%Y")
    for time_fmt in ("", " %H:%M:%S", ", %H:%M")
]

FILE_CATALOG = f"""
SELECT path[6:] AS relative_path, {_FILE_KIND_EXPR} AS kind,
    strftime(timezone('America/Sao_Paulo', modified_at), '%Y-%m-%d %H:%M:%S') AS modified_local,
    round_even(size_bytes * 10 / 1024, 0) / 10 AS size_kb,
    row_number() OVER (PARTITION BY kind ORDER BY modified_at DESC, path) AS position,
    starts_with(lower(split_part(path, '/', -1)), 'ofertas') AS name_matches
FROM data_files WHERE starts_with(path, 'data/') AND kind <> ''
"""

MIRROR_PLAN = f"""
SELECT path, remote.size_bytes AS remote_size, mirror.size_bytes AS local_size,
    CASE
        WHEN local_size IS NULL THEN 'missing' WHEN remote_size IS NULL THEN 'unknown_size'
        WHEN local_size <> remote_size THEN 'resized' ELSE 'current'
    END AS state,
    state <> 'current' AS to_fetch
FROM remote_tree AS remote LEFT JOIN data_files AS mirror USING (path)
WHERE entry_type = 'blob' AND starts_with(path, 'data/') AND {_FILE_KIND_EXPR} <> ''
"""

_CELLS = rf"""
SELECT row_id, column_name, cell,
    CASE WHEN regexp_full_match(dotted, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN dotted::DOUBLE END AS number,
    CASE WHEN regexp_full_match(trimmed, '(\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}})( \d\d:\d\d:\d\d|, \d\d:\d\d)?')
        THEN try_strptime(trimmed, {_TIME_FORMATS})
    END AS time
FROM (
    SELECT *, trim(cell, ' ') AS trimmed, replace(trimmed, ',', '.') AS dotted
    FROM report_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(REPORT_CELL_COLUMNS)}))
)
"""

COLUMN_TYPES = f"""
SELECT *,
    CASE
        WHEN n_filled > 0 AND n_filled = n_numbers THEN 'number'
        WHEN n_times >= 3 AND n_times >= n_rows // 10 THEN 'timestamp' ELSE 'text'
    END AS inferred_type,
    CASE inferred_type WHEN 'number' THEN 'measure' WHEN 'text' THEN 'category' ELSE 'none' END AS role
FROM (
    SELECT column_name, count(row_id) AS n_rows, count(nullif(cell, '')) AS n_filled, count(number) AS n_numbers,
        count(time) AS n_times
    FROM (SELECT unnest({list(REPORT_CELL_COLUMNS)}) AS column_name) LEFT JOIN ({_CELLS}) USING (column_name)
    GROUP BY column_name
)
"""

CONVERTED_CELLS = f"""
SELECT row_id, column_name, CASE WHEN inferred_type = 'number' THEN number END AS number_value,
    CASE WHEN inferred_type = 'timestamp' THEN timezone('UTC', time) END AS time_value
FROM ({_CELLS}) JOIN ({COLUMN_TYPES}) USING (column_name)
WHERE inferred_type <> 'text'
"""
