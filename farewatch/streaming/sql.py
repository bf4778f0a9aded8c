"""DuckDB SQL equivalent of the streaming error flags view's final result."""

from farewatch.plans.ingest.sql import ERRORS_AFTER_RUN

ERROR_FLAGS_AFTER_RUN = f"""
SELECT file_name, error_code, count(*) AS n_errors, max(run_id) AS last_run, in_both
FROM ({ERRORS_AFTER_RUN}) GROUP BY ALL
"""
