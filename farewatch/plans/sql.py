"""DuckDB SQL fragments shared across packages."""

from farewatch.rules import MONITORED_ROUTES
from farewatch.schemas import OFFER_COLUMNS

OFFER_SELECT_LIST = ", ".join(OFFER_COLUMNS)
IS_VALID_FARE = "isfinite(price) AND price > 0"
IS_MONITORED = f"upper(route) IN {MONITORED_ROUTES}"
ROUTE_FROM_FILE_NAME = "upper(regexp_extract(file_name, '^[^_.-]*'))"

# Regex character class contents for Unicode whitespace; DuckDB's \s covers ASCII only.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def not_null(*columns: str) -> str:
    """Build a SQL predicate that none of the columns is null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def filled(*columns: str) -> str:
    """Build a SQL predicate that none of the columns is null, empty or whitespace-only."""
    return " AND ".join(
        f"coalesce(regexp_matches({name}::VARCHAR, '[^{WHITESPACE_CHARS}]'), false)"
        for name in columns
    )


def run_time(label: str) -> str:
    """Build a SQL expression that parses a run label as a timestamp, or yields null if it is malformed."""
    fmt = "'%Y-%m-%d_%H-%M-%S'"
    parsed = f"try_strptime({label}, {fmt})"
    return f"CASE WHEN strftime({parsed}, {fmt}) = {label} THEN timezone('America/Sao_Paulo', {parsed}) END"
