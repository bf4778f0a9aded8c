"""Helpers for dates, timestamps and run labels. All results are independent of the session time zone."""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    datediff,
    expr,
    lit,
    regexp_substr,
    substring,
    timestamp_add,
    translate,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

from farewatch.rules import LOCAL_ZONE

DAY_FIRST_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
YEAR = "(?!0000)[0-9]{4}"
HOUR = "(?:[01][0-9]|2[0-3])"
SIXTY = "[0-5][0-9]"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_day_first_date(text: Column) -> Column:
    """Parse a strict dd/MM/yyyy date, returning null for invalid input."""
    return try_to_date(
        regexp_substr(text, lit(rf"\A[0-9]{{2}}/[0-9]{{2}}/{YEAR}\z")), "dd/MM/yyyy"
    )


def advance_days(flight_date: Column, search_date: Column) -> Column:
    """Return the number of days from the search date to the flight date, negative for past flights."""
    return datediff(flight_date, search_date).cast("bigint")


def to_local_timestamp(instant: Column, zone: str = "UTC") -> Column:
    """Convert an instant to local time in `zone`, as a TIMESTAMP_NTZ."""
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def to_instant(local_timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as local time in `zone`, to an instant (TIMESTAMP_LTZ)."""
    return concat(local_timestamp.cast("string"), lit(f" {zone}")).cast("timestamp_ltz")


def format_local_timestamp(instant: Column, zone: str = "UTC") -> Column:
    """Format an instant as 'yyyy-MM-dd HH:mm:ss' in `zone`, truncating fractional seconds."""
    return substring(to_local_timestamp(instant, zone).cast("string"), 1, 19)


def format_iso_utc(instant: Column) -> Column:
    """An instant written like '2025-08-26T17:00:00Z'."""
    return concat(translate(format_local_timestamp(instant), " ", "T"), lit("Z"))


def parse_run_label(label: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse a strict yyyy-MM-dd_HH-mm-ss run label into the run's start time, returning null for invalid input."""
    is_well_formed = label.rlike(
        rf"\A{YEAR}-[0-9]{{2}}-[0-9]{{2}}_{HOUR}-{SIXTY}-{SIXTY}\z"
    )
    return when(
        is_well_formed,
        try_to_timestamp(concat(label, lit(f" {zone}")), lit("yyyy-MM-dd_HH-mm-ss VV")),
    )


def format_run_label(run_time: datetime | None = None, zone: str = LOCAL_ZONE) -> str:
    """Format `run_time` (default: now) as a filename-safe run label in local time."""
    return (
        (run_time or datetime.now(timezone.utc))
        .astimezone(ZoneInfo(zone))
        .strftime("%Y-%m-%d_%H-%M-%S")
    )


def parse_local_datetime(text: str, zone: str = LOCAL_ZONE) -> datetime:
    """Parse an ISO 8601 string into a timezone-aware datetime, assuming `zone` if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))
