"""Extract flight details and detect failed searches from the first page of a capture."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    substring,
    translate,
    upper,
    when,
)

from farewatch.functions.columns import first_matching_case, let, record
from farewatch.functions.text import strip
from farewatch.rules import UNREADABLE, PageRule, Rules

# Three-letter Portuguese month abbreviations, in calendar order.
MONTHS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

# Patterns for a time of day and for the outbound date, e.g. 'Ida qua., 10 de set. de 2025'.
TIME_PATTERN = r"(?=[0-9])\b[0-9]{2}:[0-9]{2}\b"
OUTBOUND_DATE_PATTERN = (
    r"(?U)ida[^0-9]*([0-9]{1,2})\s+de\s+([a-zç]+)\.?\s+de\s+([0-9]{4})"
)

_ERROR_SCHEMA = "struct<error_code:string,snippet:string>"


def get_first_page(pages: Column) -> Column:
    """Return the text of the first page, treating a null page as empty. Return null if there are no pages."""
    return when(array_size(pages) > 0, coalesce(get(pages, 0), lit("")))


def matches_pattern(lowered_page: Column, pattern: str) -> Column:
    """Check for a case-insensitive match, using Unicode whitespace and with '.' excluding only line feeds.

    The page is already lowercased, so a lowercase pattern needs no case folding, which lets Java's regex engine
    skip ahead while searching.
    """
    return lowered_page.rlike(
        ("(?dU)" if pattern == pattern.lower() else "(?idU)") + pattern
    )


def match_error_code(lowered_page: Column, page_rules: Sequence[PageRule]) -> Column:
    """Return the error code of the first matching rule, or null if none matches."""
    return let(
        lowered_page,
        lambda page: first_matching_case(
            (matches_pattern(page, pattern), code) for pattern, code in page_rules
        ),
    )


def extract_match_snippet(page: Column, pattern: str, margin: int) -> Column:
    """Extract the first match as a single line, with up to `margin` characters of context on each side."""
    snippet_pattern = f"(?idU)(?s:.{{0,{margin}}}?)(?:{pattern})(?s:.{{0,{margin}}})"
    return strip(translate(regexp_extract(page, snippet_pattern, 0), "\n", " "))


def detect_page_errors(page: Column, lowered_page: Column, rules: Rules) -> Column:
    """Return an array of (error_code, snippet) structs for the errors detected on a first page.

    Blocked pages and landing pages are detected independently, so a page can have two errors.
    A null page indicates an unreadable capture.
    """

    def build_error(code: str, snippet: Column) -> Column:
        return record(error_code=lit(code), snippet=upper(snippet))

    blocked_cases = [
        (
            matches_pattern(lowered_page, pattern),
            build_error(
                code, extract_match_snippet(page, pattern, rules.snippet_margin)
            ),
        )
        for pattern, code in rules.blocked_pages
    ]
    landing_cases = [
        (matches_pattern(lowered_page, pattern), build_error(code, lit("")))
        for pattern, code in rules.landing_pages
    ]
    unreadable_case = (page.isNull(), build_error(UNREADABLE, lit("")))
    return array_compact(
        array(
            first_matching_case([unreadable_case, *blocked_cases], _ERROR_SCHEMA),
            first_matching_case(landing_cases, _ERROR_SCHEMA),
        )
    )


def airline(lowered_page: Column, airlines: Sequence[str]) -> Column:
    """Return the first entry of `airlines` found on the page, uppercased. Matches inside words also count."""
    return first_matching_case(
        (lowered_page.contains(name), name.upper()) for name in airlines if name
    )


def flight_date(lowered_page: Column) -> Column:
    """Extract the first outbound date on the page, or null if it is missing or invalid."""

    def parse_date(date_text: Column) -> Column:
        day, month_name, year = (
            regexp_extract(date_text, OUTBOUND_DATE_PATTERN, group)
            for group in (1, 2, 3)
        )
        month = find_in_set(substring(month_name, 1, 3), lit(",".join(MONTHS)))
        return when(
            (month > 0) & (year != "0000"),
            concat_ws("-", year, month, day).try_cast("date"),
        )

    return let(regexp_extract(lowered_page, OUTBOUND_DATE_PATTERN, 0), parse_date)


def clock_times(text: Column) -> Column:
    """Extract all HH:MM times in order of appearance, without range validation."""
    return regexp_extract_all(text, lit("(?U)" + TIME_PATTERN), 0)


def stop_text(text: Column, width: int) -> Column:
    """Extract up to `width` characters after the second HH:MM time, where the page lists the number of stops."""
    return regexp_extract(
        text, f"(?sU){TIME_PATTERN}.*?{TIME_PATTERN}(.{{0,{width}}})", 1
    )


def stop_type(lowered_stop_text: Column) -> Column:
    """Return 'DIRETO', 'N ESCALAS' or 'N PARADAS' in that order of precedence, or null. N is copied verbatim."""

    def extract_stop_label(keyword: str) -> Column:
        count = regexp_substr(lowered_stop_text, lit(rf"(?U)[0-9]+(?=\s*{keyword})"))
        return concat(count, lit(f" {keyword.upper()}S"))

    direct_label = when(lowered_stop_text.rlike(r"(?U)\bdireto\b"), "DIRETO")
    return coalesce(
        direct_label, extract_stop_label("escala"), extract_stop_label("parada")
    )
