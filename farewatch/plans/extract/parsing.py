"""Intermediate extraction steps as DataFrames: lines, tagged lines, paired offers and flight headers.

Captures are rows of (path, file_name, pages). Every step is a row-level projection,
so each capture is processed independently and no shuffle is needed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    inline,
    lower,
    posexplode,
    substring_index,
)

from farewatch.functions import first_page, lines
from farewatch.functions.columns import built_once, explode_structs
from farewatch.functions.files import route_of
from farewatch.rules import DEFAULT_RULES, Rules


def with_lines(captures: DataFrame, rules: Rules) -> DataFrame:
    """Add `lines`, the cleaned lines of the offer section."""
    return captures.withColumn("lines", _offer_section_lines(rules))


def with_offers(captures: DataFrame, rules: Rules) -> DataFrame:
    """Add `route`, `search_date` and `offers`, the ranked (seller, price) pairs before validation.

    An existing non-null `search_date` takes precedence over the date parsed from the print timestamp.
    """
    columns = _offers(rules)
    if "search_date" in captures.columns:
        columns = columns | {
            "search_date": coalesce("search_date", columns["search_date"])
        }
    return with_lines(captures, rules).withColumns(columns)


def with_first_page(captures: DataFrame) -> DataFrame:
    """Add `page`, the text of page 1, and `lowered`, its lowercase version."""
    return captures.withColumn(
        "page", first_page.get_first_page(col("pages"))
    ).withColumn("lowered", lower("page"))


def with_header(first_pages_df: DataFrame, rules: Rules) -> DataFrame:
    """Add the flight columns parsed from page 1, and `has_header` (false for landing pages and captures with no pages).

    Times are assigned by position. The first is usually the print timestamp, followed by departure and arrival.
    """
    return reduce(
        lambda df, columns: df.withColumns(columns),
        _header_column_stages(rules),
        first_pages_df,
    )


def with_errors(first_pages_df: DataFrame, rules: Rules) -> DataFrame:
    """Add `errors`, an array of up to two (error_code, snippet) entries detected on page 1."""
    return first_pages_df.withColumn("errors", _errors(rules))


def capture_lines(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return (path, line_no, line) for each line of each capture's offer section."""
    indexed_lines = posexplode(_offer_section_lines(rules)).alias("index", "line")
    return captures.select("path", indexed_lines).select(
        "path", (col("index") + 1).alias("line_no"), "line"
    )


def tagged_lines(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return (path, line_no, seller, price) for each line that contains a seller or a price."""
    return with_lines(captures, rules).select(
        "path", inline(lines.tag_lines(col("lines"), rules.sellers))
    )


def paired_offers(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each (seller, price) pair with its rank within the capture, before validation."""
    offers = with_offers(captures, rules).select(
        "path", "route", "search_date", explode_structs("offers")
    )
    return offers.select(
        "path", "line_no", "seller", "price", "price_rank", "route", "search_date"
    )


def flight_headers(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each capture's flight details, excluding landing pages and captures with no pages."""
    headers = with_header(with_first_page(captures), rules).where("has_header")
    return headers.select(
        "path",
        "airline",
        "time_1",
        "time_2",
        "time_3",
        "n_times",
        "stop_type",
        "flight_date",
    )


@built_once
def _offer_section_lines(rules: Rules) -> Column:
    return lines.extract_offer_lines(col("pages"), rules.offers_end)


@built_once
def _offers(rules: Rules) -> dict[str, Column]:
    return {
        "route": route_of(col("file_name")),
        "search_date": lines.search_date(col("lines"), rules.stamp_lines),
        "offers": lines.parse_offers(col("lines"), rules.sellers),
    }


@built_once
def _errors(rules: Rules) -> Column:
    return first_page.detect_page_errors(col("page"), col("lowered"), rules)


@built_once
def _header_column_stages(rules: Rules) -> tuple[dict[str, Column], ...]:
    page = col("lowered")
    header_text = col("above_results")
    times = col("times")
    return (
        {"above_results": substring_index(page, rules.header_end, 1)},
        {
            "times": first_page.clock_times(header_text),
            "stop_text": first_page.stop_text(header_text, rules.stop_window),
        },
        {
            "has_header": page.isNotNull()
            & first_page.match_error_code(page, rules.landing_pages).isNull(),
            "airline": first_page.airline(page, rules.airlines),
            **{f"time_{index + 1}": get(times, index) for index in range(3)},
            "n_times": array_size(times),
            "stop_type": first_page.stop_type(col("stop_text")),
            "flight_date": first_page.flight_date(page),
        },
    )
