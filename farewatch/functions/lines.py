"""Parse offers from a capture's pages using array operations within a single row.

Line order determines which seller a price belongs to. Keeping the lines in an array preserves that order
without a window function, so extraction needs no shuffle regardless of the number of captures.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from farewatch.functions.columns import let, record
from farewatch.functions.dates import DAY_FIRST_DATE_PATTERN, parse_day_first_date
from farewatch.functions.prices import printed_price
from farewatch.functions.text import (
    WHITESPACE_PATTERN,
    build_longest_match_pattern,
    normalize_name,
)

# Line terminators: vertical whitespace and the file, group and record separators.
_LINE_BREAK_CHARS = r"\v\x1c-\x1e"

# The browser's print timestamp, e.g. '26/08/2025, 14:05'. Group 1 captures the date.
_TIMESTAMP_PATTERN = (
    rf"({DAY_FIRST_DATE_PATTERN}),[{WHITESPACE_PATTERN}&&[^\n]]*[0-9]{{2}}:[0-9]{{2}}"
)


def whole_text(pages: Column) -> Column:
    """Concatenate all pages into one string, rejoining numbers that were split across lines."""
    return regexp_replace(array_join(pages, "\n", ""), "([0-9])\n([0-9])", "$1$2")


def split_lines(text: Column) -> Column:
    """Split text into trimmed, non-empty lines."""
    non_whitespace = f"[^{WHITESPACE_PATTERN}{_LINE_BREAK_CHARS}]"
    return regexp_extract_all(
        text, lit(f"{non_whitespace}(?:[^{_LINE_BREAK_CHARS}]*{non_whitespace})?"), 0
    )


def lines_before(lines: Column, phrase: str) -> Column:
    """Return the lines before the first one whose lowercased text contains `phrase`, or all lines if none does."""

    def truncate_at_match(line_array: Column) -> Column:
        match_flags = transform(line_array, lambda line: lower(line).contains(phrase))
        return F.slice(
            line_array, 1, array_position(array_append(match_flags, True), True) - 1
        )

    return let(lines, truncate_at_match)


def extract_offer_lines(pages: Column, end_marker: str) -> Column:
    """Return the cleaned lines of a capture's offer section, which ends where the add-ons section begins."""
    return lines_before(split_lines(whole_text(pages)), end_marker)


def search_date(lines: Column, max_lines: int) -> Column:
    """Extract the date of the first print timestamp in the first `max_lines` lines, or null if missing or invalid."""
    return parse_day_first_date(
        regexp_extract(
            array_join(F.slice(lines, 1, max_lines), "\n"), _TIMESTAMP_PATTERN, 1
        )
    )


def match_seller(line: Column, sellers: Sequence[str]) -> Column:
    """Return the leftmost-longest seller match in a line, even inside a word, or an empty string if there is none."""
    return regexp_extract(normalize_name(line), build_longest_match_pattern(sellers), 0)


def tag_lines(lines: Column, sellers: Sequence[str]) -> Column:
    """Return a (line_no, seller, price) struct for each line that contains a seller or a price."""
    tags = transform(
        lines,
        lambda line, index: record(
            line_no=index + 1,
            seller=match_seller(line, sellers),
            price=printed_price(line),
        ),
    )
    matched_tags = F.filter(
        tags, lambda tag: (tag["seller"] != "") | tag["price"].isNotNull()
    )
    return transform(
        matched_tags,
        lambda tag: tag.withField("seller", when(tag["seller"] != "", tag["seller"])),
    )


def assign_prices_to_sellers(lines: Column, sellers: Sequence[str]) -> Column:
    """Return a (price, line_no, seller) struct for each price, with an empty seller for unmatched prices.

    A seller is assigned the first price on or after its line, unless another seller comes first. So for each
    price, scan backward from its line until a seller is found, stopping before the previous price's line.
    Seller matching is the most expensive step of extraction, and this approach skips it for most lines.
    """

    def assign_sellers(line_array: Column, prices: Column) -> Column:
        def keep_first_seller(acc: Column, line_no: Column) -> Column:
            return when(
                acc == "", match_seller(get(line_array, line_no - 1), sellers)
            ).otherwise(acc)

        def with_seller(price: Column, index: Column) -> Column:
            min_line_no = coalesce(get(prices, index - 1)["line_no"], lit(0)) + 1
            seller = aggregate(
                sequence(price["line_no"], min_line_no), lit(""), keep_first_seller
            )
            return record(price=price["price"], line_no=price["line_no"], seller=seller)

        return transform(prices, with_seller)

    def extract_prices(line_array: Column) -> Column:
        parsed_lines = transform(
            line_array,
            lambda line, index: record(price=printed_price(line), line_no=index + 1),
        )
        return F.filter(parsed_lines, lambda line: line["price"].isNotNull())

    return let(
        lines,
        lambda line_array: let(
            extract_prices(line_array),
            lambda prices: assign_sellers(line_array, prices),
        ),
    )


def rank_by_price(offers: Column) -> Column:
    """Sort (price, line_no, seller) structs by ascending price and add `price_rank`. Ties share a rank: 1, 2, 2, 4."""

    def add_ranks(sorted_offers: Column) -> Column:
        def rank_if_new_price(offer: Column, index: Column) -> Column:
            return when(
                ~offer["price"].eqNullSafe(get(sorted_offers, index - 1)["price"]),
                index + 1,
            )

        def fill_tied_ranks(group_starts: Column) -> Column:
            group_ends = array_append(
                F.slice(group_starts, 2, size(group_starts)), size(sorted_offers) + 1
            )
            return flatten(
                zip_with(
                    group_starts,
                    group_ends,
                    lambda start, end: array_repeat(start, end - start),
                )
            )

        ranks = let(
            array_compact(transform(sorted_offers, rank_if_new_price)), fill_tied_ranks
        )
        ranked_offers = zip_with(
            sorted_offers,
            ranks,
            lambda offer, rank: offer.withField("price_rank", rank.cast("bigint")),
        )
        return when(size(sorted_offers) > 0, ranked_offers).otherwise(array())

    return let(sort_array(offers), add_ranks)


def parse_offers(lines: Column, sellers: Sequence[str]) -> Column:
    """Parse lines into unvalidated (price, line_no, seller, price_rank) structs, one per offer."""
    return rank_by_price(
        F.filter(
            assign_prices_to_sellers(lines, sellers),
            lambda price: price["seller"] != "",
        )
    )
