"""Column expressions for parsing and validating prices."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate, when

from farewatch.functions.text import WHITESPACE_PATTERN

CURRENCY = "R$"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Return null for null input. Spark sorts NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def is_valid_fare(price: Column) -> Column:
    """Check that a price is finite and positive, using comparisons that support Parquet predicate pushdown."""
    return (price > 0) & (price < float("inf"))


def printed_price(line: Column) -> Column:
    """Parse the first BRL amount on a line, or return null if it is missing or not numeric.

    Only digits and the decimal comma are kept, so 'R$ 1.234,56' parses as 1234.56 and 'R$ 450 10x' as 45010.
    """
    raw_amount = regexp_extract(line, rf"R\$([0-9.,{WHITESPACE_PATTERN}]+)", 1)
    normalized_amount = translate(regexp_replace(raw_amount, "[^0-9,]+", ""), ",", ".")
    return when(line.contains(CURRENCY), normalized_amount.try_cast("double"))


def typed_price(cell: Column) -> Column:
    """Parse a manually entered price: digits with an optional inner decimal comma or dot. Return null otherwise."""
    return when(
        cell.rlike(r"\A *[0-9]+(?:[.,][0-9]+)? *\z"),
        translate(cell, ",", ".").try_cast("double"),
    )
