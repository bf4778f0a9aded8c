"""Parse and validate captures, and derive the offer and error tables from the result.

`parse_and_validate` returns one row per capture. Jobs that need several tables can persist or cache
that result to parse each capture only once; jobs that need a single table can rely on column pruning.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    transform,
    upper,
    when,
)

from farewatch.functions.columns import built_once, first_matching_case, explode_structs
from farewatch.functions.dates import advance_days
from farewatch.operators.conform import has_required_values
from farewatch.plans.extract.parsing import (
    with_errors,
    with_first_page,
    with_header,
    with_offers,
)
from farewatch.rules import DEFAULT_RULES, Rules
from farewatch.schemas import OFFER, OFFER_COLUMNS

# All 13 offer columns are required. Pairing supplies seller, price and price_rank, and advance_days is
# derived from the dates. The rest are capture-level columns, keyed by the rejection reason used when they are missing.
REQUIRED_COLUMNS_BY_DEFECT = {
    "no_airline": ["airline"],
    "too_few_times": ["time_1", "time_2", "time_3"],
    "no_stop_type": ["stop_type"],
    "no_flight_date": ["flight_date"],
    "no_search_date": ["search_date"],
    "no_route": ["route", "file_name"],
}
_FLIGHT_COLUMNS = tuple(
    name for names in REQUIRED_COLUMNS_BY_DEFECT.values() for name in names
)


def parse_and_validate(
    captures: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_time_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace `pages` with the flight columns, a `defect` reason, and the `accepted`, `rejected` and `errors` arrays.

    Offers are ranked before validation, so a rejected offer still occupies its rank. `extra_time_columns` lists
    optional columns to populate, such as `time_4`; missing values in them never cause a rejection.
    """
    parsed_df = with_offers(
        with_header(with_errors(with_first_page(captures), rules), rules), rules
    )
    passthrough_columns = [
        name for name in captures.columns if name not in ("pages", *_FLIGHT_COLUMNS)
    ]
    extra_times = (
        get("times", int(name.removeprefix("time_")) - 1).alias(name)
        for name in extra_time_columns
    )
    validated_df = parsed_df.withColumn("defect", _defect_reason())
    return validated_df.select(
        *passthrough_columns,
        *_FLIGHT_COLUMNS,
        *extra_times,
        "defect",
        *_validation_columns(rules),
        "errors"
    )


def get_extra_time_columns(columns: Iterable[str]) -> list[str]:
    """Return the `time_N` columns beyond the three in the offer schema."""
    return [
        name
        for name in columns
        if re.fullmatch("time_[1-9][0-9]*", name) and name not in OFFER_COLUMNS
    ]


def select_accepted_offers(
    validated_df: DataFrame, lineage_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid offers: `lineage_columns` unchanged, followed by the 13 offer columns with text uppercased."""
    offers = validated_df.withColumn("file_name", upper("file_name")).select(
        "*", explode_structs("accepted")
    )
    return offers.withColumn("seller", upper("seller")).select(
        *lineage_columns, *OFFER_COLUMNS
    )


def select_rejected_offers(validated_df: DataFrame) -> DataFrame:
    """Return the offers that failed validation, each with its first matching rejection reason."""
    offers = validated_df.select("path", explode_structs("rejected"))
    return offers.select("path", "line_no", "seller", "price", "price_rank", "reason")


def explode_errors(parsed_df: DataFrame) -> DataFrame:
    """Explode the `errors` array into (path, error_code, file_name, snippet, page_no) rows."""
    errors = parsed_df.select("path", "file_name", explode_structs("errors"))
    page_no = lit(1).cast("bigint").alias("page_no")
    return errors.select(
        "path", "error_code", upper("file_name").alias("file_name"), "snippet", page_no
    )


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add the `n_found`, `n_offers` and `n_errors` counts and the `outcome` status derived from them."""
    n_offers, n_rejected, n_errors = (
        coalesce(array_size(name), lit(0)).cast("bigint")
        for name in ("accepted", "rejected", "errors")
    )
    outcome = (
        when((n_offers > 0) & (n_errors > 0), "both")
        .when(n_offers > 0, "offers")
        .when(n_errors > 0, "error")
        .when(n_rejected > 0, "all_rejected")
        .otherwise("silent")
    )
    return validated_df.withColumns(
        {
            "n_found": n_offers + n_rejected,
            "n_offers": n_offers,
            "n_errors": n_errors,
            "outcome": outcome,
        }
    )


def ranked_offers(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid offers for each captured flight, with seller, price, price rank and days to departure."""
    return select_accepted_offers(parse_and_validate(captures, rules))


def capture_errors(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return errors for captures that are unreadable or show an anti-bot check, promotion or landing page."""
    return explode_errors(with_errors(with_first_page(captures), rules))


def capture_outcomes(captures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify each capture by whether it produced offers, errors, both, only rejected offers, or nothing."""
    page_counts_df = captures.withColumn(
        "n_pages", coalesce(array_size("pages"), lit(0))
    )
    return with_outcome(parse_and_validate(page_counts_df, rules)).select(
        "path", "n_pages", "n_found", "n_offers", "n_errors", "outcome"
    )


@built_once
def _defect_reason() -> Column:
    missing_value_cases = [
        (~has_required_values(OFFER, columns), reason)
        for reason, columns in REQUIRED_COLUMNS_BY_DEFECT.items()
    ]
    return first_matching_case(
        [(~col("has_header"), "landing_page"), *missing_value_cases]
    )


@built_once
def _validation_columns(rules: Rules) -> tuple[Column, ...]:
    excluded_sellers = [seller.lower() for seller in rules.excluded_sellers]

    def rejection_reason(offer: Column) -> Column:
        return coalesce(
            "defect", when(offer["seller"].isin(excluded_sellers), "excluded_seller")
        )

    rejected = F.filter("offers", lambda offer: rejection_reason(offer).isNotNull())
    return (
        advance_days(col("flight_date"), col("search_date")).alias("advance_days"),
        F.filter("offers", lambda offer: rejection_reason(offer).isNull()).alias(
            "accepted"
        ),
        transform(
            rejected, lambda offer: offer.withField("reason", rejection_reason(offer))
        ).alias("rejected"),
    )
