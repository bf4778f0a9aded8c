"""Ingest offers from manually maintained spreadsheets, applying the same validation rules as for extracted offers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, regexp_extract

from farewatch.functions.dates import (
    DAY_FIRST_DATE_PATTERN,
    advance_days,
    parse_day_first_date,
)
from farewatch.functions.files import route_of
from farewatch.functions.prices import typed_price
from farewatch.operators.conform import has_required_values, uppercase_string_columns
from farewatch.operators.ordering import with_rank
from farewatch.plans.store import Store
from farewatch.rules import DEFAULT_RULES, Rules
from farewatch.schemas import OFFER_COLUMNS


def parse_sheet_offers(
    report_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse text cells into typed columns and rank prices per file name. Invalid rows are dropped only after ranking."""
    priced = report_rows.withColumn("price", typed_price(col("price"))).where(
        col("file_name").isNotNull()
    )
    parsed = with_rank(priced, ["file_name"], "price", "price_rank").withColumns(
        {
            "flight_date": parse_day_first_date(col("flight_date")),
            "search_date": parse_day_first_date(
                regexp_extract("search_stamp", DAY_FIRST_DATE_PATTERN, 0)
            ),
            "route": route_of(col("file_name")),
        }
    )
    offers = parsed.withColumn(
        "advance_days", advance_days(col("flight_date"), col("search_date"))
    )
    is_excluded = lower("seller").isin(
        [seller.lower() for seller in rules.excluded_sellers]
    )
    return uppercase_string_columns(
        offers.where(
            has_required_values(offers.schema, OFFER_COLUMNS) & ~is_excluded
        ).select(*OFFER_COLUMNS)
    )


def append_sheets(
    store: Store, report_rows: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append the valid rows to the master table as one run, and return that run's rows as stored."""
    with store.master.begin(run_id) as draft:
        return store.append_offers(
            draft, run_id, parse_sheet_offers(report_rows, rules)
        )
