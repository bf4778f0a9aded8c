"""Backfill offers from sellers that were added to the seller list after their captures were extracted."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from farewatch.plans.extract.trials import filter_captures_mentioning
from farewatch.plans.ingest.extractor import Extractor, RunReport
from farewatch.plans.ingest.publishing import Outputs
from farewatch.plans.store import Store
from farewatch.rules import Rules
from farewatch.schemas import LISTING_SCHEMA
from farewatch.sources.captures import CaptureTable


def backfill_sellers(
    store: Store,
    captures: DataFrame,
    rules: Rules,
    approved_sellers: Iterable[str],
    run_id: str,
    outputs: Outputs | None = None,
) -> RunReport:
    """Re-extract only the captures that mention a newly approved seller, regardless of the ledger.

    A new seller changes the ranks of the others, so all offers of an affected capture are appended alongside the
    existing rows, as for a changed file. `CurrentOffers` then keeps only the latest version of each capture.
    """
    extended_rules = rules.with_more_sellers(approved_sellers)
    affected = filter_captures_mentioning(
        captures, set(extended_rules.sellers) - set(rules.sellers)
    ).select(*LISTING_SCHEMA.names)
    return Extractor(store, CaptureTable(captures), extended_rules, outputs).reextract(
        run_id, affected
    )
