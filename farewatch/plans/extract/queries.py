"""Extraction queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farewatch.plans.extract import (
    blind_spots,
    failure_pages,
    findings,
    parsing,
    trials,
)
from farewatch.sources.tables import read_captures, read_rules, read_table
from farewatch.sources.workspace import new_work_folder, write_and_read


def ranked_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validated offers from all captures.

    This is the base table for everything downstream: one row per seller and price, with its flight and rank.
    """
    return findings.ranked_offers(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def flight_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each capture's airline, times, stops and flight date.

    A valid offer requires all of these fields, so check here first when a page produces no offers.
    """
    return parsing.flight_headers(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def capture_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the failed captures, with a text snippet showing each failure.

    Tells operators when a scraper was blocked or sent to the wrong page.
    """
    return findings.capture_errors(read_captures(spark, tables_dir))


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the numbered lines of each capture's offer section.

    This is the exact input to the later parsing steps, which helps when debugging a misparsed page.
    """
    return parsing.capture_lines(read_captures(spark, tables_dir))


def tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the seller and price detected on each line.

    Shows which names and amounts were recognised before pairing.
    """
    return parsing.tagged_lines(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def paired_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ranked (seller, price) pairs of each capture, before validation.

    Compare with the validated offers to distinguish pairing errors from header parsing errors.
    """
    return parsing.paired_offers(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def rejected_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the offers that fail validation to a quarantine table, and return that table.

    A site layout change shows up here as a spike in one rejection reason instead of going unnoticed.
    """
    validated_df = findings.parse_and_validate(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )
    return write_and_read(
        findings.select_rejected_offers(validated_df),
        new_work_folder(spark, "quarantine"),
    )


def capture_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the extraction outcome of every capture.

    Captures with neither offers nor errors appear in no other table.
    """
    return findings.capture_outcomes(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def repeated_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate captures saved under different names.

    The ledgers deduplicate by id and path, so they miss these copies and their offers are double-counted.
    """
    return blind_spots.find_duplicate_captures(
        read_table(spark, tables_dir, "captures")
    )


def unlisted_seller_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text preceding prices that were not matched to a seller.

    Text that recurs in many captures is probably a seller missing from the seller list.
    """
    return blind_spots.unlisted_seller_candidates(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def discover_failure_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the captures with neither offers nor errors by the text of their first page.

    A large group with distinctive text indicates a failure page that no rule covers yet.
    """
    return failure_pages.group_by_line_templates(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def proposed_error_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the error rules suggested by `discover_failure_pages`, with the number of captures each would cover."""
    return failure_pages.summarize_proposed_rules(
        discover_failure_pages(spark, tables_dir)
    )


def suggested_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return unlisted seller candidates, checking their prices against the other offers in the same capture.

    Fees and instalments recur as often as sellers do, but they are far cheaper than any fare.
    """
    return trials.suggest_sellers(
        read_captures(spark, tables_dir), read_rules(spark, tables_dir)
    )


def new_sellers_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the offers each seller would gain or lose if all plausible candidates were added to the seller list."""
    captures = read_captures(spark, tables_dir)
    rules = read_rules(spark, tables_dir)
    proposed_rules = rules.with_more_sellers(
        trials.collect_plausible_sellers(captures, rules)
    )
    return trials.rule_change_impact(captures, rules, proposed_rules)
