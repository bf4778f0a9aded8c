"""Detect failure pages not yet covered by a rule, among captures that produced neither offers nor errors.

First-page lines are normalized to templates by masking numbers and codes. A template is discriminative if it
appears in several such captures and rarely in captures with offers. Most of those captures must also show no search
result: a result page whose offers were rejected needs better parsing, not an error rule. This requires only
per-template counts, so there is no pairwise page comparison, and shared boilerplate is filtered out automatically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    format_string,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from farewatch.functions.first_page import get_first_page
from farewatch.functions.lines import split_lines
from farewatch.operators.skew import LookupTable
from farewatch.plans.extract.findings import parse_and_validate, with_outcome
from farewatch.rules import DEFAULT_RULES, Rules
from farewatch.sources.workspace import materialize


def group_by_line_templates(
    captures: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_pages: int = 2,
    min_precision: float = 0.95,
) -> DataFrame:
    """Return (path, outcome, page_group, proposed_rule, n_false_alarms) for captures with neither offers nor errors.

    A capture's discriminative templates with the same document frequency form one message. The capture is grouped
    by the message with the highest word count weighted by log frequency, so a ticket number common to all failure
    pages does not merge groups and an optional line does not split them.

    `page_group` is the message's top line, `proposed_rule` is a regex for `PageRule`, and `n_false_alarms` counts
    the captures with offers that also contain that line. Captures without a discriminative template are grouped by
    the reason they have no offers, and get no rule.
    """
    templates_df = captures.withColumn(
        "wording", _line_templates(get_first_page(col("pages")))
    )
    has_no_result = (col("outcome") == "silent") | (
        col("flight_date").isNull() & col("stop_type").isNull()
    )
    pages_df = with_outcome(parse_and_validate(templates_df, rules)).select(
        "path", "wording", "outcome", "defect", has_no_result.alias("failed")
    )
    pages_df = materialize(pages_df, "wording").where(col("outcome") != "error")
    is_unexplained = col("outcome").isin("silent", "all_rejected")

    n_pages = col("n_pages")
    n_false_alarms = col("n_false_alarms")
    discriminative_df = (
        pages_df.select(
            "outcome", "failed", posexplode("wording").alias("place", "line")
        )
        .groupBy("line")
        .agg(
            count_if(is_unexplained).alias("n_pages"),
            count_if(~is_unexplained).alias("n_false_alarms"),
            count_if("failed").alias("n_failed"),
            avg("place").alias("usual_place"),
        )
        .where(
            (n_pages >= min_pages)
            & (n_pages >= min_precision * (n_pages + n_false_alarms))
        )
        .where(2 * col("n_failed") > n_pages)
    )

    fallback_reason = (
        when(array_size("wording") == 0, "no_wording")
        .when(col("outcome") == "silent", "no_offers")
        .otherwise(coalesce("defect", lit("excluded_seller")))
    )
    capture_keys = ["path", "outcome", "lack"]
    lines_df = (
        pages_df.where(is_unexplained)
        .withColumn("lack", fallback_reason)
        .select(*capture_keys, explode_outer("wording").alias("line"))
    )
    messages_df = (
        LookupTable(discriminative_df, ["line"])
        .join(lines_df, "left")
        .groupBy(*capture_keys, "n_pages")
        .agg(
            (F.sum(regexp_count("line", lit(r"\p{L}+"))) * log1p(n_pages)).alias(
                "weight"
            ),
            F.min(
                when(n_pages.isNotNull(), struct("usual_place", "line", n_false_alarms))
            ).alias("top"),
        )
    )
    top_message_df = messages_df.groupBy(*capture_keys).agg(
        F.max(struct("weight", "top"))["top"].alias("top")
    )
    return top_message_df.select(
        "path",
        "outcome",
        coalesce("top.line", format_string("(%s)", "lack")).alias("page_group"),
        _template_to_regex(col("top.line")).alias("proposed_rule"),
        "top.n_false_alarms",
    )


def summarize_proposed_rules(groups_df: DataFrame) -> DataFrame:
    """For each rule proposed by `group_by_line_templates`, count its captures and how many of them have no price."""
    return (
        groups_df.where(col("proposed_rule").isNotNull())
        .groupBy("proposed_rule", col("page_group").alias("wording"), "n_false_alarms")
        .agg(
            count("*").alias("n_captures"),
            count_if(col("outcome") == "silent").alias("n_silent"),
            F.min("path").alias("example_path"),
        )
    )


def _line_templates(page: Column) -> Column:
    """Return a page's distinct lines that contain words but no price, masking each token with a digit as '0'."""

    def mask_digit_tokens(line: Column) -> Column:
        return regexp_replace(
            regexp_replace(line, r"(?U)\s+", " "), "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "0"
        )

    non_price_lines = F.filter(
        split_lines(lower(page)), lambda line: ~line.contains("$")
    )
    return array_distinct(
        F.filter(
            transform(non_price_lines, mask_digit_tokens),
            lambda line: line.rlike(r"\p{L}{3}"),
        )
    )


def _template_to_regex(template: Column) -> Column:
    """Convert a line template to a regex that matches the whole line."""
    escaped = regexp_replace(template, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    pattern = replace(
        replace(escaped, lit("0"), lit(r"\S*[0-9]\S*")), lit(" "), lit(r"\s+")
    )
    return concat(lit(r"(?<!\V)\h*"), pattern, lit(r"\h*(?!\V)"))
