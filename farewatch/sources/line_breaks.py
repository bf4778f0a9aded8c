"""Reassemble multiline CSV records so that files with quoted line breaks can be read in parallel.

Spark's reader assigns such a file to one task, because a split cannot tell whether it starts inside a quoted field.
Counting quotes is not enough, since a stray quote does not open a field. Each block of lines is therefore parsed from
both initial states, outside and inside a quoted field, which shows whether it preserves, flips or resets the state.
These transitions compose, so a prefix scan within each split and across a file's splits gives each block's true state.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from farewatch.functions.quoting import has_unclosed_quote, split_records

LINES_PER_BLOCK = 256
# Without this limit, an unclosed quote would collect the rest of its split into a single row.
MAX_RECORD_BYTES = 2**24

_SPLIT_KEY = ["_path", "_split"]
_BLOCK_KEY = [*_SPLIT_KEY, "block"]


def join_records(
    lines: DataFrame,
    longest: int = MAX_RECORD_BYTES,
    block_lines: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Assemble lines into (_path, _split, _row, value) records, with `_split` and `_row` preserving file order.

    `lines` has the same columns plus `delimiter`. The text is shuffled once, and only records that cross a block
    boundary are shuffled again. If such a record spans three splits, or exceeds `longest` bytes within one, it yields
    a row with an unclosed quote, which marks its file as suspect. A block with invalid UTF-8 yields a single null.
    """
    text = array_join(
        sort_array(collect_list(struct("_row", "value")))["value"], "\n"
    ).alias("text")
    # A nullable join key would add a filter to one side of the join and prevent the two sides from reusing the shuffle.
    numbered_df = lines.selectExpr("*", f"coalesce(_row DIV {block_lines}, 0) AS block")
    blocks_df = numbered_df.groupBy(*_BLOCK_KEY).agg(
        text, F.max("delimiter").alias("delimiter")
    )
    requoted_text = expr(
        """IF(is_valid_utf8(text), IF(starts_inside, '"' || text, text), NULL)"""
    )
    parsed_df = blocks_df.join(_compute_quote_states(blocks_df), _BLOCK_KEY).withColumn(
        "found", split_records(requoted_text, col("delimiter"))
    )
    fragments_df = (
        parsed_df.selectExpr("*", "size(found) - 1 AS last")
        .selectExpr("*", "posexplode_outer(found)")
        .selectExpr(
            *_SPLIT_KEY,
            f"block * {block_lines} + pos AS _row",
            "IF(starts_inside AND pos = 0, substr(col, 2), col) AS value",
            "col IS NULL OR NOT (starts_inside AND pos = 0) AS starts",
            "col IS NULL OR NOT (ends_inside AND pos = last) AS ends",
            "previous",
        )
    )
    complete_df = fragments_df.where("starts AND ends").select(
        *_SPLIT_KEY, "_row", "value"
    )
    return complete_df.union(
        _assemble_multiline_records(
            fragments_df.where("NOT (starts AND ends)"), longest
        )
    )


def _compute_quote_states(blocks_df: DataFrame) -> DataFrame:
    """Return whether each block `starts_inside` and `ends_inside` a quoted field, and its file's `previous` split."""
    file_window = Window.partitionBy("_path").orderBy("_split")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("block")
    cumulative_df = _accumulate_transitions(
        _compute_transitions(blocks_df), split_window
    )
    totals_df = cumulative_df.groupBy(*_SPLIT_KEY).agg(
        *(max_by(name, "block").alias(name) for name in ("flip", "reset"))
    )
    start_state = lag(coalesce("reset", "flip"), 1, 0).over(file_window)
    prev_split = lag("_split").over(file_window)
    splits_df = _accumulate_transitions(totals_df, file_window).select(
        *_SPLIT_KEY, start_state.alias("carried"), prev_split.alias("previous")
    )
    end_states_df = cumulative_df.join(splits_df, _SPLIT_KEY).selectExpr(
        "*", "coalesce(reset, (carried + flip) % 2) = 1 AS ends_inside"
    )
    starts_inside = coalesce(
        lag("ends_inside").over(split_window), col("carried") == 1
    ).alias("starts_inside")
    return end_states_df.select(*_BLOCK_KEY, starts_inside, "ends_inside", "previous")


def _compute_transitions(blocks_df: DataFrame) -> DataFrame:
    """Return whether each block inverts the quote state (`flip`) or sets it (`reset`). State 1 is inside quotes."""
    text = col("text")
    delimiter = col("delimiter")
    opens_quote, stays_quoted = (
        has_unclosed_quote(variant, delimiter)
        for variant in (text, concat(lit('"'), text))
    )
    transition_exprs = (
        "int(opens AND NOT stays) AS flip",
        "IF(opens = stays, int(opens), NULL) AS reset",
    )
    return blocks_df.withColumns(
        {"opens": opens_quote, "stays": stays_quoted}
    ).selectExpr(*_BLOCK_KEY, *transition_exprs)


def _accumulate_transitions(transitions_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose each transition with all preceding ones by applying later flips to the latest reset, if any."""
    parity_df = transitions_df.withColumn(
        "flip", F.sum("flip").over(_cumulative_window(order)) % 2
    )
    latest_reset = last(col("reset") + col("flip"), ignorenulls=True).over(
        _cumulative_window(order)
    )
    return parity_df.withColumn("reset", (latest_reset + col("flip")) % 2)


def _cumulative_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _assemble_multiline_records(fragments_df: DataFrame, longest: int) -> DataFrame:
    """Concatenate fragments into records. Record 0 of a split continues the previous split's unterminated record."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("_row")
    record_window = Window.partitionBy(*_SPLIT_KEY, "record")
    keyed_df = fragments_df.withColumn(
        "record", count_if("starts").over(_cumulative_window(split_window))
    ).withColumns(
        {
            "home": when(col("record") == 0, col("previous")).otherwise(col("_split")),
            "number": when(
                bool_or("ends").over(record_window), col("record")
            ).otherwise(0),
            "fits": F.sum(octet_length("value") + 1).over(record_window) <= longest,
        }
    )
    start_position = F.min(struct("_split", "_row")).alias("place")
    sorted_fragments = sort_array(
        collect_list(when(col("fits"), struct("_split", "_row", "value")))
    )
    value = (
        when(bool_and("fits"), array_join(sorted_fragments["value"], "\n"))
        .otherwise('"')
        .alias("value")
    )
    return (
        keyed_df.groupBy("_path", "home", "number")
        .agg(start_position, value)
        .select("_path", "place.*", "value")
    )
