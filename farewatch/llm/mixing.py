"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from farewatch.functions.columns import all_of, column, first_matching_case
from farewatch.llm.rows import unnest_columns, nest_columns
from farewatch.llm.texts import WORD_PATTERN
from farewatch.operators.skew import LookupTable
from farewatch.sources.workspace import materialize

# Each leaf's cutoff is narrowed down using the top 8 bits of the sampling key, then 16, 24 and all 64.
_RANGE_SHIFT_BITS = (56, 48, 40, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree, such as domain, language or source. Weights are relative among siblings.

    A null or unlisted key forms a node with the default weight. A weight of 0 excludes the whole subtree.
    """

    key: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        cases = (
            (name == key, lit(float(weight))) for key, weight in self.weights.items()
        )
        return first_matching_case(cases, "double").otherwise(
            float(self.default_weight)
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The mixture tree and its token budget: `tokens` if set, otherwise `share` times the available tokens.

    No leaf is read more than `max_epochs` times. The budget is capped at the total capacity of the tree.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or min(self.tokens or 0, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs a level, and its budget and epochs must not be negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count words as a proxy for tokens that needs no tokenizer."""
    return regexp_count(column(text_col).cast("string"), lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    token_count: Column,
    *,
    id_col: str = "doc_id"
) -> DataFrame:
    """Return one row per sampled document and zero-based `epoch`, with the document's `n_tokens`.

    Each leaf is treated as an unbounded sequence of epochs, each a seeded permutation of its documents, and
    contributes the prefix closest to its budget. Documents are never truncated, so a leaf can miss its budget by up
    to half a document, however long that is. Only the cutoff of each prefix is computed, from token sums over
    sampling key ranges. No leaf is sorted or collected, and the result does not depend on partitioning.

    Documents with a null or zero token count, such as null and empty texts, are never sampled. Rows that share an id,
    including null, have the same sampling key and are sampled together. Empty input gives empty output. Existing
    `epoch` and `n_tokens` columns are replaced; other columns pass through unchanged.
    """
    path = array(*(level.key.cast("string") for level in config.levels))
    sampling_cols = [
        path.alias("path"),
        column(id_col).alias("id"),
        token_count.cast("long").alias("tokens"),
    ]
    doc_sizes = materialize(docs.select(*sampling_cols), "sizes").where("tokens > 0")
    budgets = allocate_leaf_budgets(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply")), config
    )
    cutoffs = _find_budget_cutoffs(doc_sizes, budgets, config.seed)

    sample_key = _sampling_key(config.seed)
    in_last_epoch = (sample_key < col("range")) | (sample_key == col("range")) & (
        2 * col("rest") >= col("range_tokens")
    )
    n_epochs = when(col("tokens") > 0, col("full_epochs") + in_last_epoch.cast("long"))
    epochs = explode(when(n_epochs > 0, sequence(lit(0), (n_epochs - 1).cast("int"))))
    sampled = cutoffs.join(nest_columns(docs, *sampling_cols)).withColumn(
        "epoch", epochs
    )
    return unnest_columns(
        sampled, docs.columns, {"n_tokens": col("tokens"), "epoch": col("epoch")}
    )


def allocate_leaf_budgets(leaf_tokens: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer `budget` to each leaf, given its `path` of keys and its available tokens (`supply`).

    A node's capacity is the total capacity of its leaves. Budgets are allocated top-down within those limits, so a
    shortfall is redistributed to siblings first, and only the remainder goes to the ancestors' siblings.
    """
    weights = [
        level.weight_of(get("path", depth)) for depth, level in enumerate(config.levels)
    ]
    capacity = when(
        all_of(weight > 0 for weight in weights),
        floor(col("supply") * float(config.max_epochs)),
    )
    leaves = materialize(
        leaf_tokens.select("path", "supply", capacity.otherwise(0).alias("capacity")),
        "leaves",
    )
    target_tokens = (
        F.round(F.sum("supply") * float(config.share))
        if config.tokens is None
        else lit(config.tokens)
    )
    root_budget = least(target_tokens.cast("long"), F.sum("capacity"))
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        root_budget.alias("budget")
    )
    for depth, weight in enumerate(weights):
        parents = nodes.select(
            col("path").alias("parent"), col("budget").alias("shared")
        )
        children = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")
        )
        siblings = children.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        ).join(parents, "parent")
        nodes = _allocate_sibling_budgets(siblings)
    return nodes


def _allocate_sibling_budgets(siblings: DataFrame) -> DataFrame:
    """Split the parent's budget (`shared`) by weighted water-filling: each node gets min(capacity, weight * rate).

    Siblings saturate in order of capacity per weight. Each node's candidate rate assumes that all preceding nodes are
    saturated. A wrong assumption underestimates the rate, so the largest candidate is the one that uses up the budget.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(try_divide("capacity", "weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        col("shared") - F.sum("capacity").over(running_window) + col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(parent_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    uncapped_share = coalesce(
        F.max("rate").over(parent_window) * col("weight"), lit(0.0)
    )
    # Rounding the running total instead of each share keeps the sum exact.
    budget = col("reached") - lag("reached", 1, 0).over(ordered_window)
    return (
        siblings.withColumn("rate", try_divide(remaining_budget, remaining_weight))
        .withColumn("share", least("capacity", uncapped_share))
        .withColumn(
            "reached", F.round(F.sum("share").over(running_window)).cast("long")
        )
        .select("path", "supply", least(budget, "capacity").alias("budget"))
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return xxhash64(lit(seed).cast("long"), "full_epochs", "id")


def _find_budget_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> LookupTable:
    """Return each leaf's `full_epochs`, cutoff sampling key (`range`) and budget remaining at that key (`rest`)."""
    cutoffs = LookupTable(
        budgets.selectExpr(
            "path", "budget DIV supply AS full_epochs", "budget % supply AS rest"
        ),
        ["path"],
    )
    running_window = (
        Window.partitionBy("path")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_cutoff_range = lit(True)
    for bits in _RANGE_SHIFT_BITS:
        key_prefix = shiftright(_sampling_key(seed), bits)
        ranges = (
            cutoffs.join(doc_sizes)
            .where(in_cutoff_range)
            .groupBy("path", "full_epochs", "rest", key_prefix.alias("range"))
        )
        remaining_budget = (
            col("rest")
            - F.sum("range_tokens").over(running_window)
            + col("range_tokens")
        )
        range_totals = ranges.agg(F.sum("tokens").alias("range_tokens")).withColumn(
            "rest", remaining_budget
        )
        cutoffs = LookupTable(
            range_totals.where("rest >= 0 AND rest < range_tokens"), ["path"]
        )
        in_cutoff_range = key_prefix == col("range")
    return cutoffs
