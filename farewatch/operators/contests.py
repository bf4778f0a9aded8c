"""Pairwise aggregates for players that share a group, without producing a row per pair per group.

A self-join would expand a group of k players into k * k rows. Instead, each task pivots its groups into a
group-by-player matrix and aggregates over pairs of columns, so it emits a single partial result
per player pair for thousands of groups.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, struct
from pyspark.sql.pandas.types import to_arrow_schema

from farewatch.schemas import DOUBLE, LONG, TEXT, table

MAX_MATRIX_CELLS = 2**21

_SUMS_SCHEMA = table(
    n_met=LONG,
    a_lower=LONG,
    n_ties=LONG,
    log_ratio=DOUBLE,
    share=DOUBLE,
    share_log_ratio=DOUBLE,
)
_TOTALS_SCHEMA = table(table(a=TEXT, b=TEXT), _SUMS_SCHEMA)


def compute_pairwise_totals(
    scores_df: DataFrame,
    keys: Sequence[str],
    player_col: str,
    score_col: str,
    max_matrix_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Return one row per player pair `a` <= `b` that shares a group. Expects one positive score per group and player.

    `n_met` counts the shared groups, `a_lower` and `n_ties` count those where a's score is lower or equal, and
    `log_ratio` sums log(a's score / b's score). `share` and `share_log_ratio` are `n_met` and `log_ratio` with each
    group weighted by 1 / its size. When `a` equals `b`, `n_met` counts that player's groups with any other player.

    Groups are collected with only one entry per player, so their size is on the order of the square root of the
    result size at most. Matrices are limited to roughly `max_matrix_cells` cells, regardless of group size.
    """
    arrow_schema = to_arrow_schema(_TOTALS_SCHEMA)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in _aggregate_pairs(batch["entries"], max_matrix_cells):
                yield pa.record_batch(columns, arrow_schema)

    entry = struct(
        col(player_col).alias("player"), col(score_col).cast("double").alias("score")
    )
    groups_df = scores_df.groupBy(*keys).agg(collect_list(entry).alias("entries"))
    partial_totals_df = (
        groups_df.where(size("entries") > 1)
        .select("entries")
        .mapInArrow(aggregate_partition, _TOTALS_SCHEMA)
    )
    return partial_totals_df.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUMS_SCHEMA.names)
    )


def _aggregate_pairs(groups: pa.ListArray, max_matrix_cells: int) -> Iterator[list]:
    entries = groups.flatten()
    players = entries.field("player").unique().sort()
    if (
        len(groups) > 1
        and max(len(groups), len(players)) * len(players) > max_matrix_cells
    ):
        yield from _aggregate_pairs(groups[: len(groups) // 2], max_matrix_cells)
        yield from _aggregate_pairs(groups[len(groups) // 2 :], max_matrix_cells)
        return

    group_sizes = groups.value_lengths().to_numpy()
    indices = (
        np.repeat(np.arange(len(groups)), group_sizes),
        pc.index_in(entries.field("player"), players).to_numpy(),
    )
    scores, log_scores, present = np.zeros((3, len(groups), len(players)))
    scores[indices] = values = entries.field("score").to_numpy()
    log_scores[indices], present[indices] = np.log(values), 1
    weights = present / group_sizes[:, None]

    block_size = max(1, max_matrix_cells // len(players))
    for start in range(0, len(players), block_size):
        a_slice = slice(start, start + block_size)
        b_slice = slice(start, None)
        n_met = (present[:, a_slice].T @ present[:, b_slice]).astype(np.int64)
        n_lower = np.zeros_like(n_met)
        n_ties = np.zeros_like(n_met)
        for row, player_idx in enumerate(range(len(players))[a_slice]):
            group_scores = scores[present[:, player_idx] > 0]
            n_lower[row] = (
                group_scores[:, player_idx, None] < group_scores[:, b_slice]
            ).sum(axis=0)
            n_ties[row] = (
                group_scores[:, player_idx, None] == group_scores[:, b_slice]
            ).sum(axis=0)
        sums = {
            "n_met": n_met,
            "a_lower": n_lower,
            "n_ties": n_ties,
            "log_ratio": log_scores[:, a_slice].T @ present[:, b_slice]
            - present[:, a_slice].T @ log_scores[:, b_slice],
            "share": present[:, a_slice].T @ weights[:, b_slice],
            "share_log_ratio": log_scores[:, a_slice].T @ weights[:, b_slice]
            - weights[:, a_slice].T @ log_scores[:, b_slice],
        }
        a, b = np.nonzero(np.triu(n_met))
        yield [
            players.take(a + start),
            players.take(b + start),
            *(sums[name][a, b] for name in _SUMS_SCHEMA.names),
        ]
