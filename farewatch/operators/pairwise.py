"""Utilities for fitting one parameter per player to a table of pairwise totals."""

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farewatch.sources.workspace import materialize

MAX_PLAYERS = 1_000_000
_MAX_ITERATIONS = 1000
_LBFGS_HISTORY_SIZE = 30
_TOLERANCE = 1e-12

PairArrays = Mapping[str, np.ndarray]
PairTermsFn = Callable[[PairArrays], Sequence[tuple[np.ndarray, np.ndarray]]]


class PairTable:
    """Materialized output of `compute_pairwise_totals`, aggregated with one Spark job per optimizer iteration.

    As in MLlib, the pairs stay distributed while the driver holds the model, one parameter per player.
    Raises `ValueError` if there are more than `MAX_PLAYERS` players.
    """

    def __init__(self, totals_df: DataFrame):
        materialized_df = materialize(totals_df, "pairs")
        self._own = materialized_df.where(col("a") == col("b")).select(
            col("a").alias("player"), "n_met"
        )
        self._pairs = materialized_df.where(col("a") != col("b"))
        self.players = (
            self._own.select("player")
            .limit(MAX_PLAYERS + 1)
            .toArrow()["player"]
            .combine_chunks()
            .sort()
        )
        if len(self.players) > MAX_PLAYERS:
            raise ValueError(
                f"There are over {MAX_PLAYERS} players; are their names free of noise?"
            )

    def sums(self, terms_fn: PairTermsFn, n_terms: int) -> np.ndarray:
        """Sum each term's contributions to `a` and `b` by player, returning an (n_terms, n_players) array.

        `terms_fn` receives `a` and `b` as indices into `players`.
        """
        players = self.players
        n_cells = n_terms * len(self.players)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((n_terms, len(players)))
            for pairs in (_to_numpy_arrays(batch, players) for batch in batches):
                for total, (a_terms, b_terms) in zip(
                    totals, terms_fn(pairs), strict=True
                ):
                    total += np.bincount(
                        pairs["a"], a_terms, len(players)
                    ) + np.bincount(pairs["b"], b_terms, len(players))
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "part": totals[totals != 0]}
            )

        cell_sums = (
            self._pairs.mapInArrow(sum_partition, "cell long, part double")
            .groupBy("cell")
            .sum("part")
            .toArrow()
        )
        return (
            np.bincount(cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), n_cells)
            .astype(float)
            .reshape(n_terms, len(players))
        )

    def per_player(self, **columns: np.ndarray) -> DataFrame:
        """Join (player, n_met) with arrays of fitted values, which must be in the same order as `players`."""
        fitted_df = self._own.sparkSession.createDataFrame(
            pa.table({"player": self.players, **columns})
        )
        return self._own.join(fitted_df, "player")


def minimize(
    derivatives_fn: Callable[[np.ndarray], Sequence[np.ndarray]], n_params: int
) -> np.ndarray:
    """Return the zero-mean parameter vector that minimizes a convex function, using L-BFGS.

    `derivatives_fn` returns the gradient and the Hessian diagonal, and is called about once per iteration. Steps are
    capped at 2 per parameter, and the line search backtracks when a step overshoots the minimum by a wide margin.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    if not n_params:
        return params
    gradient, hessian_diag = derivatives_fn(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient / hessian_diag).max() < _TOLERANCE:
            return params
        step = -_apply_inverse_hessian(gradient, hessian_diag, history)
        step = (step - step.mean()) / max(1.0, np.abs(step).max() / 2)
        while (
            (slope := (next_derivatives := derivatives_fn(params + step))[0] @ step)
            > -0.8 * (gradient @ step)
            > 0
        ):
            step *= (gradient @ step) / (gradient @ step - slope)
        if (next_derivatives[0] - gradient) @ step > 0:
            history.append((step, next_derivatives[0] - gradient))
        params, (gradient, hessian_diag) = params + step, next_derivatives
    raise ArithmeticError("The fit did not converge")


def _apply_inverse_hessian(
    vector: np.ndarray, hessian_diag: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past (step, gradient delta) pairs, starting from the Hessian diagonal."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    vector = vector / hessian_diag
    for step, gradient_delta in history:
        vector = (
            vector
            + (alphas.pop() - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector


def _to_numpy_arrays(batch: pa.RecordBatch, players: pa.Array) -> PairArrays:
    player_indices = {side: pc.index_in(batch[side], players) for side in ("a", "b")}
    return {
        name: np.asarray(player_indices.get(name, batch[name]))
        for name in batch.schema.names
    }
