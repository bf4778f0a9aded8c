"""Vector approximation files (VA-files): vectors quantized to one byte per component, with inner product bounds.

The distance to a query is the negated inner product, so the lower bound on a distance is the negated upper bound
(`highest`) on the score of the vector's grid cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_BOUNDS_PER_BATCH = 2**21
_LONG_LIMIT = 2.0**63


class Candidates(NamedTuple):
    """Candidate (query index, row index) pairs, with lower and upper bounds on each pair's score."""

    queries: np.ndarray
    rows: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def take(self, indices: np.ndarray) -> Candidates:
        return Candidates(*(field[indices] for field in self))

    def in_bound_order(self) -> Candidates:
        """Sort by query index, then by descending upper bound."""
        return self.take(np.lexsort((-self.highest, self.queries)))


class ApproximationFile(NamedTuple):
    """The quantized vectors of a shard. Each component lies between `origin + cell * step` and one step above it."""

    ids: np.ndarray
    origin: np.ndarray
    step: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> ApproximationFile:
        """Quantize each dimension into equal-width bins. Values are halved before subtracting to avoid overflow."""
        origin = vectors.min(axis=0).astype(np.float64)
        half_offsets = vectors / 2 - origin / 2
        half_step = np.maximum(
            half_offsets.max(axis=0) / 2**bits, np.finfo(np.float64).tiny
        )
        return cls(
            ids,
            origin,
            2 * half_step,
            np.minimum(half_offsets / half_step, 2**bits - 1).astype(np.uint8),
        )

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> Iterator[ApproximationFile]:
        """Deserialize the approximation files written by `to_row`."""
        for *list_fields, cells in zip(*batch.select(cls._fields).columns):
            ids, origin, step = (field.values.to_numpy() for field in list_fields)
            yield cls(
                ids,
                origin,
                step,
                np.frombuffer(cells.as_buffer(), np.uint8).reshape(len(ids), -1),
            )

    def to_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[self.ids], [self.origin], [self.step], [self.cells.tobytes()]],
            list(self._fields),
        )

    def scan(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[Candidates]:
        """Yield the rows that may be in a query's top `k` and reach its minimum score, excluding self-matches by id.

        All cells have the same size, so one float32 matrix multiplication scores every cell centre. The bounds
        are widened by its worst-case rounding error.
        """
        cells = self.cells.astype(np.float32)
        dim = self.cells.shape[1]
        limit = _LONG_LIMIT if queries.dtype.kind == "i" else np.inf
        radius = self.step * (0.5 + (dim + 4) * 2.0**-15) + 1e-9 * np.abs(self.origin)
        batch_size = max(1, _MAX_BOUNDS_PER_BATCH // max(len(cells), dim))
        for start in range(0, len(queries), batch_size):
            batch = pad_or_truncate(queries[start : start + batch_size], dim).astype(
                np.float64
            )
            base = batch @ (self.origin + self.step / 2)
            max_error = np.abs(batch) @ radius
            weights = batch * self.step
            scale = np.abs(weights).max(axis=1, initial=np.finfo(np.float64).tiny)
            approx_scores = (weights / scale[:, None]).astype(np.float32) @ cells.T
            # Use k + 1 because one of the top rows may be the query itself.
            threshold = np.maximum(
                min_scores[start : start + batch_size],
                base + scale * _nth_score_lower_bound(approx_scores, k + 1) - max_error,
            )
            threshold = np.where(
                threshold > -limit, np.minimum(threshold, limit), -np.inf
            )
            with np.errstate(over="ignore"):
                approx_threshold = ((threshold - max_error - base) / scale).astype(
                    np.float32
                )
            query_idx, rows = np.divmod(
                np.flatnonzero(approx_scores >= approx_threshold[:, None]), len(cells)
            )
            estimate, margin = (
                base[query_idx] + scale[query_idx] * approx_scores[query_idx, rows],
                max_error[query_idx],
            )
            bounds = (
                np.clip(bound, -limit, limit)
                for bound in (estimate - margin, estimate + margin)
            )
            yield Candidates(start + query_idx, rows, *bounds).take(
                self.ids[rows] != query_ids[start + query_idx]
            )


def refine_top_k(
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact scores of the top `k` of `rows`, which must be sorted by descending upper bound.

    Exact vectors are read in growing batches until no remaining candidate can match the kth score.
    """
    top_ids = ids[:0]
    scores = np.empty(0, query.dtype)
    n_read = 0
    while n_read < len(rows) and (
        len(top_ids) < k or upper_bounds[n_read] >= scores[-1]
    ):
        batch = rows[n_read : 2 * n_read + k]
        top_ids = np.concatenate([top_ids, ids[batch]])
        scores = np.concatenate([scores, _compute_exact_scores(vectors[batch], query)])
        top_idx = np.lexsort((~top_ids, scores))[::-1][:k]
        top_ids = top_ids[top_idx]
        scores = scores[top_idx]
        n_read = n_read + len(batch)
    return top_ids, scores


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate each row to `width`, preserving its inner products with vectors of that width."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _nth_score_lower_bound(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a lower bound on each row's nth largest score, using the nth largest chunk maximum to avoid a sort."""
    if scores.shape[1] < n:
        return np.full(len(scores), -np.inf)
    chunk_maxima = np.maximum.reduceat(
        scores,
        np.arange(0, scores.shape[1], max(1, scores.shape[1] // (8 * n))),
        axis=1,
    )
    return np.partition(chunk_maxima, -n, axis=1)[:, -n]


def _compute_exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Rows are summed independently so equal vectors tie regardless of position."""
    if (
        query.dtype.kind == "f"
        or (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max() < 2.0**62
    ):
        return (vectors * query).sum(axis=1)
    return np.clip(
        vectors.astype(object) @ query.astype(object), -(2**63), 2**63 - 1
    ).astype(np.int64)
