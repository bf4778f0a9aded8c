"""Near-duplicate detection for embeddings, using an exact metric range join over pivot-based cells."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from farewatch.functions.columns import column, record
from farewatch.llm.links import self_join_cells, with_components
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.vectors import to_matrix, is_finite
from farewatch.operators.skew import LookupTable
from farewatch.schemas import LONG, table
from farewatch.sources.workspace import materialize

# Absorbs rounding error in distances, which the square root amplifies near 0. It can only add candidates.
_TOLERANCE = 1e-6
_MAX_COSINES_PER_BATCH = 2**20
_MAX_PROBES_PER_BATCH = 256
# Sample sizes per group: candidates drawn per allowed pivot, and rows used to evaluate the pivots.
_DRAWS_PER_PIVOT, _TRIAL_ROWS = 4, 512


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    rows_per_pivot: int = 128,
    max_pivots: int = 1024,
    max_copies: float = 2.0,
    part_components: int = 2**21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors with the same `within` value and a double-precision cosine similarity of at least `threshold`.

    On the unit sphere this is a range join on Euclidean distance. Each vector is assigned to the cell of its nearest
    pivot and replicated to cells where the triangle inequality cannot rule out a match, so cells are joined
    independently and each link is found once. Exact duplicates are collapsed before the join, and cells with more than
    `part_components` vector elements are split. Within a cell, only vectors at a similar pivot distance are compared.

    Each group of n vectors samples up to sqrt(n / `rows_per_pivot`) pivots, capped at `max_pivots`. A trial on a
    sample then picks the pivot count that minimizes comparisons while keeping the average replication factor within
    `max_copies`, or as low as possible if no count does. These settings affect performance only, never the result.

    Returns one row per id: `vec_id`, `n_links` (number of directly linked vectors), `component_id` (the smallest id
    in the connected component) and `kept` (whether the row's id is the component id).

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null `within` value are
    never linked. Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the
    smallest valid vector. Empty input produces empty output, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    vector = column(vector_col)
    group = column(within) if within else lit(0)
    is_valid = group.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    content = when(is_valid, record(group=group, vector=vector))
    keyed_df = vectors.select(
        column(id_col).cast("long").alias("id"), content.alias("content")
    ).where("id IS NOT NULL")
    digest = when(
        col("content").isNotNull(),
        array(xxhash64("content"), xxhash64(lit(1), "content")),
    )
    deduplicated = keyed_df.groupBy("id").agg(F.min("content").alias("content"))
    items = materialize(deduplicated.withColumn("digest", digest), "items")
    duplicate_groups = items.where("digest IS NOT NULL").groupBy(
        "digest", "content.group", "content.vector"
    )
    distinct_vectors = materialize(
        duplicate_groups.agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "originals",
    )

    config = PartitioningConfig(
        math.sqrt(2 - 2 * threshold),
        rows_per_pivot,
        max_pivots,
        max_copies,
        part_components,
    )
    assigned = materialize(with_cells(distinct_vectors.drop("digest"), config), "cells")
    cell_members = assigned.select(
        "*", posexplode("cells").alias("visit", "pivot")
    ).select(
        struct("group", "pivot").alias("cell"),
        (col("visit") > 0).alias("is_visitor"),
        size("vector").alias("cost"),
        get("distances", "visit").alias("distance"),
        "id",
        "copies",
        "vector",
    )

    def find_links(
        tile: pa.Table, n_build_rows: int, first_probe: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        points = _l2_normalize(to_matrix(tile["vector"]))
        distances = tile["distance"].to_numpy()
        for build_rows, probe_rows in iter_candidate_blocks(
            distances, n_build_rows, first_probe, config.radius
        ):
            yield _find_similar_pairs(points, build_rows, probe_rows, threshold)

    link_stats = self_join_cells(cell_members, find_links, part_components)
    return with_components(
        items.select("id", "digest"), distinct_vectors, link_stats
    ).withColumnRenamed("id", "vec_id")


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings for partitioning groups of vectors into cells for a range join within `radius`."""

    radius: float
    rows_per_pivot: int
    max_pivots: int
    max_copies: float
    part_components: int

    def choose_pivots(
        self, sample: np.ndarray, max_count: int, n_rows: int
    ) -> list[int]:
        """Return the indices of up to `max_count` pivots in a randomly ordered sample of a group's `n_rows` unit vectors.

        Pivots are more than twice the radius apart, because a cell boundary through a tight cluster would replicate
        all of its members.
        """
        candidates = sample[: _DRAWS_PER_PIVOT * max_count]
        chosen = []
        is_eligible = np.ones(len(candidates), bool)
        while is_eligible.any() and len(chosen) < max_count:
            chosen.append(int(is_eligible.argmax()))
            is_eligible &= (
                _pairwise_distances(candidates, candidates[chosen[-1]])
                > 2 * self.radius + _TOLERANCE
            )
        return chosen[: self._best_count(sample[-_TRIAL_ROWS:], sample[chosen], n_rows)]

    def assigned(
        self, vectors: pa.ChunkedArray, pivots: pa.ChunkedArray
    ) -> tuple[pa.ChunkedArray, pa.ChunkedArray]:
        """Return each vector's cells and its distances to their pivots."""
        points = _l2_normalize(to_matrix(vectors, to_matrix(pivots).shape[1]))
        pivot_points = _l2_normalize(to_matrix(pivots, points.shape[1]))
        batch_size = max(1, _MAX_COSINES_PER_BATCH // len(pivots))
        cells, distances = [], []
        for batch in (
            points[start : start + batch_size]
            for start in range(0, len(points), batch_size)
        ):
            batch_cells = assign_pivot_cells(
                batch, pivot_points, np.full(len(batch), len(pivot_points)), self.radius
            )
            cells.append(batch_cells.to_arrow())
            distances.append(
                RaggedArray(
                    _pairwise_distances(batch, pivot_points)[
                        batch_cells.rows(), batch_cells.values
                    ],
                    batch_cells.offsets,
                ).to_arrow()
            )
        return pa.chunked_array(cells, pa.list_(pa.int64())), pa.chunked_array(
            distances, pa.list_(pa.float64())
        )

    def _best_count(self, sample: np.ndarray, pivots: np.ndarray, n_rows: int) -> int:
        costs = {}
        for count in np.unique(
            np.geomspace(1, len(pivots), 16).round().astype(int)
        ).tolist():
            cells = assign_pivot_cells(
                sample, pivots[:count], np.full(len(sample), count), self.radius
            )
            primary_fractions = np.bincount(
                cells.values[cells.offsets[:-1]], minlength=count
            ) / len(sample)
            replica_fractions = (
                np.bincount(cells.values, minlength=count) / len(sample)
                - primary_fractions
            )
            parts = (
                np.array([primary_fractions, replica_fractions])
                * n_rows
                * sample.shape[1]
                / self.part_components
            )
            primary_parts, replica_parts = np.maximum(1, np.ceil(parts))
            # In a split cell, a vector is shuffled once for each part it is joined with.
            replication_factor = (
                primary_fractions @ (primary_parts + replica_parts - 1)
                + replica_fractions @ primary_parts
            )
            costs[count] = max(
                replication_factor, self.max_copies
            ), primary_fractions @ (primary_fractions / 2 + replica_fractions)
        return min(costs, key=costs.get)


def with_cells(df: DataFrame, config: PartitioningConfig) -> DataFrame:
    """Add `cells` (primary cell first) and the `distances` to their pivots to rows of (`group`, `id`, `vector`).

    Pivots are neither collected nor broadcast. A large group is hash-partitioned into slices of about
    `part_components` vector elements, and its pivots are replicated to each slice. A small group forms a single cell.
    """
    n_slices = ceil(F.sum(size("vector")) / config.part_components).alias("n_slices")
    group_sizes = df.groupBy("group").agg(F.count("*").alias("n_rows"), n_slices)
    large_groups = LookupTable(
        group_sizes.where(col("n_rows") > config.rows_per_pivot), ["group"]
    )
    large_groups_df = large_groups.join(df)
    input_cols = df.columns

    def assign_cells(members: pa.Table, pivots: pa.Table) -> pa.Table:
        cells, distances = config.assigned(
            members["vector"], pivots.sort_by("id")["vector"]
        )
        return (
            members.select(input_cols)
            .append_column("cells", cells)
            .append_column("distances", distances)
        )

    slices = large_groups_df.withColumn(
        "slice", pmod(xxhash64("id", lit(1)), "n_slices")
    ).groupBy("group", "slice")
    replicated_pivots = _sample_pivots(large_groups_df, config).withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )
    schema = table(df.schema, cells=ArrayType(LONG), distances=ArrayType(DoubleType()))
    assigned = slices.cogroup(replicated_pivots.groupBy("group", "slice")).applyInArrow(
        assign_cells, schema
    )
    return assigned.union(
        large_groups.join(df, "left_anti").selectExpr("*", "array(0L)", "array(0D)")
    )


def _sample_pivots(df: DataFrame, config: PartitioningConfig) -> DataFrame:
    """Select each group's pivot rows from a deterministic sample of bounded size."""
    pivot_limit = least(
        ceil(sqrt(col("n_rows") / config.rows_per_pivot)), lit(config.max_pivots)
    )
    hashed_df = df.withColumns(
        {"draw": xxhash64("id") / 2.0**64 + 0.5, "wanted": pivot_limit}
    )
    sample = hashed_df.where(
        col("draw") * col("n_rows") <= _DRAWS_PER_PIVOT * col("wanted") + _TRIAL_ROWS
    )

    def select_pivots(group_sample: pa.Table) -> pa.Table:
        group_sample = group_sample.sort_by("draw")
        points = _l2_normalize(to_matrix(group_sample["vector"]))
        max_count = group_sample["wanted"][0].as_py()
        return group_sample.take(
            config.choose_pivots(points, max_count, group_sample["n_rows"][0].as_py())
        )

    return materialize(
        sample.groupBy("group").applyInArrow(select_pivots, sample.schema), "pivots"
    )


def assign_pivot_cells(
    points: np.ndarray, pivots: np.ndarray, n_pivots: np.ndarray, radius: float
) -> RaggedArray:
    """Return each unit vector's primary cell among the first `n_pivots`, followed by the cells it is replicated to.

    If x has nearest pivot p and a match y has nearest pivot q, then
    d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r.
    In high dimensions nearly all pivots pass that test. However, the segment from x to y also crosses the hyperplane
    bisecting p and q, so x lies within r of that boundary: d(x, q)^2 - d(x, p)^2 <= 2r d(p, q).

    Both bounds hold in either direction, so each pair of cells only needs one-way replication. The parity of the
    cell ids picks the direction, to balance the load.
    """
    cell_ids = np.arange(len(pivots))
    distances = _pairwise_distances(points, pivots)
    distances[cell_ids >= n_pivots[:, None]] = np.inf
    primary_cell = distances.argmin(axis=1, keepdims=True)
    min_distance = distances.min(axis=1, keepdims=True)
    in_range = distances <= min_distance + 2 * radius + _TOLERANCE
    near_boundary = (
        distances**2 - min_distance**2
        <= 2 * radius * _pairwise_distances(pivots[primary_cell[:, 0]], pivots)
        + _TOLERANCE
    )
    replica_mask = (
        in_range
        & near_boundary
        & np.where(
            (cell_ids + primary_cell) % 2 == 0,
            cell_ids < primary_cell,
            cell_ids > primary_cell,
        )
    )
    cell_mask = np.hstack([np.ones_like(primary_cell, bool), replica_mask])
    return RaggedArray.of_lengths(
        np.hstack([primary_cell, np.broadcast_to(cell_ids, replica_mask.shape)])[
            cell_mask
        ],
        cell_mask.sum(axis=1),
    )


def iter_candidate_blocks(
    distances: np.ndarray, n_build_rows: int, first_probe: int, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded (build, probe) blocks of a tile's row indices that cover each candidate pair once.

    The pivot distances of two matching vectors differ by at most the radius, so probe rows with similar distances
    are compared only with one distance band of the build rows. A self-join block yields the same array object twice.
    """
    build_rows = np.argsort(distances[:n_build_rows])
    probe_only_rows = n_build_rows + np.argsort(distances[n_build_rows:])
    sorted_distances = distances[build_rows]
    max_gap = radius + _TOLERANCE
    block_size = _MAX_COSINES_PER_BATCH // _MAX_PROBES_PER_BATCH
    for side in (
        (build_rows, probe_only_rows)
        if first_probe < n_build_rows
        else (probe_only_rows,)
    ):
        for start in range(0, len(side), _MAX_PROBES_PER_BATCH):
            probe_rows = side[start : start + _MAX_PROBES_PER_BATCH]
            band_start, band_end = np.searchsorted(
                sorted_distances,
                [
                    distances[probe_rows[0]] - max_gap,
                    distances[probe_rows[-1]] + max_gap,
                ],
            )
            if side is build_rows:
                yield probe_rows, probe_rows
            band = build_rows[band_start : start if side is build_rows else band_end]
            yield from (
                (band[offset : offset + block_size], probe_rows)
                for offset in range(0, len(band), block_size)
            )


def _find_similar_pairs(
    points: np.ndarray, build_rows: np.ndarray, probe_rows: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.divmod(
        np.flatnonzero(points[build_rows] @ points[probe_rows].T >= threshold),
        len(probe_rows),
    )
    is_unique_pair = (build_rows is not probe_rows) | (left < right)
    endpoints = build_rows[left[is_unique_pair]], probe_rows[right[is_unique_pair]]
    return np.minimum(*endpoints), np.maximum(*endpoints)


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each unit vector in `points` to each unit vector in `others`."""
    return np.sqrt(np.maximum(2 - 2 * points @ others.T, 0))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Dividing by the largest magnitude first avoids overflow and underflow when squaring."""
    scaled = matrix.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled
