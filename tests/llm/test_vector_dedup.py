import math

import numpy as np
import pytest

from farewatch.llm import queries, sql
from farewatch.llm.vector_dedup import (
    PartitioningConfig,
    group_similar_vectors,
    assign_pivot_cells,
    iter_candidate_blocks,
    with_cells,
)
from tests.llm.corpora import (
    assert_matches_sql,
    find_connected_components,
    table,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_rows():
    """Return vectors that chain across cell boundaries, plus clusters of near and exact duplicates."""
    rng = np.random.default_rng(9)
    matrix = np.vstack(
        [rng.normal(size=(500, 3)), 1 + rng.normal(0, 0.1, (150, 3)), np.ones((150, 3))]
    )
    return list(
        zip(
            rng.permutation(800).tolist(),
            matrix.tolist(),
            rng.choice([0, 0, 1], 800).tolist(),
        )
    )


@pytest.mark.parametrize("part_components", [2**20, 120])
def test_groups_match_brute_force_regardless_of_cell_splitting(
    spark, as_if_large, part_components
):
    rows = make_clustered_rows()
    unit_vectors = {
        vec_id: (label, np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
    }
    vectors_df = add_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    groups_df = group_similar_vectors(
        vectors_df,
        0.98,
        within="label",
        rows_per_pivot=4,
        part_components=part_components,
    )
    expected = find_connected_components(
        unit_vectors, lambda a, b: a[0] == b[0] and a[1] @ b[1] >= 0.98
    )
    assert_rows(
        groups_df,
        [(vec_id, n_links, root, vec_id == root) for vec_id, n_links, root in expected],
    )


def test_only_vectors_near_cell_boundaries_are_replicated():
    points = np.random.default_rng(10).normal(size=(2000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cells = assign_pivot_cells(points, points[:20], np.full(2000, 20), radius=0.02)
    assert 2000 < len(cells.values) < 2300


def unit_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_high_dimensional_vectors_are_replicated_to_few_cells():
    points = unit_rows(np.random.default_rng(11).normal(size=(3000, 64)))
    cells = assign_pivot_cells(
        points[1000:], points[:1000], np.full(2000, 1000), radius=0.2
    )
    assert cells.lengths.mean() < 120


@pytest.mark.parametrize("dimensions", [2, 3, 64])
@pytest.mark.parametrize("angle", [0, 0.01, 0.2, 1.5, math.pi])
def test_pairs_at_exact_radius_are_compared_in_exactly_one_cell(dimensions, angle):
    points, tangents = map(
        unit_rows, np.random.default_rng(12).normal(size=(2, 2000, dimensions))
    )
    tangents = unit_rows(
        tangents - points * (tangents * points).sum(axis=1, keepdims=True)
    )
    neighbours = math.cos(angle) * points + math.sin(angle) * tangents
    radius = 2 * math.sin(angle / 2)
    pivots = np.vstack([points[:60], points[:4]])
    cells = (
        assign_pivot_cells(side, pivots, np.full(2000, 64), radius)
        .to_arrow()
        .to_pylist()
        for side in (points, neighbours)
    )
    for (home_cell, *replica_cells), (other_home_cell, *other_replica_cells) in zip(
        *cells
    ):
        assert (home_cell == other_home_cell) + (home_cell in other_replica_cells) + (
            other_home_cell in replica_cells
        ) == 1


def test_chooses_many_pivots_for_clustered_vectors_and_few_for_uniform_vectors():
    rng = np.random.default_rng(15)
    config = PartitioningConfig(0.2, 128, 1024, 2.0, 2**30)
    uniform = unit_rows(rng.normal(size=(600, 64)))
    clustered = unit_rows(
        uniform[rng.integers(0, 40, 600)] + rng.normal(0, 0.02, (600, 64))
    )
    n_uniform_pivots, n_clustered_pivots = (
        len(config.choose_pivots(points, 64, 500_000))
        for points in (uniform, clustered)
    )
    assert 1 < n_uniform_pivots < 6 and n_clustered_pivots > 30
    assert (
        assign_pivot_cells(
            uniform[64:],
            uniform[:n_uniform_pivots],
            np.full(536, n_uniform_pivots),
            0.2,
        ).lengths.mean()
        <= 2
    )


def test_pivots_are_chosen_per_group(spark):
    rng = np.random.default_rng(16)
    matrix = np.repeat(np.eye(3), 200, axis=0) + rng.normal(0, 0.1, (600, 3))
    rows = [
        (vec_id // 200, vec_id, vector) for vec_id, vector in enumerate(matrix.tolist())
    ] + [(9, 600, [1.0])]
    vectors_df = table(spark, rows, "group int, id long, vector array<double>")
    assigned_df = with_cells(vectors_df, PartitioningConfig(0.001, 2, 8, 2.0, 2**20))
    pivot_counts_df = assigned_df.where("distances[0] < 1e-6").groupBy("group").count()
    assert_rows(pivot_counts_df, [(0, 8), (1, 8), (2, 8), (9, 1)])


@pytest.mark.parametrize("first_probe", [0, 3000])
def test_candidate_blocks_cover_each_pair_within_radius_once_and_prune_most_others(
    first_probe,
):
    distances = np.random.default_rng(17).integers(0, 200, 5000) / 100
    pair_counts = np.zeros((5000, 5000), np.int8)
    for home_rows, probe_rows in iter_candidate_blocks(
        distances, 3000, first_probe, 0.05
    ):
        pair_counts[np.ix_(home_rows, probe_rows)] += 1
        pair_counts[np.ix_(probe_rows, home_rows)] += home_rows is not probe_rows
    pair_counts, within_radius = (
        np.triu(pairs, 1)
        for pairs in (pair_counts, np.abs(distances[:3000, None] - distances) <= 0.05)
    )
    assert (
        pair_counts[:3000, first_probe:][within_radius[:, first_probe:]].all()
        and pair_counts.max() == 1
    )
    assert (
        pair_counts.sum()
        == pair_counts[:3000, first_probe:].sum()
        < 0.2 * 3000 * (5000 - first_probe)
    )


def test_invalid_vectors_form_singleton_groups(spark):
    linked_rows = [
        (1, [1.0, 0.0], 7),
        (1, [1.0, 0.0], 7),
        (2, [1e300], 7),
        (3, [1e-300, 0.0, 0.0], 7),
        (None, [1.0], 7),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
    ]
    singletons = [
        *((vector, 7) for vector in invalid_vectors * 2),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 8),
    ]
    vectors_df = table(
        spark,
        linked_rows + [(vec_id, *rest) for vec_id, rest in enumerate(singletons, 10)],
        EMBEDDINGS_SCHEMA,
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 25)),
    ]
    assert_rows(group_similar_vectors(vectors_df, 0.98, within="label"), expected)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None, 1)], [(1, 0, 1, True)])]
)
def test_tables_without_valid_vectors(spark, rows, expected):
    assert (
        collect_rows(group_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), 0.9))
        == expected
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        *make_clustered_rows()[400:700],
        (900, None, 0),
        (901, [0.0] * 3, 0),
        (902, [1.0] * 3, None),
    ]
    tables_dir = write_table(
        tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA.replace("double", "float")
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, tables_dir),
        sql.EMBEDDING_DUPLICATES,
        tables_dir,
    )
