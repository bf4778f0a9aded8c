import math

import numpy as np
import pytest

from farewatch.llm import queries, sql
from farewatch.llm.approximation import ApproximationFile, refine_top_k
from farewatch.llm.vector_search import search_top_k
from tests.llm.corpora import (
    assert_matches_sql,
    table,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("kind, bits", [("long", 1), ("long", 6), ("double", 4)])
def test_results_match_brute_force_across_shards_and_blocks(spark, kind, bits):
    rng = np.random.default_rng(7)
    matrix = (
        rng.integers(-3, 4, (400, 5)) if kind == "long" else rng.normal(size=(400, 5))
    )
    if kind == "long":
        matrix[::3] = 3
    rows = list(enumerate(matrix.tolist(), -50))
    schema = f"vec_id long, embedding array<{kind}>"
    vectors_df, queries_df = (
        add_conflicting_columns(table(spark, side, schema))
        for side in (rows, rows[::10])
    )
    result_df = search_top_k(
        vectors_df, queries_df, 5, bits=bits, shard_rows=70, block_rows=15
    )
    assert_rows(result_df, brute_force_top_k(rows, rows[::10], 5))


def test_score_bounds_prune_nearly_all_candidates():
    ids = np.arange(5000)
    matrix = np.random.default_rng(8).integers(-100, 100, (5000, 32))
    (candidates,) = ApproximationFile.of(ids, matrix, bits=6).scan(
        ids[:20], matrix[:20], 5, np.full(20, -np.inf)
    )
    for query_id in range(20):
        query_candidates = candidates.take(
            candidates.queries == query_id
        ).in_bound_order()
        _, scores = refine_top_k(
            matrix[query_id],
            ids,
            matrix,
            query_candidates.rows,
            query_candidates.highest,
            5,
        )
        assert (
            scores.tolist()
            == sorted(np.delete(matrix @ matrix[query_id], query_id), reverse=True)[:5]
        )
    assert len(candidates.rows) < 0.02 * 20 * 5000


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize(
    "size, offset", [(1, 0), (1e-100, 0), (1e100, 0), (1e-3, 1e9), (0, 7)]
)
def test_serialized_file_uses_one_byte_per_component_and_bounds_every_score(
    bits, size, offset
):
    ids = np.arange(300)
    matrix = offset + size * np.random.default_rng(13).standard_cauchy((300, 40))
    row = ApproximationFile.of(ids, matrix, bits).to_row()
    (approximation_file,) = ApproximationFile.of_rows(row)
    (candidates,) = approximation_file.scan(
        ids[:30], matrix[:30], 300, np.full(30, -np.inf)
    )
    scores = (matrix[candidates.queries] * matrix[candidates.rows]).sum(axis=1)
    assert len(row["cells"][0].as_py()) == matrix.size and len(scores) == 30 * 299
    assert (candidates.lowest <= scores).all() and (scores <= candidates.highest).all()


@pytest.mark.parametrize("fetches_per_result", [1, 16])
def test_results_match_brute_force_with_dense_clusters_outliers_and_zero_queries(
    spark, as_if_large, fetches_per_result
):
    rng = np.random.default_rng(14)
    matrix = rng.integers(-(10**6), 10**6, (900, 6))
    matrix[::3] = 10**6 + rng.integers(0, 3, (300, 6))
    matrix[1::3], matrix[20], matrix[23] = -(10**6), 0, 10**11
    rows = list(enumerate(matrix.tolist()))
    schema = "vec_id long, embedding array<long>"
    vectors_df, queries_df = (table(spark, side, schema) for side in (rows, rows[::10]))
    result_df = search_top_k(
        vectors_df, queries_df, 3, shard_rows=100, fetches_per_result=fetches_per_result
    )
    assert_rows(result_df, brute_force_top_k(rows, rows[::10], 3))


def test_invalid_vectors_are_excluded_and_short_vectors_are_zero_padded(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, 1.0, 9.0]),
    ]
    excluded_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
    ]
    excluded_rows += [(None, [9.0]), (1, [4.0]), valid_rows[0]]
    vectors_df = table(
        spark, valid_rows + excluded_rows, "vec_id long, embedding array<float>"
    )
    assert_rows(
        search_top_k(vectors_df, vectors_df, 10),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_row_df, empty_df = (
        table(spark, rows, "vec_id long, embedding array<int>")
        for rows in ([(1, [1])], [])
    )
    assert [
        collect_rows(search_top_k(a, b, 3))
        for a, b in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]


def test_query_excludes_invalid_vectors_and_clamps_overflowing_scores(spark, tmp_path):
    rows = [(0, [1.0, -0.001]), (1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.5, 0.5])]
    rows += [(50, [math.nan, 1.0]), (100, None)]
    tables_dir = write_table(
        tmp_path, "embeddings", rows, "vec_id long, embedding array<float>"
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 3, 256 * 128 - 128), (0, 3, 2, -(2**63))]
    assert_rows(queries.nearest_vectors(spark, tables_dir), expected)


def test_query_matches_reference_sql(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    assert_matches_sql(
        queries.nearest_vectors(spark, tables_dir), sql.NEAREST_VECTORS, tables_dir
    )
