"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

1. Vectors are quantized within their partitions into a materialized table of approximation files.
2. Queries are broadcast one block at a time to scan those files, without shuffling vectors or quantized cells.
3. Exact vectors are fetched only for candidates that the score bounds cannot prune, and are reranked in bound order.
4. A query near a dense cluster that quantization cannot resolve would fetch the whole cluster, so it falls back to
   a partition-local search of the exact vectors.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    nth_value,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType

from farewatch.functions.columns import column
from farewatch.llm.approximation import (
    ApproximationFile,
    Candidates,
    refine_top_k,
    pad_or_truncate,
)
from farewatch.llm.ragged import run_start_mask
from farewatch.llm.vectors import to_matrix, is_finite
from farewatch.operators.membership import bloom_prefilter
from farewatch.operators.ordering import with_global_row_number
from farewatch.operators.skew import join_skew_aware
from farewatch.session import run_concurrently
from farewatch.sources.workspace import materialize, new_scratch_folder

Batches = Iterator[pa.RecordBatch]

_APPROXIMATION_FILE_SCHEMA = (
    "ids array<long>, origin array<double>, step array<double>, cells binary"
)
_BOUNDS_SCHEMA = "query_id long, id long, lowest double, highest double"


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    bits: int = 8,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
    fetches_per_result: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the `k` rows of `vectors` with the largest inner product for each query, excluding the query's own id.

    Each approximation file stores up to `shard_rows` vectors at `bits` per dimension. At most `block_rows` queries
    are collected or broadcast at a time. A query fetches up to `k * fetches_per_result` vectors and falls back to a
    partition-local search if those cannot confirm its top k. These four settings affect performance only, never
    the result.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties are broken by the smaller id, and a query gets all
    rows if there are fewer than `k`. If both inputs hold integers, scores are exact longs, clamped to the long range.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Duplicate ids keep the smallest
    vector. Shorter or empty vectors are zero-padded. The result is empty if either input is empty, and other
    columns are ignored.
    """
    if min(k, shard_rows, block_rows, fetches_per_result) < 1 or not 1 <= bits <= 8:
        raise ValueError("k and the sizes must be positive, and bits between 1 and 8")
    element_types = (
        df.select(column(vector_col)).schema[0].dataType.elementType
        for df in (vectors, queries)
    )
    numeric_type = (
        "long"
        if all(isinstance(data_type, IntegralType) for data_type in element_types)
        else "double"
    )
    result_schema = (
        f"query_id long, vec_id long, score {numeric_type}, is_certain boolean"
    )
    n_fetches = k * fetches_per_result

    def clean_vectors(df: DataFrame) -> DataFrame:
        keyed_df = df.select(
            column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
        )
        valid_df = keyed_df.where(col("id").isNotNull() & is_finite(col("vector")))
        return materialize(
            valid_df.groupBy("id").agg(
                F.min("vector").cast(f"array<{numeric_type}>").alias("vector")
            ),
            "side",
        )

    def quantize(batches: Batches) -> Batches:
        return (
            file.to_row() for file, _ in _build_shards(batches, shard_rows, bits, k)
        )

    def search_partition(batches: Batches, block: pa.Table) -> Batches:
        return _search_shards(_build_shards(batches, shard_rows, bits, k), block, k)

    corpus_df, query_df = run_concurrently(
        vectors.sparkSession,
        [partial(clean_vectors, vectors), partial(clean_vectors, queries)],
    )
    files = materialize(
        corpus_df.mapInArrow(quantize, _APPROXIMATION_FILE_SCHEMA), "approximations"
    )
    scan = partial(_select_local_candidates, k=k, n_fetches=n_fetches)
    candidates = _search_in_blocks(
        files,
        query_df,
        block_rows,
        scan,
        _BOUNDS_SCHEMA,
        partial(_select_global_candidates, k=k, n_fetches=n_fetches),
    )
    fetched = join_skew_aware(
        candidates, bloom_prefilter(corpus_df, candidates, "id"), ["id"]
    ).groupBy("query_id")
    candidate_lists = fetched.agg(
        sort_array(collect_list(struct("highest", "id", "vector")), asc=False).alias(
            "fetched"
        )
    )
    candidate_lists = candidate_lists.join(
        query_df.withColumnRenamed("id", "query_id"), "query_id"
    )
    results = materialize(
        candidate_lists.mapInArrow(
            partial(_rerank_candidates, k=k, n_fetches=n_fetches), result_schema
        ),
        "best",
    )

    if not (uncertain_results := results.where("NOT is_certain")).isEmpty():
        thresholds = uncertain_results.groupBy(col("query_id").alias("id")).agg(
            F.min("score").cast("double").alias("floor")
        )
        fallback_queries = materialize(query_df.join(thresholds, "id"), "crowded")
        fallback_results = _search_in_blocks(
            corpus_df,
            fallback_queries,
            block_rows,
            search_partition,
            result_schema,
            partial(_top_k_per_query, k=k),
        )
        results = results.where("is_certain").unionByName(fallback_results.drop("rank"))
    return _top_k_per_query(results, k).select("query_id", "rank", "vec_id", "score")


def _search_in_blocks(
    df: DataFrame,
    queries: DataFrame,
    block_rows: int,
    search: Callable[[Batches, pa.Table], Batches],
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast each block of queries and search `df`, merging and writing the results before the next block."""
    spark, blocks = df.sparkSession, [queries]
    if (n_queries := queries.count()) > block_rows:
        numbered = materialize(with_global_row_number(queries, ["id"]), "queries")
        position = col("position")
        blocks = (
            numbered.where(position.between(n + 1, n + block_rows))
            for n in range(0, n_queries, block_rows)
        )

    def search_task(block: Broadcast, batches: Batches) -> Batches:
        return search(batches, block.value)

    output_dir = new_scratch_folder(spark, "found")
    for block_index, block in enumerate(blocks):
        broadcast_block = spark.sparkContext.broadcast(block.toArrow())
        block_results = merge(
            df.mapInArrow(partial(search_task, broadcast_block), schema)
        )
        block_results.write.parquet(f"{output_dir}/{block_index}")
        broadcast_block.destroy()
    return spark.read.schema(block_results.schema).parquet(
        output_dir, recursiveFileLookup=True
    )


def _build_shards(
    batches: Batches, shard_rows: int, bits: int, k: int
) -> Iterator[tuple[ApproximationFile, np.ndarray]]:
    """Yield the approximation files for a partition, each with its exact vectors.

    Vectors are bucketed into files by magnitude so that an outlier does not coarsen the quantization of the rest.
    Among duplicate vectors, only the k + 1 with the smallest ids are kept, as no others can appear in a result.
    """
    for shard in _rebatch(batches, shard_rows):
        ids = shard["id"].to_numpy()
        matrix = to_matrix(shard["vector"])
        vector_codes = (
            pa.array(map(bytes, matrix), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.lexsort((ids, vector_codes))
        eligible = order[_rank_within_key(vector_codes[order]) <= k]
        exponents = np.frexp(np.abs(matrix, dtype=np.float64).max(axis=1))[1][eligible]
        buckets = (exponents - np.median(exponents) + 2) // 4
        for rows in (eligible[buckets == bucket] for bucket in np.unique(buckets)):
            yield ApproximationFile.of(
                ids[rows], vectors := matrix[rows], bits
            ), vectors


def _rebatch(batches: Batches, n_rows: int) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            combined = pa.concat_batches(buffer)
            yield combined[:n_rows]
            buffer = [combined[n_rows:]]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _select_local_candidates(
    batches: Batches, block: pa.Table, k: int, n_fetches: int
) -> Batches:
    """Select each query's top candidates in a partition, using the kth largest lower bound as the pruning threshold."""
    query_ids = block["id"].to_numpy()
    queries = to_matrix(block["vector"])
    thresholds = np.full(len(block), -np.inf)

    def prune(candidates: Candidates) -> Candidates:
        by_lower_bound = candidates.take(
            np.lexsort((-candidates.lowest, candidates.queries))
        )
        kth = by_lower_bound.take(_rank_within_key(by_lower_bound.queries) == k - 1)
        np.maximum.at(thresholds, kth.queries, kth.lowest)
        candidates = candidates.take(
            candidates.highest >= thresholds[candidates.queries]
        ).in_bound_order()
        return candidates.take(_rank_within_key(candidates.queries) < n_fetches)

    top_candidates = Candidates(*np.empty((2, 0), np.int64), *np.empty((2, 0)))
    for file in (
        file for batch in batches for file in ApproximationFile.of_rows(batch)
    ):
        scanned = file.scan(query_ids, queries, k, thresholds)
        pruned = [
            prune(candidates._replace(rows=file.ids[candidates.rows]))
            for candidates in scanned
        ]
        top_candidates = prune(
            Candidates(*map(np.concatenate, zip(top_candidates, *pruned)))
        )
    yield pa.record_batch(
        [query_ids[top_candidates.queries], *top_candidates[1:]],
        ["query_id", "id", "lowest", "highest"],
    )


def _select_global_candidates(bounds: DataFrame, k: int, n_fetches: int) -> DataFrame:
    """Prune candidates across partitions. A query left with fewer than `n_fetches` rows retains its full top k."""
    query_window = Window.partitionBy("query_id")
    ranked = bounds.withColumn(
        "place", row_number().over(query_window.orderBy(desc("highest"), "id"))
    )
    lower_bound_window = query_window.orderBy(desc("lowest")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_threshold = ranked.where(col("place") <= n_fetches).withColumn(
        "floor", nth_value("lowest", k).over(lower_bound_window)
    )
    return with_threshold.where("floor IS NULL OR highest >= floor").select(
        "query_id", "id", "highest"
    )


def _rerank_candidates(batches: Batches, k: int, n_fetches: int) -> Batches:
    """Rerank each query's candidates by exact score. `is_certain` is false if an unfetched row could reach the top k."""
    for batch in filter(len, batches):
        upper_bounds, ids, vectors = batch["fetched"].flatten().flatten()
        upper_bounds = upper_bounds.to_numpy()
        ids = ids.to_numpy()
        vectors = to_matrix(vectors)
        results = []
        queries = pad_or_truncate(to_matrix(batch["vector"]), vectors.shape[1])
        rows_per_query = np.split(
            np.arange(len(ids)), np.cumsum(batch["fetched"].value_lengths())[:-1]
        )
        for query_id, query, rows in zip(
            batch["query_id"].to_numpy(), queries, rows_per_query
        ):
            top_ids, scores = refine_top_k(
                query, ids, vectors, rows, upper_bounds[rows], k
            )
            results.append(
                (
                    query_id,
                    top_ids,
                    scores,
                    len(rows) < n_fetches or upper_bounds[rows[-1]] < scores[-1],
                )
            )
        yield _to_record_batch(results)


def _search_shards(
    shards: Iterable[tuple[ApproximationFile, np.ndarray]], block: pa.Table, k: int
) -> Batches:
    """Yield each query's top k per shard among the rows that could reach its `floor` score, with no fetch limit."""
    query_ids = block["id"].to_numpy()
    thresholds = block["floor"].to_numpy().copy()
    for file, vectors in shards:
        queries = pad_or_truncate(to_matrix(block["vector"]), vectors.shape[1])
        for candidates in map(
            Candidates.in_bound_order, file.scan(query_ids, queries, k, thresholds)
        ):
            results = []
            for start, end in pairwise(
                [
                    *np.flatnonzero(run_start_mask(candidates.queries)),
                    len(candidates.queries),
                ]
            ):
                query_index = candidates.queries[start]
                query_candidates = candidates.take(np.arange(start, end))
                top_ids, scores = refine_top_k(
                    queries[query_index],
                    file.ids,
                    vectors,
                    query_candidates.rows,
                    query_candidates.highest,
                    k,
                )
                results.append((query_ids[query_index], top_ids, scores, True))
                if len(top_ids) == k:
                    thresholds[query_index] = max(thresholds[query_index], scores[-1])
            if results:
                yield _to_record_batch(results)


def _to_record_batch(
    results: list[tuple[int, np.ndarray, np.ndarray, bool]],
) -> pa.RecordBatch:
    query_ids, ids, scores, is_certain = zip(*results)
    sizes = list(map(len, ids))
    columns = [
        np.repeat(query_ids, sizes),
        np.concatenate(ids),
        np.concatenate(scores),
        np.repeat(is_certain, sizes),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "is_certain"])


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).where(col("rank") <= k)


def _rank_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal keys. Keys must be sorted in ascending order."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
