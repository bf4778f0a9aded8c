import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, isnotnull

from farewatch.llm import queries, sql
from farewatch.llm.resampling import (
    HashedNgramFeatures,
    sample_by_weight,
    fit_importance_model,
    find_nth_value,
    with_importance_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    table,
    extract_terms,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

WEIGHTED_SCHEMA = "doc_id long, weight long"


def hash_ngram_buckets(text, features):
    terms = extract_terms(text)
    ngram_sizes = range(1, features.longest_run + 1)
    ngrams = (
        " ".join(terms[start : start + n])
        for n in ngram_sizes
        for start in range(len(terms) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def gumbel_noise(doc_id, seed=0):
    uniform = (
        int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
    ) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


@pytest.mark.parametrize(
    "features", [HashedNgramFeatures(1, 10_000), HashedNgramFeatures(3, 97)]
)
def test_weights_equal_sum_of_log_ratios_for_edge_case_long_and_duplicate_texts(
    spark, features
):
    rng = random.Random(41)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, n, "de") for n in range(1, 30)),
    ]
    target_texts = [
        None,
        "",
        "École X",
        *(generate_text(rng, 40, "de") for _ in range(5)),
    ]
    source_counts, target_counts = (
        Counter(b for text in corpus for b in hash_ngram_buckets(text, features))
        for corpus in (texts, target_texts)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    docs_df, target_df = (
        add_conflicting_columns(table(spark, enumerate(corpus)))
        for corpus in (texts, target_texts)
    )
    weighted_df = with_importance_weights(
        docs_df, fit_importance_model(docs_df, target_df, features)
    )

    doc_features = (
        (doc_id, len(extract_terms(text)), hash_ngram_buckets(text, features))
        for doc_id, text in enumerate(texts)
    )
    expected = [
        (doc_id, n_words, len(buckets), sum(map(log_ratios.get, buckets)))
        for doc_id, n_words, buckets in doc_features
    ]
    assert_rows(
        weighted_df.select("doc_id", "n_words", "n_features", "weight"), expected
    )


@pytest.mark.parametrize(
    ("extremes", "halvings_per_job"), [([], 1), ([-(2**63), 2**63 - 1], 16)]
)
def test_find_nth_value_returns_value_and_rank_among_ties(
    spark, extremes, halvings_per_job
):
    values = [-9, -9, -1, 0, 4, 4, 4, 7, *extremes]
    df = table(spark, [(value,) for value in [*values, None]], "value long")
    for descending, n in ((False, 1), (False, 7), (True, 4), (True, len(values))):
        sorted_values = sorted(values, reverse=descending)
        expected = sorted_values[n - 1], sorted_values[:n].count(sorted_values[n - 1])
        assert find_nth_value(df, "value", n, descending, halvings_per_job) == expected


def test_samples_highest_scores_and_breaks_ties_by_lowest_id(spark, as_if_large):
    rng = random.Random(42)
    scores = {
        doc_id: rng.choice([-5, 0, 0, 0, 3, 10**12]) for doc_id in range(-60, 140)
    }
    docs_df = add_conflicting_columns(
        table(spark, [(doc_id,) for doc_id in scores], "doc_id long")
    ).drop("weight")
    weights_df = table(
        spark,
        [(doc_id, score - gumbel_noise(doc_id, 7)) for doc_id, score in scores.items()],
        WEIGHTED_SCHEMA,
    )

    sampled_df = sample_by_weight(
        docs_df.join(weights_df, "doc_id"),
        0.57,
        eligible=col("doc_id") % 2 == 0,
        seed=7,
    )

    ranked_ids = sorted(
        (doc_id for doc_id in scores if doc_id % 2 == 0),
        key=lambda doc_id: (-scores[doc_id], doc_id),
    )
    ranks = {doc_id: rank for rank, doc_id in enumerate(ranked_ids[:57], 1)}
    expected = [
        (doc_id, score, ranks.get(doc_id), "extra") for doc_id, score in scores.items()
    ]
    assert_rows(sampled_df.select("doc_id", "score", "rank", "place"), expected)


def test_duplicate_rows_do_not_exceed_sample_size(spark, as_if_large):
    rows = [(1, 10**7), *[(2, 10**6)] * 6, (3, 0), (None, 10**9), (4, None)]
    sampled_df = sample_by_weight(table(spark, rows, WEIGHTED_SCHEMA), 0.5).select(
        "doc_id", "rank", isnotnull("score")
    )
    expected = [(1, 1), (2, 2), (2, 3), (2, 4), *[(2, None)] * 3, (3, None)]
    assert_rows(
        sampled_df,
        [*((*row, True) for row in expected), (None, None, False), (4, None, False)],
    )


def test_rows_are_sampled_in_proportion_to_importance(spark):
    df = spark.range(40_000).select(
        col("id").alias("doc_id"), (col("id") % 2 * 1099).alias("weight")
    )
    (high_weight_fraction,) = (
        sample_by_weight(df, 0.05)
        .where("rank IS NOT NULL")
        .agg(avg(col("doc_id") % 2))
        .first()
    )
    assert high_weight_fraction == pytest.approx(0.75, abs=0.03)


def test_empty_tables(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, "a b")])
    assert (
        collect_rows(
            sample_by_weight(
                with_importance_weights(
                    empty_df, fit_importance_model(empty_df, single_row_df)
                ),
                0.5,
            )
        )
        == []
    )
    weighted_df = with_importance_weights(
        single_row_df, fit_importance_model(empty_df, empty_df)
    )
    assert collect_rows(
        sample_by_weight(weighted_df, 0.5), "weight", "score", "rank"
    ) == [(0, gumbel_noise(1), None)]


def test_query_matches_reference_sql(spark):
    tables_dir = get_sample_tables_dir("sf0.001")
    assert_matches_sql(
        queries.resampled_documents(spark, tables_dir),
        sql.RESAMPLED_DOCUMENTS,
        tables_dir,
    )
