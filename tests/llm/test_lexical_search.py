import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farewatch.llm import queries, sql
from farewatch.llm.lexical_search import (
    Bm25,
    TermMatches,
    TermAutomaton,
    rank_documents,
)
from farewatch.llm.ragged import RaggedArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    table,
    extract_terms,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

ITEMS_SCHEMA = "item_id long, text string"


def reference_bm25_ranking(docs, items, k=10, k1_tenths=8, b_percent=75):
    doc_term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item = {}
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    for item_id, text in set(items):
        terms_by_item.setdefault(item_id, []).extend(extract_terms(text))

    def score(terms, counts):
        length_norm = (
            100
            - b_percent
            + b_percent * counts.total() * len(doc_term_counts) // n_terms
        )
        matched_terms = (term for term in terms if term in counts)
        return sum(
            idf[term]
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in matched_terms
        )

    for item_id, terms in terms_by_item.items():
        ranking = sorted(
            (-score(terms, counts), doc_id is None, doc_id or 0)
            for doc_id, counts in doc_term_counts
        )
        for rank, (negated_score, is_null, doc_id) in enumerate(ranking[:k], 1):
            if negated_score:
                yield item_id, rank, None if is_null else doc_id, -negated_score


@given(st.lists(st.text("aAbé_ .\n", max_size=30), min_size=1, max_size=6))
def test_automaton_counts_whole_terms_only(texts):
    query_terms = ["a", "aa", "ab", "aab", "é", "aé"]
    matches = TermAutomaton(pa.array(query_terms)).scan(pa.array(texts))
    actual = {
        (row, query_terms[term_id]): n
        for row, term_id, n in zip(
            matches.terms.rows(), matches.terms.values, matches.counts
        )
    }
    occurrences = (
        (row, term) for row, text in enumerate(texts) for term in extract_terms(text)
    )
    assert actual == Counter(
        (row, term) for row, term in occurrences if term in query_terms
    )
    assert matches.lengths.tolist() == [len(extract_terms(text)) for text in texts]


@pytest.mark.parametrize(
    ("block_bytes", "k", "formula"), [(10**6, 10, Bm25()), (150, 3, Bm25(12, 40))]
)
def test_ranking_matches_brute_force_regardless_of_block_size(
    spark, block_bytes, k, formula
):
    rng = random.Random(31)
    docs = [(doc_id, generate_text(rng, rng.randint(1, 80))) for doc_id in range(150)]
    items = [(item_id, generate_text(rng, 8) + " TH th") for item_id in range(8)]
    actual = rank_documents(
        table(spark, docs).repartition(3),
        table(spark, items, ITEMS_SCHEMA),
        k,
        formula=formula,
        block_bytes=block_bytes,
    )
    assert_rows(
        actual,
        reference_bm25_ranking(docs, items, k, formula.k1_tenths, formula.b_percent),
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, as_if_large):
    long_text = generate_text(random.Random(32), 800_000)
    long_term = "x" * 300_000
    texts = [*EDGE_CASE_TEXTS, f"{long_text} last", long_term, f"{long_term}y", "École"]
    duplicates = [(doc_id, "a copy") for doc_id in range(200, 100, -1)]
    docs = [
        *enumerate(texts),
        *duplicates,
        (None, "a copy"),
        (None, "x"),
        (5, "x"),
        (5, "x"),
    ]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, "LAST", f"a {long_term}", "copy"]),
        (None, "x"),
        (99, "a"),
        (99, "a"),
        (99, "two a"),
    ]
    input_dfs = (
        add_conflicting_columns(df)
        for df in (table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    )
    assert_rows(rank_documents(*input_dfs), reference_bm25_ranking(docs, items))


def test_supports_string_ids(spark):
    docs = table(
        spark, [(url, "same words") for url in "dbca"], "url string, body string"
    )
    items = table(spark, [("q", "words")], "name string, text string")
    actual = rank_documents(
        docs, items, 2, id_col="url", text_col="body", item_id_col="name"
    )
    assert_rows(actual.drop("score"), [("q", 1, "a"), ("q", 2, "b")])


def test_length_norm_does_not_overflow_int64_on_large_corpus():
    matches = TermMatches(
        RaggedArray(np.array([0]), np.array([0, 1])), np.array([2]), np.array([10**7])
    )
    assert Bm25().saturations(matches, 10**11, 10**14).tolist() == [
        2 * 10**9 // (2000 + 8 * (25 + 750_000))
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [(1, "a")])
    items = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        collect_rows(rank_documents(table(spark, []), items))
        == collect_rows(rank_documents(docs, items.limit(0)))
        == []
    )


def test_query_matches_sql(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    assert_matches_sql(
        queries.benchmark_matches(spark, data_dir), sql.BENCHMARK_MATCHES, data_dir
    )
