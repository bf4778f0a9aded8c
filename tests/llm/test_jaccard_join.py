import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farewatch.llm import queries, sql
from farewatch.llm.jaccard_join import group_similar_documents
from farewatch.llm.links import connected_components
from farewatch.llm.prefix_tree import OrderedSets, PrefixTree
from farewatch.llm.ragged import RaggedArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    replace_random_words,
    find_connected_components,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir


def brute_force_clusters(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = find_connected_components(
        shingles,
        lambda a, b: a and b and len(a & b) >= Fraction(str(threshold)) * len(a | b),
    )
    return [
        (doc_id, len(shingles[doc_id]), n_links, component_id)
        for doc_id, n_links, component_id in components
    ]


def make_near_duplicate_rows():
    """Build exact and near duplicates, a chain of successive edits, shared passages, prefixes and unrelated texts."""
    rng = random.Random(11)
    base_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[base_text, base_text.upper(), base_text.replace(" ", "\n ")] * 15,
        *(replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)),
        *(
            f"{shared_passage} {generate_text(rng, rng.randint(1, 30))}"
            for _ in range(40)
        ),
        *(" ".join(base_text.split()[:n]) for n in range(1, 150, 4)),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(60)),
        long_text,
        replace_random_words(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.integers(1, 6), min_size=8, max_size=8),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_prefix_tree_pruning_preserves_all_matching_pairs(sets, weights, threshold):
    sizes = [
        sum(weights[element] for element in elements) + n_unique
        for elements, n_unique in sets
    ]
    sorted_elements = RaggedArray.of_lists(
        [sorted(elements) for elements, _ in sets], np.int64
    )
    tree = PrefixTree(
        OrderedSets(sorted_elements, np.array(weights), np.array(sizes)), len(sets)
    )
    actual_pairs = sorted(
        pair
        for indexed_ids, probe_ids in tree.matches(0, threshold)
        for pair in zip(indexed_ids, probe_ids)
    )
    overlaps = {
        (a, b): sum(weights[e] for e in sets[a][0] & sets[b][0])
        for a, b in combinations(range(len(sets)), 2)
    }
    assert actual_pairs == [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * (sizes[a] + sizes[b] - n)
    ]


@pytest.mark.parametrize(
    "size, threshold, tree_elements", [(4, 0.85, 2**18), (5, 0.8, 700), (2, 0.5, 3000)]
)
def test_clusters_match_brute_force_regardless_of_tree_size(
    spark, as_if_large, size, threshold, tree_elements
):
    rows = make_near_duplicate_rows()
    docs = add_conflicting_columns(table(spark, rows)).repartition(3)
    clusters = group_similar_documents(
        docs, size, threshold, tree_elements=tree_elements
    )
    assert_rows(
        clusters.select("doc_id", "n_shingles", "n_links", "component_id"),
        brute_force_clusters(rows, size, threshold),
    )


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    base_words = [f"w{n}" for n in range(20)]
    rows = [
        (1, base_words),
        (1, base_words),
        (2, base_words[:17]),
        (3, base_words[4:]),
        (None, base_words),
        (4, ["É"]),
        (5, ["é"]),
    ]
    clusters = group_similar_documents(
        table(spark, [(doc_id, " ".join(words)) for doc_id, words in rows]), 1, 0.85
    )
    expected = [
        (1, 2, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 4, True),
        (5, 1, 5, True),
    ]
    assert_rows(clusters.select("doc_id", "n_rows", "component_id", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_similar_documents(table(spark, []))) == []


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(12).sample(range(300), 300)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(300, 600)),
        *((999, leaf) for leaf in range(600, 900)),
        (5000, 5000),
    ]
    expected = [(node, node // 300 * 300) for node in range(900) if node % 300] + [
        (999, 600)
    ]
    assert_rows(connected_components(table(spark, edges, "a long, b long")), expected)


def test_similar_documents_query_matches_reference_sql(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    assert_matches_sql(
        queries.similar_documents(spark, tables_dir), sql.SIMILAR_DOCUMENTS, tables_dir
    )
