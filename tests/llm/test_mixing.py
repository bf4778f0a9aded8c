import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from farewatch.llm import defaults, queries
from farewatch.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
    word_count,
)
from tests.llm.corpora import table, add_conflicting_columns
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

SIZED_DOCS_SCHEMA = "doc_id long, lang string, source string, weight_in_tokens long"


def make_two_levels():
    return [
        MixtureLevel(col("lang"), {"en": 3, "de": 1, "xx": 0}),
        MixtureLevel(col("source"), {"a": 2}),
    ]


def compute_budgets(spark, supplies, mixture):
    leaves = table(spark, supplies.items(), "path array<string>, supply long")
    return {
        tuple(path): budget
        for path, budget in collect_rows(
            allocate_leaf_budgets(leaves, mixture), "path", "budget"
        )
    }


def reference_budgets(supplies, levels, budget, depth=0):
    """Compute leaf budgets by iteratively redistributing the shortfall of supply-capped nodes to their siblings."""
    if depth == len(levels):
        return dict.fromkeys(supplies, budget)
    children, result = defaultdict(dict), {}
    for path, supply in supplies.items():
        children[path[depth]][path] = supply
    weights = {key: levels[depth].weights.get(key, 1) for key in children}
    while weights:
        quotas = {
            key: budget * weight / sum(weights.values())
            for key, weight in weights.items()
        }
        capped = {
            key: total
            for key in weights
            if (total := sum(children[key].values())) <= quotas[key]
        }
        for key, allocation in (capped or quotas).items():
            result |= reference_budgets(children[key], levels, allocation, depth + 1)
            budget -= allocation
            del weights[key]
    return result


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    supplies = {
        ("en", "a"): 100,
        ("en", "b"): 1000,
        ("de", "a"): 1000,
        ("xx", "a"): 1000,
    }
    assert list(
        map(
            compute_budgets(
                spark, supplies, MixtureConfig(make_two_levels(), tokens=800)
            ).get,
            supplies,
        )
    ) == [100, 500, 200, 0]
    assert list(
        map(
            compute_budgets(
                spark, supplies, MixtureConfig(make_two_levels(), tokens=2000)
            ).get,
            supplies,
        )
    ) == [100, 1000, 900, 0]
    oversized_mixture = MixtureConfig(make_two_levels(), tokens=10**15, max_epochs=2.5)
    assert list(
        map(compute_budgets(spark, supplies, oversized_mixture).get, supplies)
    ) == [250, 2500, 2500, 0]


def test_random_tree_budgets_match_reference(spark):
    rng = random.Random(4)
    names = ["a", "b", "c", "d", None]
    levels = [
        MixtureLevel(lit(None), {name: rng.uniform(0.1, 3) for name in names[:3]})
        for _ in range(3)
    ]
    supplies = {
        tuple(rng.choices(names, k=3)): int(10 ** rng.uniform(1, 6)) for _ in range(70)
    }
    total_budget = sum(supplies.values()) // 2
    actual = compute_budgets(
        spark, supplies, MixtureConfig(levels, tokens=total_budget)
    )
    assert sum(actual.values()) == total_budget
    assert actual == pytest.approx(
        reference_budgets(supplies, levels, total_budget), abs=3
    )


def test_each_leaf_samples_prefix_of_its_seeded_epoch_order(spark, as_if_large):
    rng = random.Random(5)
    leaves = [("en", "b")] * 12 + [("en", "a"), ("de", "a"), (None, None), ("xx", "a")]
    rows = [(doc_id, *rng.choice(leaves), rng.randint(1, 200)) for doc_id in range(900)]
    docs = table(spark, rows, SIZED_DOCS_SCHEMA)
    mixture = MixtureConfig(make_two_levels(), share=0.8, max_epochs=3.5, seed=9)
    hash_cols = (
        xxhash64(lit(9).cast("long"), lit(epoch).cast("long"), "doc_id")
        for epoch in range(4)
    )
    sort_keys, supplies, expected = (
        dict(collect_rows(docs.select("doc_id", array(*hash_cols)))),
        Counter(),
        [],
    )
    for _, lang, source, tokens in rows:
        supplies[lang, source] += tokens
    for leaf, remaining_budget in compute_budgets(spark, supplies, mixture).items():
        candidates = sorted(
            (e, sort_keys[row[0]][e], row[0], row[3])
            for e in range(4)
            for row in rows
            if row[1:3] == leaf
        )
        for epoch, _, doc_id, tokens in candidates:
            expected += [(doc_id, epoch, tokens, "extra")] * (
                2 * remaining_budget >= tokens
            )
            remaining_budget -= tokens
    mixed = mix_sources(
        add_conflicting_columns(docs).repartition(5), mixture, col("weight_in_tokens")
    )
    assert_rows(mixed.select("doc_id", "epoch", "n_tokens", "path"), expected)
    assert {epoch for _, epoch, _, _ in expected} == {0, 1, 2, 3}


def test_drops_blank_texts_and_samples_duplicate_rows_together(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "c"),
        (5, "word " * 100_000),
    ]
    mixed = mix_sources(
        table(spark, rows), MixtureConfig([MixtureLevel(lit(None))]), word_count()
    )
    assert_rows(
        mixed.select("doc_id", "n_tokens", "epoch"),
        [(4, 2, 0), (4, 2, 0), (None, 1, 0), (5, 100_000, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_sources(
                table(spark, [], SIZED_DOCS_SCHEMA),
                MixtureConfig(make_two_levels()),
                col("weight_in_tokens"),
            )
        )
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel(col("lang"), {"en": -1})


def test_query_matches_domain_weights_without_python_udfs(spark):
    mixed = queries.source_mixture(spark, get_sample_tables_dir("sf0.1"))
    tokens_by_domain = dict(collect_rows(mixed.groupBy("domain").sum("n_tokens")))
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(defaults.DOMAIN_WEIGHTS, abs=0.005)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
