import math
import random

import numpy as np
import pyarrow as pa
import pytest

from farewatch.llm import queries
from farewatch.llm.quality import (
    RATIO_FEATURES,
    SIZE_FEATURES,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
    with_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checksum,
    generate_text,
    table,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def make_labelled_rows():
    """Return synthetic rows of prose (label 1) and of all-caps or single-word spam (label 0)."""
    rng, rows = random.Random(2), []
    for doc_id in range(120):
        text = generate_text(rng, rng.randint(5, 80)) + "."
        spam = (
            text.upper().replace(" ", "!! ")
            if doc_id % 2
            else (text.split()[0] + " ") * 30
        )
        rows.append((doc_id, spam, 0) if doc_id % 3 == 0 else (doc_id, text, 1))
    return rows


def test_text_statistics_match_hand_computed_values():
    (statistics,) = compute_text_statistics(pa.array(["Go go go go.\n12 | here"]))
    sizes = dict(zip(SIZE_FEATURES, np.expm1(statistics)))
    ratios = dict(zip(RATIO_FEATURES, np.sin(statistics[len(SIZE_FEATURES) :]) ** 2))
    assert sizes == pytest.approx(
        {"words": 7, "word_length": 16 / 7, "words_per_line": 3.5}
    )
    char_ratios = {
        "non_letters": 4 / 26,
        "capitals": 1 / 22,
        "digits": 2 / 26,
        "symbols": 1 / 26,
    }
    word_ratios = {
        "short_words": 4 / 17,
        "words_without_letters": 2 / 17,
        "repeated_word_pairs": 0,
    }
    assert ratios == pytest.approx(
        dict.fromkeys(RATIO_FEATURES, 1 / 17) | char_ratios | word_ratios
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a", "a a", "a"]
    unbatched = np.vstack([compute_text_statistics(pa.array([text])) for text in texts])
    assert (
        np.array_equal(compute_text_statistics(pa.array(texts)), unbatched)
        and not unbatched[:4].any()
    )


def test_scores_match_reference_regularized_discriminant_analysis(spark):
    rows = make_labelled_rows()
    x = compute_text_statistics(pa.array([row[1] for row in rows]))
    y = np.array([row[2] for row in rows])
    y[::7] ^= 1
    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(y))
    log_scores = []
    for label in (0, 1):
        covariance = 0.7 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + 0.3 * np.diag(
            np.maximum(x.var(axis=0), 1e-4)
        )
        centred = x - x[y == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        log_scores.append(
            math.log((y == label).sum() + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    docs_df = table(
        spark,
        [(doc_id, text, int(label)) for (doc_id, text, _), label in zip(rows, y)],
        LABELLED_SCHEMA,
    )
    features_df = with_statistics(docs_df.repartition(3))
    scored_df = score_quality(
        features_df,
        fit_quality_model(features_df, "quality", pooling=0.2, shrinkage=0.3),
    )
    assert_rows(
        scored_df.select("doc_id", "score"),
        enumerate((1 / (1 + np.exp(log_scores[0] - log_scores[1]))).tolist()),
        1e-6,
    )


def test_edge_case_rows_are_scored_and_duplicate_texts_score_equally(spark):
    edge_case_rows = [
        (None, text, None)
        for text in [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(random.Random(3), 100_000),
        ]
    ]
    features_df = with_statistics(
        add_conflicting_columns(
            table(
                spark,
                [*make_labelled_rows(), *edge_case_rows, (7, "odd", 5)],
                LABELLED_SCHEMA,
            )
        )
    )
    model = fit_quality_model(features_df, "quality")
    scored_rows = collect_rows(
        score_quality(features_df, model, 0.3), "text", "score", "predicted"
    )
    assert len(scored_rows) == 121 + len(edge_case_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )
    assert len({(text, round(score, 9)) for text, score, _ in scored_rows}) == len(
        {row[0] for row in scored_rows}
    )


@pytest.mark.parametrize(
    "labels, score", [([], None), ([None], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_score_falls_back_to_class_prior_with_too_few_examples(spark, labels, score):
    features_df = with_statistics(
        table(spark, [(1, "same text", label) for label in labels], LABELLED_SCHEMA)
    )
    scored_df = score_quality(features_df, fit_quality_model(features_df, "quality"))
    assert_rows(scored_df.select("score"), [(score,)] * len(labels))


def test_query_does_not_leak_held_out_labels(spark, tmp_path_factory):
    def run_query(flip_held_out: bool) -> list[tuple]:
        tables_dir = tmp_path_factory.mktemp("quality")
        rows = make_labelled_rows()
        labels = [
            (doc_id, label ^ (flip_held_out and checksum(doc_id) % 5 == 0))
            for doc_id, _, label in rows
        ]
        write_table(tables_dir, "labels", labels, "doc_id long, quality int")
        write_table(tables_dir, "documents", rows, "doc_id long, text string")
        return collect_rows(queries.quality_scores(spark, str(tables_dir)))

    assert_rows(run_query(flip_held_out=True), run_query(flip_held_out=False))


def test_query_is_accurate_on_held_out_documents(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    labelled_df = queries.quality_scores(spark, tables_dir).join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id"
    )
    rows = collect_rows(labelled_df.where("held_out"), "doc_id", "quality", "predicted")
    assert all(checksum(doc_id) % 5 == 0 for doc_id, _, _ in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for _, quality, predicted in rows
                    if quality == label
                ]
            )
            > 0.95
        )
