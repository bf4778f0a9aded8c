"""Toxicity model tests. Made-up nonsense words stand in for real insults."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from farewatch.llm import queries
from farewatch.llm.shards import rechunk_by_bytes
from farewatch.llm.span_field import Tokens, forward_backward
from farewatch.llm.toxicity import (
    fit_toxicity_model,
    infer_spans,
    sample_labelled_texts,
    tag_toxic_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checksum,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

INSULTS = ("zork", "vüpp", "blix qumm", "krazzo")
SPANS_SCHEMA = "text string, spans array<struct<start: int, end: int>>"
LABELLED_SCHEMA = "text string, toxic boolean, weight double"


def generate_toxic_text(rng, n_words):
    words = generate_text(rng, n_words).split()
    for insult in rng.sample(INSULTS, 2):
        words[rng.randrange(n_words)] += f" {insult}"
    return " ".join(words)


def find_toxic_spans(text):
    insult_pattern = "|".join(INSULTS)
    return [
        match.span()
        for match in re.finditer(
            rf"(?i)\b(?:{insult_pattern})(?: (?:{insult_pattern}))*\b", text or ""
        )
    ]


def generate_texts(seed, n):
    rng = random.Random(seed)
    return [
        generate_toxic_text(rng, 40) if i % 3 == 0 else generate_text(rng, 40)
        for i in range(n)
    ]


def make_annotated_rows():
    return [
        (text, [{"start": start, "end": end} for start, end in find_toxic_spans(text)])
        for text in generate_texts(51, 150)
    ]


def get_span_bounds(spans):
    return [(span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def examples(spark):
    invalid_rows = [
        (None, None),
        ("", [{"start": 3, "end": 9}]),
        ("ther", [{"start": None, "end": 2}, None]),
    ]
    return add_conflicting_columns(
        table(spark, make_annotated_rows() * 2 + invalid_rows, SPANS_SCHEMA).toDF(
            "text", "given"
        )
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(
        examples.drop("weight", "spans").withColumnRenamed("given", "spans")
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(52)
    odds = np.exp(rng.normal(0, 3, 11))
    transitions = np.where(rng.random(11) < 0.7, 6.0, 1.0)
    paths = np.array(list(product([0, 1], repeat=len(odds))))
    pairs = paths * np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
    weights = (odds**paths * transitions**pairs).prod(axis=1)
    marginals, pair_marginals = forward_backward(odds, transitions)
    assert np.allclose(marginals, weights @ paths / weights.sum()) and np.allclose(
        pair_marginals, weights @ pairs / weights.sum()
    )


def test_scores_match_sequential_forward_backward(spark, model):
    texts = [generate_toxic_text(random.Random(53), 700), "ther zork", "ther"]
    expected = []
    for text in texts:
        *weights, bias, transition = model.field.weights.tolist()
        transition_matrix = np.array([[1, 1], [1, np.exp(transition)]])
        emissions = [
            [1, np.exp(bias + sum(weights[i] for i in feature_ids))]
            for feature_ids in Tokens.of(pa.array([text])).features().T
        ]
        forward, backward = [np.array(emissions[0])], [np.ones(2)]
        for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
            forward.append(
                forward[-1] / forward[-1].sum() @ transition_matrix * forward_emission
            )
            backward.append(
                transition_matrix
                @ (backward[-1] / backward[-1].sum() * backward_emission)
            )
        sorted_marginals = sorted(
            ((a * b)[1] / (a * b).sum() for a, b in zip(forward, backward[::-1])),
            reverse=True,
        ) + [0, 0]
        expected.append(
            (
                text,
                1
                / (
                    1
                    + np.exp(
                        -model.summary_weights
                        @ [*sorted_marginals[:3], np.log10(len(emissions) + 1), 1]
                    )
                ),
            )
        )
    actual = collect_rows(
        tag_toxic_spans(table(spark, enumerate(texts)).coalesce(1), model),
        "text",
        "score",
    )
    assert dict(actual) == pytest.approx(dict(expected), rel=1e-4)


def test_spans_match_insult_offsets_in_unseen_edge_case_long_and_duplicate_texts(
    spark, model
):
    long_text = generate_text(random.Random(54), 300_000)
    texts = [
        *generate_texts(55, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "🙂 İ ZORK, ther Vüpp",
        long_text,
        f"zork {long_text} blix qumm",
    ]
    tagged_df = tag_toxic_spans(
        add_conflicting_columns(table(spark, [(None, text) for text in texts])), model
    )
    actual = collect_rows(tagged_df, "text", "score", "predicted", "spans")
    assert len(actual) == len(texts)
    for text, score, predicted, spans in actual:
        assert (
            get_span_bounds(spans) == find_toxic_spans(text)
            and 0 <= score <= 1
            and predicted == (score >= 0.5) == bool(spans)
        )


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_toxicity_model(
        examples.selectExpr("text", "given AS spans").repartition(7)
    )
    assert np.array_equal(refitted_model.field.weights, model.field.weights)
    assert np.allclose(refitted_model.summary_weights, model.summary_weights)


def test_chunks_are_independent_of_input_batch_size():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (3, 0, 9, 30, 1, 1, 4, 4, 2)]}
    )
    for batch_size in (1, 2, 4, 9):
        chunks = rechunk_by_bytes(
            (
                batch[start : start + batch_size]
                for start in range(0, len(batch), batch_size)
            ),
            10,
        )
        assert [len(chunk) for chunk in chunks] == [3, 1, 4, 1]


def test_infers_spans_from_document_labels_despite_many_near_duplicates(spark):
    rng = random.Random(56)
    original = generate_toxic_text(rng, 100) + " " + generate_text(rng, 20, "de")
    texts = [
        *generate_texts(57, 150),
        *(replace_random_words(rng, original, 1) for _ in range(80)),
        *[original] * 20,
        None,
    ]
    rows = [(text, bool(find_toxic_spans(text)), 1.0) for text in texts]
    actual = collect_rows(
        infer_spans(table(spark, rows, LABELLED_SCHEMA)), "text", "spans", "weight"
    )
    tagged_words = {
        text[start:end]
        for text, spans, _ in actual
        for start, end in get_span_bounds(spans)
    }
    assert tagged_words == set(" ".join(INSULTS).split()) and sum(
        weight for _, _, weight in actual
    ) == len(texts)


def test_sample_is_capped_per_class_and_weighted_to_represent_all_labelled_rows(spark):
    docs_df = table(
        spark,
        [
            *((doc_id, f"text {doc_id}") for doc_id in range(30)),
            (0, "again"),
            (30, None),
            (None, "no id"),
        ],
    )
    labels = [
        *((doc_id, 0) for doc_id in range(21)),
        (0, 1),
        (30, 1),
        (21, None),
        (22, 7),
        (None, 1),
        (99, 1),
    ]
    labels = table(spark, labels, "doc_id long, label int")
    sample_df = sample_labelled_texts(
        add_conflicting_columns(docs_df),
        add_conflicting_columns(labels),
        "label",
        docs_per_class=5,
    )
    assert_rows(sample_df.where("toxic"), [("text 0", True, 1.0), ("", True, 1.0)])
    assert collect_rows(sample_df.where("NOT toxic"), "weight") == [(4.0,)] * 5


def test_untrained_model_predicts_non_toxic_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = fit_toxicity_model(
        infer_spans(table(spark, [], LABELLED_SCHEMA)), epochs=1
    )
    assert collect_rows(
        tag_toxic_spans(table(spark, [(1, "zork")]), untrained_model),
        "predicted",
        "spans",
    ) == [(0, [])]
    assert collect_rows(tag_toxic_spans(table(spark, []), model)) == []


def test_query_does_not_leak_held_out_labels(spark, tmp_path):
    texts = generate_texts(58, 240)
    ground_truth = [
        (doc_id, checksum(doc_id) % 5 == 0, int(bool(find_toxic_spans(text))))
        for doc_id, text in enumerate(texts)
    ]
    write_table(
        tmp_path,
        "labels",
        [(doc_id, toxic ^ held_out) for doc_id, held_out, toxic in ground_truth],
        "doc_id long, toxic int",
    )
    tables_dir = write_table(
        tmp_path, "documents", enumerate(texts), "doc_id long, text string"
    )
    assert_rows(
        queries.toxicity_scores(spark, tables_dir).select(
            "doc_id", "held_out", "predicted"
        ),
        ground_truth,
    )


def test_query_is_accurate_on_held_out_documents(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    labelled_df = queries.toxicity_scores(spark, tables_dir).join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_rows(labelled_df.where("held_out"), "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.95
