import random
from dataclasses import replace
from itertools import accumulate, pairwise, product

import numpy as np
import pytest

from farewatch.llm import queries
from farewatch.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_words,
)
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.word_chain import LinearChainCrf, forward_backward
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    checksum,
    read_documents,
    generate_text,
    table,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows():
    rng = random.Random(13)
    return [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "en"), (1, "123", "digits"), (2, "no label", None)]
    return fit_language_model(
        add_conflicting_columns(
            table(spark, make_labelled_rows() * 2 + invalid_rows, LABELLED_SCHEMA)
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(14)
    potentials = rng.random((6, 3))
    start = rng.random(3)
    transitions = rng.random((3, 3))
    chains = [[0, 1], [], [2, 3, 3, 4, 0], [5], [1, 1, 2]]
    marginals = []
    transition_counts = np.zeros((3, 3))
    for chain in filter(None, chains):
        paths = np.array(list(product(range(3), repeat=len(chain))))
        path_weights = start[paths[:, 0]] * potentials[chain, paths].prod(axis=1)
        path_weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        marginals += [
            np.bincount(labels, path_weights / path_weights.sum()) for labels in paths.T
        ]
        for label_pairs in pairwise(paths.T):
            np.add.at(transition_counts, label_pairs, path_weights / path_weights.sum())
    actual = forward_backward(
        potentials,
        RaggedArray.of_lists(chains, np.int64),
        start,
        transitions,
        count_moves=True,
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_learned_weights_favour_self_transitions(model):
    assert model.languages == ("de", "en", "fr")
    assert (model.chain.transitions.argmax(axis=1) == np.arange(3)).all()
    assert (model.chain.lexicon_weights.argmax(axis=1) == np.arange(3)).all()


def test_labels_each_word_of_code_switched_text(spark, model):
    rng = random.Random(15)
    segments = [("fr", 30), ("de", 12), ("fr", 30), ("en", 28)]
    docs = table(
        spark,
        [
            (1, " 42 ".join(generate_text(rng, n, lang) for lang, n in segments)),
            (2, None),
        ],
    )
    (_, words), (_, null_text_words) = sorted(
        collect_rows(label_words(docs, model), "doc_id", "words")
    )
    expected_langs = [lang for lang, n in segments for _ in range(n)]
    assert (
        null_text_words == []
        and np.mean(
            [
                word["lang"] == lang
                for word, lang in zip(words, expected_langs, strict=True)
            ]
        )
        > 0.97
    )
    predictions = identify_languages(docs, model).drop("text")
    assert_rows(
        predictions, [(1, "fr", 0.6, 1.0), (2, "und", 0.0, 0.0)], tolerance=0.05
    )


def test_repeated_phrase_does_not_dominate_prediction(spark, model):
    docs = table(
        spark, [(1, generate_text(random.Random(25), 60, "fr") + " schung keit" * 200)]
    )
    assert collect_rows(identify_languages(docs, model), "lang_pred") == [("fr",)]


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(16), 60_000, "de").upper(),
    ]
    docs = add_conflicting_columns(table(spark, enumerate(texts)))
    actual = collect_rows(identify_languages(docs, model), "text", "lang_pred", "score")
    assert len(actual) == len(texts) and len({row[:2] for row in actual}) == len(
        set(texts)
    )
    for text, lang, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 1 / 3 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert [
        (lang, round(score, 2)) for text, lang, score in actual if text == texts[-1]
    ] == [("de", 1.0)]
    labelled = collect_rows(
        label_words(docs, model).selectExpr("text", "array_join(words.word, ' ')")
    )
    assert len(labelled) == len(texts) and {
        (None, ""),
        ("12 345 !!!", ""),
        (texts[-1], texts[-1]),
    } <= set(labelled)


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    untrained = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(table(spark, [(1, "some words")]), untrained).drop("text")
    ) == [(1, "und", 0, 0)]
    assert (
        collect_rows(identify_languages(table(spark, []), model))
        == collect_rows(label_words(table(spark, []), model))
        == []
    )


def test_training_covers_end_of_long_text_regardless_of_partitioning(spark):
    rng = random.Random(27)
    long_text = f"{generate_text(rng, 20_000)} {generate_text(rng, 300, 'fr')}"
    rows = [(1, long_text, "a"), (2, generate_text(rng, 9000, "de"), "b")]
    single_partition_model, multi_partition_model = (
        fit_language_model(table(spark, rows, LABELLED_SCHEMA).repartition(n))
        for n in (1, 5)
    )
    assert np.array_equal(
        single_partition_model.chain.flat, multi_partition_model.chain.flat
    )
    (prediction,) = identify_languages(
        table(spark, [(1, generate_text(rng, 50, "fr"))]), single_partition_model
    ).collect()
    assert (
        prediction.lang_pred == "a"
        and prediction.score > 0.95
        and prediction.familiarity > 0.8
    )


def test_predictions_match_reference_crf(spark, model):
    def mix_hash(value: int) -> int:
        mixed = value * 0x9E3779B97F4A7C15 % 2**64
        return mixed ^ mixed >> 32

    def compute_potentials(word: str) -> np.ndarray:
        code_points = [
            ord(letter) for letter in ("^", *filter(str.isalpha, word.lower()), "$")
        ]
        word_hash = (
            sum(
                mix_hash(mix_hash(code_point + (position << 32)))
                for position, code_point in enumerate(code_points)
            )
            % 2**64
        )
        score = lexicons.get(word_hash, np.zeros(3)) @ crf.lexicon_weights
        for start in range(len(code_points)):
            for ngram_hash in list(
                accumulate(
                    code_points[start : start + 4],
                    lambda acc, x: mix_hash(acc + x),
                    initial=0,
                )
            )[1:]:
                score = score + crf.gram_weights[ngram_hash >> 47]
        return np.exp(np.maximum(score - score.max(), -25))

    rng = random.Random(28)
    crf = model.chain
    expected = []
    lexicons = dict(zip(crf.lexicon_keys.tolist(), crf.lexicons))
    transitions = np.exp(crf.transitions)
    texts = [
        " 7, ".join(
            generate_text(rng, rng.randint(1, n), lang).title() for lang in SYLLABLES
        )
        for n in (2, 9)
    ]
    for text in texts:
        words = [word for word in text.split() if any(map(str.isalpha, word))]
        forward, backward = [np.exp(crf.start) * compute_potentials(words[0])], [
            np.ones(3)
        ]
        for forward_word, backward_word in zip(words[1:], words[:0:-1]):
            forward.append(
                forward[-1]
                / forward[-1].sum()
                @ transitions
                * compute_potentials(forward_word)
            )
            backward.append(
                transitions
                @ (
                    backward[-1]
                    / backward[-1].sum()
                    * compute_potentials(backward_word)
                )
            )
        marginals = [
            alpha * beta / (alpha * beta).sum()
            for alpha, beta in zip(forward, backward[::-1])
        ]
        lang_scores = np.average(
            marginals, axis=0, weights=[words.count(word) ** -0.5 for word in words]
        )
        expected.append(
            (text, model.languages[lang_scores.argmax()], lang_scores.max())
        )
    actual = identify_languages(table(spark, enumerate(texts)), model).select(
        "text", "lang_pred", "score"
    )
    assert_rows(actual, expected, tolerance=1e-4)


def test_tie_resolves_to_first_language(spark, model):
    tied_model = replace(
        model, chain=LinearChainCrf(model.chain.lexicon_keys, model.chain.lexicons)
    )
    assert collect_rows(
        identify_languages(table(spark, [(1, "eau ing")]), tied_model), "lang_pred"
    ) == [("de",)]


def test_query_does_not_leak_held_out_labels(spark, tmp_path):
    rows = [
        (doc_id, text, "wrong" if checksum(doc_id) % 3 == 1 else lang)
        for doc_id, text, lang in make_labelled_rows()
    ]
    actual = queries.document_languages(
        spark, write_table(tmp_path, "documents", rows, LABELLED_SCHEMA)
    ).drop("score")
    assert_rows(
        actual,
        [
            (doc_id, checksum(doc_id) % 3 == 1, lang)
            for doc_id, _, lang in make_labelled_rows()
        ],
    )


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    predictions = queries.document_languages(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    assert (
        np.mean(
            [
                lang_pred == lang
                for lang_pred, lang in collect_rows(
                    predictions.where("held_out"), "lang_pred", "lang"
                )
            ]
        )
        > 0.98
    )
