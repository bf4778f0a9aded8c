import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from farewatch.llm import defaults, language_model, queries, sql
from farewatch.llm.attention import (
    AttentionNetwork,
    NetworkConfig,
    build_sliding_windows,
)
from farewatch.llm.language_model import (
    TrainingConfig,
    encode_texts,
    fit_attention_model,
    score_texts,
    score_with_baseline,
)
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.subwords import load_sentencepiece_model, resolve_tokenizer_path
from farewatch.llm.texts import WordIndex
from farewatch.llm.word_counts import count_words, score_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    checksum,
    read_documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

TINY_SHAPE = NetworkConfig(
    width=4, hidden=6, overlap=2, stride=3, input_rows=7, classes=9, families=3
)
FAST_TRAINING = TrainingConfig(epochs=3, windows_per_step=64)
# Vocabulary for a synthetic corpus whose words always appear in counting order.
NUMBER_WORDS = "one two three four five six seven eight nine ten".split()


def make_tiny_network():
    n_params = len(AttentionNetwork.initial(TINY_SHAPE, np.random.default_rng(0)).flat)
    return AttentionNetwork(
        TINY_SHAPE, np.random.default_rng(17).normal(0, 0.6, n_params)
    )


def fit_test_model(spark, rows, training=FAST_TRAINING):
    docs = add_conflicting_columns(table(spark, rows))
    return fit_attention_model(
        docs,
        count_words(docs),
        resolve_tokenizer_path(defaults.PIECE_MODEL),
        training=training,
    )


def make_counting_rows():
    return [
        (doc_id, " ".join((NUMBER_WORDS * 12)[doc_id % 10 : 20 + doc_id % 97]))
        for doc_id in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, [*make_counting_rows(), (None, None), (None, "")])


def test_sliding_windows_cover_each_token_once_with_preceding_context():
    sequences = [[1], [1, 2, 3], [1, 2, 3, 4, 5, 6, 1, 2]]
    (inputs, targets, mask), row_indices = build_sliding_windows(
        RaggedArray.of_lists(sequences, np.int64), TINY_SHAPE, filler=0
    )
    assert [
        targets[row_indices == row][mask[row_indices == row]].tolist()
        for row in range(3)
    ] == sequences
    assert inputs[row_indices == 2].tolist() == [
        [0, 0, 0, 1, 2],
        [1, 2, 3, 4, 5],
        [4, 5, 6, 1, 2],
    ]


def test_attention_is_causal():
    network = make_tiny_network()

    def score_tokens(ids):
        return network.log_probabilities(
            build_sliding_windows(RaggedArray.of_lists([ids], np.int64), TINY_SHAPE, 0)[
                0
            ]
        ).ravel()

    changed = ~np.isclose(
        score_tokens([1, 2, 3, 4, 5, 6]), score_tokens([1, 5, 3, 4, 5, 6]), rtol=1e-12
    )
    assert changed.tolist() == [False, True, True, True, True, True]


def reference_log_probs(network, inputs, targets):
    """Yield the log probability of each target in one window, using a naive implementation of the attention block."""
    weights = network.weights
    for position, target in enumerate(targets, network.shape.overlap):
        context = weights["embedding"][inputs[: position + 1]]
        scores = (
            context @ (context[-1] @ weights["query_key"])
            + weights["distance_bias"][position::-1]
        )
        attention_output = (
            context[-1]
            + np.exp(scores - np.logaddexp.reduce(scores)) @ context @ weights["value"]
        )
        block_output = (
            attention_output
            + np.maximum(attention_output @ weights["expand"], 0) @ weights["contract"]
        )
        logits = block_output @ weights["output"] + weights["output_bias"]
        family_logits, class_logits = np.split(logits, [network.shape.families])
        family, member = divmod(target, network.shape.classes // network.shape.families)
        member_logits = class_logits.reshape(network.shape.families, -1)[family]
        yield family_logits[family] - np.logaddexp.reduce(
            family_logits
        ) + member_logits[member] - np.logaddexp.reduce(member_logits)


@pytest.mark.parametrize(
    "shape", [TINY_SHAPE, replace(TINY_SHAPE, width=5), NetworkConfig()]
)
@pytest.mark.parametrize("magnitude", [3, 300], ids=["ordinary", "overflowing"])
def test_batched_log_probs_match_reference(shape, magnitude):
    rng = np.random.default_rng(21)
    network = AttentionNetwork(
        shape, AttentionNetwork.initial(shape, rng).flat.astype(np.float64) * magnitude
    )
    windows, _ = build_sliding_windows(
        RaggedArray.of_lists([rng.integers(7, size=700), [4]], np.int64), shape, 0
    )
    expected = [
        list(reference_log_probs(network, *window))
        for window in zip(windows.inputs, windows.targets)
    ]
    assert np.allclose(network.log_probabilities(windows), expected)


@pytest.mark.parametrize("repeats", [1, 30], ids=["one group of windows", "several"])
def test_gradient_matches_finite_differences(repeats):
    network = make_tiny_network()
    windows, _ = build_sliding_windows(
        RaggedArray.of_lists([[1, 2, 3, 4, 5, 6, 2] * repeats, [3, 3]], np.int64),
        TINY_SHAPE,
        0,
    )

    def compute_loss(step):
        return (
            -AttentionNetwork(TINY_SHAPE, network.flat + step)
            .log_probabilities(windows)[windows.real]
            .mean()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.flat))
    ]
    assert np.allclose(network.gradient(windows), numerical_gradient, atol=1e-6)
    assert np.array_equal(
        network.gradient(windows), make_tiny_network().gradient(windows)
    )


@pytest.mark.parametrize("shape", [replace(TINY_SHAPE, width=5), NetworkConfig()])
@pytest.mark.parametrize("magnitude", [3, 30], ids=["ordinary", "overflowing"])
def test_reused_network_computes_correct_scores_and_gradients_across_batch_sizes(
    shape, magnitude
):
    rng = np.random.default_rng(23)
    network = AttentionNetwork(
        shape, AttentionNetwork.initial(shape, rng).flat.astype(np.float64) * magnitude
    )
    for n_windows in (3, 300, 27, 1):
        # Skew the targets so that most fall in one class family and some families are empty.
        ids = rng.zipf(1.5, n_windows * shape.stride - 1) % min(
            shape.input_rows, shape.classes
        )
        windows, _ = build_sliding_windows(
            RaggedArray.of_lists([ids], np.int64), shape, 0
        )
        expected = [
            list(reference_log_probs(network, *window))
            for window in zip(windows.inputs, windows.targets)
        ]
        assert np.allclose(network.log_probabilities(windows), expected)

        step = rng.normal(0, 1e-8, len(network.flat))
        log_probs_minus, log_probs_plus = (
            AttentionNetwork(shape, network.flat + delta).log_probabilities(windows)
            for delta in (-step, step)
        )
        assert network.gradient(windows) @ step == pytest.approx(
            (log_probs_minus - log_probs_plus)[windows.real].mean() / 2, rel=1e-3
        )


def test_next_token_probabilities_sum_to_one(model):
    ids = np.arange(model.end_id + 1)
    continuations = RaggedArray.of_lists(
        [[*model.pieces.encode("one two"), next_id] for next_id in ids], np.int64
    )
    class_log_probs = AttentionNetwork(model.shape, model.weights).log_probabilities(
        model.windows(continuations)[0]
    )[:, 2]
    probabilities = np.exp(class_log_probs + model.log_shares)
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert model.pieces.id_to_piece(int(probabilities.argmax())) == "▁three"


def test_sharded_training_uses_all_windows_and_learns_word_order_regardless_of_partitioning(
    spark, model, monkeypatch
):
    texts = pa.array(
        [
            " ".join(NUMBER_WORDS * 3),
            " ".join(random.Random(18).sample(NUMBER_WORDS * 3, 30)),
        ]
    )
    rows = list(
        enumerate(
            [text for _, text in make_counting_rows() * 8]
            + [" ".join(NUMBER_WORDS * 900)]
        )
    )
    docs = table(spark, rows)
    original_average = language_model.average_over_shards
    window_counts = []

    def spy_average(*args):
        updates, total_weights = original_average(*args)
        window_counts.append(total_weights[0])
        return updates, total_weights

    monkeypatch.setattr(language_model, "average_over_shards", spy_average)
    fit_args = (count_words(docs), resolve_tokenizer_path(defaults.PIECE_MODEL))
    training = TrainingConfig(1500, windows_per_step=32)
    single_partition_model, multi_partition_model = (
        fit_attention_model(docs.repartition(n), *fit_args, training=training)
        for n in (1, 5)
    )

    assert len(window_counts) == 8 and np.array_equal(
        single_partition_model.weights, multi_partition_model.weights
    )
    assert sum(window_counts[:4]) == sum(
        math.ceil((len(model.pieces.encode(text)) + 1) / 24) for _, text in rows
    )
    for trained_model in (model, single_partition_model):
        (ordered_score, shuffled_score), _ = trained_model.log10_probabilities(texts)
        assert 3 * ordered_score > shuffled_score


def test_document_score_is_sum_of_token_log_probs(spark, model):
    network = AttentionNetwork(model.shape, model.weights.astype(np.float64))
    shape = model.shape
    texts = ["", "One two", f"{generate_text(random.Random(29), 60)} nine  ten\none"]
    expected = []
    for text in texts:
        ids = [
            *(i for word in split_words(text) for i in model.pieces.encode(word)),
            model.end_id,
        ]
        padded_ids = [model.end_id] * (shape.overlap + 1) + ids
        total = 0.0
        for position, token_id in enumerate(ids):
            start = position - position % shape.stride
            context = padded_ids[start : position + shape.overlap + 1]
            targets = ids[start : position + 1]
            *_, class_log_prob = reference_log_probs(
                network, model.input_rows[context], model.classes[targets]
            )
            total += class_log_prob + model.log_shares[token_id]
        expected.append((text, total / math.log(10)))
    assert_rows(
        score_texts(table(spark, enumerate(texts)), model).select("text", "score"),
        expected,
        tolerance=1e-4,
    )


def test_batched_scores_match_individual_scores_for_edge_case_long_and_duplicate_texts(
    spark, model
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(19), 70_000)]),
        (None, "One  two"),
        (None, "one two"),
    ]
    docs = add_conflicting_columns(table(spark, rows))
    expected = [
        (
            doc_id,
            1 + sum(map(len, model.pieces.encode(split_words(text)))),
            float(score),
        )
        for doc_id, text in rows
        for score in model.log10_probabilities(pa.array([text or ""]))[0]
    ]
    for scored in (
        score_texts(docs, model),
        score_with_baseline(docs, model, count_words(docs)),
    ):
        assert_rows(
            scored.select("doc_id", "n_subwords", "score"), expected, tolerance=1e-4
        )
    assert all(-math.inf < score < 0 for _, _, score in expected)


def test_pre_encoding_reads_source_once_and_gives_same_model_and_scores(spark):
    rows = [
        *make_counting_rows(),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(24), 70_000)]),
        (None, "One"),
        (None, "One"),
    ]
    source_df = table(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)
    docs = add_conflicting_columns(source_df)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_filter = "doc_id IS NULL OR doc_id % 3 > 0"
    tokenizer_path = resolve_tokenizer_path(defaults.PIECE_MODEL)
    counts = count_words(docs.where(train_filter))
    encoded = encode_texts(
        add_conflicting_columns(
            source_df.mapInArrow(count_rows_read, source_df.schema)
        ),
        counts,
        tokenizer_path,
    )
    model = fit_attention_model(
        encoded.where(train_filter),
        counts,
        tokenizer_path,
        training=TrainingConfig(4000),
    )
    scored = score_with_baseline(encoded, model, counts)

    raw_text_model = fit_attention_model(
        docs.where(train_filter), counts, tokenizer_path, training=TrainingConfig(4000)
    )
    expected = score_with_baseline(docs, raw_text_model, counts)
    assert (
        np.array_equal(model.weights, raw_text_model.weights)
        and scored.columns == expected.columns
    )
    assert_rows(scored, collect_rows(expected), tolerance=1e-4)
    assert rows_read.value == len(rows)


def test_encoded_ids_are_scored_once_and_never_shuffled(spark, model, capsys):
    docs = table(spark, make_counting_rows())
    counts = count_words(docs)
    encoded = encode_texts(
        docs, counts, resolve_tokenizer_path(defaults.PIECE_MODEL)
    ).where("doc_id > 3")
    score_with_baseline(encoded, model, counts).explain("formatted")
    _, *plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        sum("ArrowEvalPython" in node for node in plan_nodes)
        == sum("ids:binary" in node for node in plan_nodes)
        == 1
    )
    assert not any("Exchange" in node and "ids#" in node for node in plan_nodes)


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16, np.uint32])
@pytest.mark.parametrize("lists", [[], [[]], [[1, 2], [], [255], [0, 0, 7]]])
def test_ragged_array_round_trips_through_sliced_binary_arrays(lists, dtype):
    serialized = RaggedArray.of_lists(lists, dtype).to_bytes()
    for rows in (serialized, serialized.cast(pa.binary())):
        for row_slice in (slice(None), slice(1, 3), slice(0, 0)):
            assert (
                RaggedArray.of_bytes(rows[row_slice], np.dtype(dtype))
                .to_arrow()
                .to_pylist()
                == lists[row_slice]
            )


@pytest.mark.parametrize("head_words", [0, 30, 10**6])
def test_unigram_scores_are_independent_of_broadcast_vocabulary_size(spark, head_words):
    rng = random.Random(20)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, n * n) for n in range(40))]),
        (None, "th TH"),
        (None, "th TH"),
    ]
    counts = Counter(
        token for _, text in rows[::2] for token in [*split_words(text), None]
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score, "extra")
        )
    docs = add_conflicting_columns(table(spark, rows))
    scored = score_unigrams(
        docs, count_words(table(spark, rows[::2])), head_words=head_words
    )
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score", "number"), expected
    )


@pytest.mark.parametrize("n_listed", [0, 1, 3000])
def test_word_index_lookup_is_exact_even_with_shared_prefix_and_suffix(n_listed):
    words = [
        "",
        "\0",
        "a",
        "a\0",
        "\0a",
        "é",
        "🌱",
        *map(str, range(2000)),
        *(f"w{n}rd" for n in range(2000)),
    ]
    words += [f"same start {n} same ending" for n in range(50)]
    positions = {
        word: position
        for position, word in enumerate(random.Random(22).sample(words, n_listed))
    }
    word_index = WordIndex(pa.array(list(positions), pa.string()))
    for lookup_words in (
        pa.array(words),
        pa.array(words, pa.large_string())[5:],
        pa.array(words)[:1],
        pa.array(words)[:0],
    ):
        assert word_index.places(lookup_words).tolist() == [
            positions.get(word, -1) for word in lookup_words.to_pylist()
        ]


def test_task_encodes_only_words_not_precomputed_in_model(model, monkeypatch):
    original_piece_ids = language_model.piece_ids
    encoded_words = []

    def spy_piece_ids(pieces, words):
        encoded_words.extend(words.to_pylist())
        return original_piece_ids(pieces, words)

    monkeypatch.setattr(language_model, "piece_ids", spy_piece_ids)
    replace(model).log10_probabilities(pa.array(["nine ten eleven", "One two"]))
    assert encoded_words == ["eleven"]


def test_empty_input_returns_untrained_model_and_no_scores(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, "word")])
    untrained = fit_test_model(spark, [])
    counts = count_words(empty_df)
    scored = score_unigrams(score_texts(single_row_df, untrained), counts)
    ((score, n_known, base_score),) = collect_rows(
        scored, "score", "n_known", "base_score"
    )
    assert score < 0 and (n_known, base_score) == (0, 0)
    assert collect_rows(score_unigrams(score_texts(empty_df, untrained), counts)) == []


def test_query_matches_sql_and_model_beats_subword_unigram_baseline_on_held_out_texts(
    spark,
):
    data_dir = get_sample_tables_dir("sf0.01")
    scored = queries.language_model_scores(spark, data_dir)
    assert_matches_sql(scored.drop("score", "n_subwords"), sql.UNIGRAM_SCORES, data_dir)
    ((score, base_score),) = collect_rows(
        scored.where("held_out").groupBy().sum("score", "base_score")
    )
    assert 1.15 * base_score < score < 0

    tokenizer = load_sentencepiece_model(resolve_tokenizer_path(defaults.PIECE_MODEL))
    counts = {True: Counter(), False: Counter()}
    for doc_id, text in collect_rows(read_documents(spark, data_dir), "doc_id", "text"):
        counts[checksum(doc_id) % 7 == 2].update(
            [*tokenizer.encode(" ".join(split_words(text))), "end"]
        )
    held_out_counts = counts[True]
    train_counts = counts[False]
    smoothed_total = train_counts.total() + 0.1 * (tokenizer.get_piece_size() + 1)
    assert score > 0.8 * sum(
        n * math.log10((train_counts[token] + 0.1) / smoothed_total)
        for token, n in held_out_counts.items()
    )
