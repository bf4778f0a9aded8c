"""Text scoring with a causal self-attention model over subword ids, trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, shiftrightunsigned, xxhash64
from sentencepiece import SentencePieceProcessor

from farewatch.functions.columns import column
from farewatch.llm.attention import (
    Adam,
    AttentionNetwork,
    NetworkConfig,
    Windows,
    build_sliding_windows,
)
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.shards import average_over_shards
from farewatch.llm.subwords import SPACE_MARK, piece_ids, load_sentencepiece_model
from farewatch.llm.texts import (
    WordIndex,
    WordCache,
    TokenizedTexts,
    slice_by_bytes,
    slice_by_word_count,
    sanitize_text,
    with_computed_columns,
    with_text_columns,
)
from farewatch.llm.word_counts import (
    StoredTexts,
    WordCounts,
    WordScorer,
    look_up_words,
    tokenize_lowercase,
    score_stored_texts,
    score_unigrams,
)
from farewatch.llm.workers import CHUNK_BYTES
from farewatch.sources.workspace import materialize

_GROWTH, _MOST_DOUBLINGS = 8, 5
# Sized so that the windows built from one chunk of stored ids fit in the CPU cache.
_SCORING_CHUNK_BYTES = 2**18


class TrainingPhase(NamedTuple):
    """Hyperparameters for training on the texts whose hash, normalized to [0, 1), falls in [begin, end)."""

    begin: float
    end: float
    n_shards: int
    windows_per_step: int
    learning_rate: float


@dataclass(frozen=True)
class TrainingConfig:
    """Training schedule. A seeded hash assigns texts to phases and shards, so each token is read once per epoch.

    The shards of a phase train independently and are then averaged, which requires a good shared initialization. The
    first phase is therefore a single shard of about `first_words` words, with smaller batches and a higher learning
    rate. Each later phase has eight times as many words as the previous one, and the shard size doubles up to 32
    times the initial size. Increase `epochs` for a very small corpus.
    """

    first_words: int = 2**19
    epochs: int = 1
    learning_rate: float = 0.02
    windows_per_step: int = 256
    seed: int = 0

    def phases(self, n_words: int) -> Iterator[TrainingPhase]:
        """Yield the training phases, which are independent of cluster size and partitioning."""
        offset, phase_index = 0, 0
        while offset < n_words:
            phase_size = min(n_words - offset, self.first_words * _GROWTH**phase_index)
            n_shards = math.ceil(
                phase_size / (self.first_words << min(phase_index, _MOST_DOUBLINGS))
            )
            hyperparams = (self.windows_per_step, self.learning_rate / 4)
            hyperparams = (
                hyperparams
                if phase_index
                else (math.ceil(self.windows_per_step / 4), self.learning_rate)
            )
            yield TrainingPhase(
                offset / n_words,
                (offset + phase_size) / n_words,
                n_shards,
                *hyperparams,
            )
            offset = offset + phase_size
            phase_index = phase_index + 1


class _SubwordEncoder:
    """Encodes texts as subword ids. Ids of the `common` words are precomputed to avoid re-encoding them in every task."""

    def __init__(
        self,
        tokenizer: SentencePieceProcessor,
        common: WordIndex,
        common_ids: RaggedArray,
    ):
        self._common = common
        self._common_ids = common_ids
        self._word_ids = WordCache(partial(piece_ids, tokenizer))
        self._end_id = tokenizer.get_piece_size()

    def __call__(self, words: TokenizedTexts) -> Iterator[RaggedArray]:
        """Yield the subword ids of each text, followed by the end-of-text id, in small batches."""
        return (
            ids.append(self._end_id)
            for ids in words.expand_in_parts(self._ids_of(words.distinct))
        )

    def _ids_of(self, distinct_words: pa.Array) -> RaggedArray:
        common_indices = self._common.places(distinct_words)
        is_rare = common_indices < 0
        ids = RaggedArray.joined(
            [
                self._common_ids.take(common_indices[~is_rare]),
                self._word_ids(distinct_words.filter(is_rare)),
            ]
        )
        ids = RaggedArray(
            ids.values.astype(np.min_scalar_type(self._end_id)), ids.offsets
        )
        return ids.take(
            np.where(
                is_rare,
                np.cumsum(is_rare) + np.count_nonzero(~is_rare),
                np.cumsum(~is_rare),
            )
            - 1
        )


@dataclass
class AttentionModel:
    """Class-factored language model: P(subword) is the network's P(class) times the corpus P(subword | class).

    This gives a normalized distribution over the full vocabulary at the cost of a small softmax. The last id is the
    end-of-text token. `input_rows` maps each id to its embedding row; rare ids share rows. `common_ids` holds the
    precomputed subword ids of the `common` words.
    """

    pieces: SentencePieceProcessor
    shape: NetworkConfig
    input_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray
    common: WordIndex
    common_ids: RaggedArray

    def __post_init__(self) -> None:
        self.encoded = _SubwordEncoder(self.pieces, self.common, self.common_ids)

    @property
    def end_id(self) -> int:
        return len(self.classes) - 1

    def log10_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log10 probability and number of scored ids, both including the end-of-text token."""
        return self.score_words(tokenize_lowercase(texts))

    def score_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 probabilities and id counts for texts that are already split into words."""
        return self.score_ids(self.encoded(words))

    def score_ids(
        self, batches: Iterable[RaggedArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 probabilities and id counts for texts that are already encoded as subword ids."""
        network = AttentionNetwork(self.shape, self.weights)
        scores = []
        lengths = []
        for ids in batches:
            windows, text_indices = self.windows(ids)
            class_log_probs = (network.log_probabilities(windows) * windows.real).dot(
                np.ones(self.shape.stride)
            )
            scores.append(
                np.bincount(text_indices, class_log_probs)
                + ids.sums(self.log_shares.take(ids.values))
            )
            lengths.append(ids.lengths)
        return np.concatenate(scores) / math.log(10), np.concatenate(lengths)

    def unpacked(
        self, serialized_ids: pa.Array, slices: Iterable[slice]
    ) -> Iterator[RaggedArray]:
        """Deserialize the ids stored by `encode_texts`, one slice at a time."""
        return (
            RaggedArray.of_bytes(
                serialized_ids[row_slice], np.min_scalar_type(self.end_id)
            )
            for row_slice in slices
        )

    def windows(self, ids: RaggedArray) -> tuple[Windows, np.ndarray]:
        """Return the network's input and target windows for these id sequences, and each window's source row index."""
        (inputs, targets, mask), text_indices = build_sliding_windows(
            ids, self.shape, self.end_id
        )
        return (
            Windows(self.input_rows.take(inputs), self.classes.take(targets), mask),
            text_indices,
        )

    def without_words(self) -> AttentionModel:
        """Return a much smaller copy without the common-word lookup, for tasks that read pre-encoded ids."""
        return replace(
            self,
            common=WordIndex(self.common.words[:0]),
            common_ids=RaggedArray.of_lists([], np.int32),
        )


@dataclass(frozen=True)
class EncodedTexts(StoredTexts):
    """Stored texts with `ids`, `n_bytes` and `draw` (hash) columns, plus the common-word lookup used to encode them."""

    common: WordIndex
    common_ids: RaggedArray


def encode_texts(
    docs: DataFrame,
    counts: WordCounts,
    model_path: str,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> EncodedTexts:
    """Tokenize and encode each text once, and materialize the ids for reuse in training and scoring.

    Pass the result, optionally filtered with `where`, to `fit_attention_model` or `score_with_baseline` in place of
    the documents, using the same `counts` and SentencePiece model. The `seed` and `id_col` given here determine
    shard assignment.
    """
    tokenizer, (common, _), text = (
        load_sentencepiece_model(model_path),
        counts.commonest(),
        sanitize_text(text_col),
    )
    common_ids = piece_ids(tokenizer, common.words)
    encoder = _SubwordEncoder(tokenizer, common, common_ids)
    id_serializer = WordScorer(
        [("ids", "binary")],
        lambda words: [RaggedArray.joined(encoder(words)).to_bytes()],
    )
    extra_cols = xxhash64(lit(seed), column(id_col), text).alias("draw"), octet_length(
        text
    ).alias("n_bytes")
    stored_texts = look_up_words(
        docs, counts, *extra_cols, beside=id_serializer, text_col=text_col
    )
    return EncodedTexts(stored_texts.table, stored_texts.carried, common, common_ids)


def fit_attention_model(
    docs: DataFrame | EncodedTexts,
    counts: WordCounts,
    model_path: str,
    *,
    shape: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AttentionModel:
    """Train an attention model on `docs` using SentencePiece subwords. `counts` must hold the word counts of `docs`.

    The classes, within-class probabilities and network are all fitted on every token of every row. Encoded ids are
    materialized and shuffled once, and only the weights and the most frequent words are collected to the driver.

    Null texts are treated as empty, duplicate rows are each counted, and empty input gives an untrained model.
    The result is independent of partitioning; `id_col` is only used to spread duplicate texts across shards.
    """
    if not isinstance(docs, EncodedTexts):
        input_df = docs.select(
            column(id_col).alias("doc_id"), column(text_col).alias("text")
        )
        docs = encode_texts(input_df, counts, model_path, seed=training.seed)
    tokenizer = load_sentencepiece_model(model_path)
    rng = np.random.default_rng(training.seed)
    network = AttentionNetwork.initial(shape, rng)
    vocab_tables = _build_vocabulary_tables(
        tokenizer, _count_subwords(counts, tokenizer), shape
    )
    full_model = AttentionModel(
        tokenizer, shape, *vocab_tables, network.flat, docs.common, docs.common_ids
    )
    model = full_model.without_words()
    texts_df = docs.table.select("ids", "n_words", "n_bytes", "draw")
    phases = list(training.phases(counts.n_tokens))
    normalized_hash = shiftrightunsigned("draw", 11) / 2.0**53
    # All but the last two phases are small, so materialize their rows once to avoid a full corpus scan per phase.
    early_phases_df = (
        materialize(texts_df.where(normalized_hash < phases[-2].begin), "early-phases")
        if len(phases) > 3
        else texts_df
    )
    for phase in phases * training.epochs:
        phase_df = (texts_df if phase in phases[-2:] else early_phases_df).where(
            (normalized_hash >= phase.begin) & (normalized_hash < phase.end)
        )
        train_shard = partial(_descend, model, phase, training.seed)
        weight_deltas, _ = average_over_shards(
            phase_df,
            phase.n_shards,
            train_shard,
            len(model.weights),
            2 * CHUNK_BYTES,
            "n_bytes",
        )
        model = replace(model, weights=model.weights + weight_deltas)
    return replace(full_model, weights=model.weights)


def score_texts(
    docs: DataFrame, model: AttentionModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the log10 probability of the lowercased text, and `n_subwords`, the number of ids scored.

    Both include the end-of-text token, which is the only token of a null, empty or blank text. Overlapping windows
    score each id exactly once regardless of text length, and no shuffle is required. Identical texts get the same
    score up to rounding. Returns one row per input row, so empty input gives empty output. Existing columns with
    the same names as the two output columns are overwritten.
    """
    return with_text_columns(
        docs, text_col, "score double, n_subwords long", model.log10_probabilities
    )


def score_with_baseline(
    docs: DataFrame | EncodedTexts,
    model: AttentionModel,
    counts: WordCounts,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Compute the outputs of both `score_texts` and `score_unigrams` in one pass over the raw or encoded texts."""
    if isinstance(docs, EncodedTexts):
        score_batch = partial(_score_encoded, model.without_words())
        scored_df = with_computed_columns(
            docs.table,
            col("ids"),
            "score double, n_subwords long",
            score_batch,
            CHUNK_BYTES,
        )
        return score_stored_texts(
            replace(docs, table=scored_df), counts, ["score", "n_subwords"]
        )
    scorer = WordScorer(
        [("score", "double"), ("n_subwords", "long")], model.score_words
    )
    return score_unigrams(docs, counts, beside=scorer, text_col=text_col)


def _score_encoded(
    model: AttentionModel, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return model.score_ids(
        model.unpacked(ids, slice_by_bytes(ids, _SCORING_CHUNK_BYTES))
    )


def _count_subwords(
    counts: WordCounts, tokenizer: SentencePieceProcessor
) -> np.ndarray:
    """Return the corpus count of each subword id, with the end-of-text id last. Each distinct word is encoded once."""
    vocab_size = tokenizer.get_piece_size()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = piece_ids(tokenizer, batch["word"])
            np.add.at(
                totals, ids.values, np.repeat(batch["count"].to_numpy(), ids.lengths)
            )
        yield pa.record_batch([np.arange(vocab_size), totals], ["id", "n"]).filter(
            totals > 0
        )

    subword_counts = (
        counts.table.mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.append(np.zeros(vocab_size), counts.n_texts)
    totals[subword_counts["id"].to_numpy()] = subword_counts["n"].to_numpy()
    return totals


def _build_vocabulary_tables(
    tokenizer: SentencePieceProcessor, counts: np.ndarray, shape: NetworkConfig
) -> tuple[np.ndarray, ...]:
    """Return each id's embedding row, class and within-class log probability.

    Ids are binned into classes of roughly equal total frequency, word-initial ids first and then continuation ids.
    A frequent id therefore gets its own class, as does the end-of-text id. Additive smoothing gives unseen ids a
    small probability.
    """
    end_id = len(counts) - 1
    ranks = np.argsort(np.argsort(-np.append(counts[:end_id], np.inf), kind="stable"))
    n_dedicated_rows = shape.input_rows * 7 // 8
    input_rows = np.where(
        ranks < n_dedicated_rows,
        ranks,
        n_dedicated_rows + ranks % (shape.input_rows - n_dedicated_rows),
    )

    smoothed = counts + 0.1
    classes = np.zeros(len(counts), np.int64)
    is_continuation = [
        not tokenizer.id_to_piece(i).startswith(SPACE_MARK) for i in range(end_id)
    ]
    class_id = 1
    class_mass = 0.0
    remaining_mass = smoothed[:end_id].sum()
    for i in np.lexsort((ranks[:end_id], is_continuation)).tolist():
        if (
            class_mass
            and class_id < shape.classes - 1
            and class_mass + smoothed[i] / 2
            > remaining_mass / (shape.classes - class_id)
        ):
            class_id, class_mass, remaining_mass = (
                class_id + 1,
                0.0,
                remaining_mass - class_mass,
            )
        classes[i], class_mass = class_id, class_mass + smoothed[i]
    within_class_log_probs = np.log(smoothed / np.bincount(classes, smoothed)[classes])
    return (
        *(
            table.astype(np.min_scalar_type(table.max()))
            for table in (input_rows, classes)
        ),
        within_class_log_probs,
    )


def _descend(
    model: AttentionModel,
    phase: TrainingPhase,
    seed: int,
    chunks: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard and return its parameter deltas and window count, which weights the cross-shard average."""
    network = AttentionNetwork(model.shape, model.weights.copy())
    rng = np.random.default_rng(seed)
    n_windows = 0
    optimizer = Adam(network)
    id_batches = (
        ids
        for chunk in chunks
        for ids in model.unpacked(
            chunk["ids"], slice_by_word_count(chunk["n_words"].to_numpy())
        )
    )
    for windows, _ in map(model.windows, id_batches):
        shuffled_indices = rng.permutation(len(windows.real))
        n_windows += len(shuffled_indices)
        for batch_indices in np.array_split(
            shuffled_indices, math.ceil(len(shuffled_indices) / phase.windows_per_step)
        ):
            optimizer.step(
                windows.take(batch_indices),
                phase.learning_rate / math.sqrt(1 + optimizer.steps / 200),
            )
    return network.flat - model.weights, np.full(len(model.weights), n_windows)
