"""Word- and document-level language identification, with support for code-switched text."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from farewatch.functions.columns import column, first_matching_case
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.shards import average_over_shards
from farewatch.llm.texts import (
    TokenizedTexts,
    gathered,
    sanitize_text,
    with_text_columns,
)
from farewatch.llm.word_chain import (
    FRAGMENT_BITS,
    WordFeatures,
    LinearChainCrf,
    make_code_switched_order,
)
from farewatch.llm.workers import CHUNK_BYTES, limit_arrow_batch_size
from farewatch.session import run_concurrently
from farewatch.sources.workspace import materialize

UNDETERMINED = "und"

# Minimum count for a word to enter a language's lexicon, and the cap on total entries (most frequent first).
_LEXICON_COUNT, _LEXICON_ENTRIES = 3, 2**18
# A sample smaller than one shard is trained for multiple epochs.
_SHARD_BYTES, _MOST_EPOCHS = 3 * 2**19, 60
# Memory usage scales with the chunk size in bytes times the number of languages.
_CHUNK_CELLS = 4 * CHUNK_BYTES
_WORD_LABELS_SCHEMA = (
    "words array<struct<word: string, lang: string, probability: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF and its language labels. A model with no languages labels every text as undetermined.

    `seen` is a bitmap of the hashed character n-grams observed in training. `coverage` holds, per language, the
    expected fraction of a new text's n-grams that are present in that bitmap.
    """

    languages: tuple[str, ...] = ()
    chain: LinearChainCrf | None = None
    seen: np.ndarray | None = None
    coverage: np.ndarray | None = None

    @property
    def labels(self) -> pa.Array:
        return pa.array(self.languages or [UNDETERMINED])

    @property
    def chunk_bytes(self) -> int:
        return _CHUNK_CELLS // max(4, len(self.languages))

    def marginals(self, features: WordFeatures, sequences: RaggedArray) -> np.ndarray:
        """Return the marginal probability of every label for each word in the sequences."""
        return (
            self.chain.marginals(features, sequences)
            if self.chain
            else np.zeros((len(sequences.values), 1))
        )

    def familiarity(
        self,
        features: WordFeatures,
        sequences: RaggedArray,
        weights: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return each sequence's fraction of known n-grams divided by its label's expected coverage, capped at 1."""
        if not self.chain:
            return np.zeros(len(labels))
        ngrams = features.fragments
        n_seen = ngrams.sums(self.seen[ngrams.values >> 3] >> (ngrams.values & 7) & 1)
        seen, total = (
            sequences.sums(weights * counts[sequences.values])
            for counts in (n_seen, ngrams.lengths)
        )
        return np.minimum(seen / np.maximum(total, 1) / self.coverage[labels], 1)


def fit_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 600,
    max_languages: int = 256,
    switch_rate: float = 0.02,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a conditional random field (CRF) on a bounded, seeded sample of monolingual documents.

    The sample has at most `docs_per_language` rows per language. Executors train on every sampled word in shards
    whose weights are then averaged, so no text is collected to the driver. Language priors are computed from all
    rows. `switch_rate` is the per-word rate of synthetic language switches, used to learn the transition weights.

    Rows with a null language or no letters provide no training data; if no other rows exist, the model has no
    languages. Texts are deduplicated in the sample. The model ships half a megabyte per language to every task, so
    more than `max_languages` languages raise a ValueError.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    hashed_df = labelled_df.withColumn("draw", xxhash64(lit(seed), "text", "lang"))
    lang_stats = (
        hashed_df.groupBy("lang")
        .agg(count("*"), approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(f"'{lang_col}' has more than {max_languages} values")
    row_counts = {lang: n_rows for lang, n_rows, _ in lang_stats}
    sample_df = materialize(
        _sample_per_language(
            hashed_df,
            {lang: n_texts for lang, _, n_texts in lang_stats},
            docs_per_language,
        ),
        "sample",
    )
    coverage, seen_bitmap, lexicon_entries, n_bytes = _build_vocabulary(sample_df)
    if not coverage:
        return LanguageModel()

    languages = pa.array(sorted(coverage))
    word_keys, key_indices = np.unique(
        lexicon_entries["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    lexicons = np.zeros((len(word_keys), len(languages)), bool)
    lexicons[
        key_indices, pc.index_in(lexicon_entries["lang"], languages).to_numpy()
    ] = True
    crf = LinearChainCrf(word_keys, lexicons)
    epochs = min(_MOST_EPOCHS, math.ceil(_SHARD_BYTES / n_bytes))
    train_shard = partial(
        _descend,
        partial(LinearChainCrf, word_keys, lexicons),
        languages,
        epochs,
        switch_rate,
        seed,
    )
    weights, _ = average_over_shards(
        sample_df, math.ceil(n_bytes / _SHARD_BYTES), train_shard, crf.flat.size
    )
    crf.flat = weights.reshape(crf.flat.shape)
    crf.start = np.log(
        [row_counts[lang] / sum(row_counts.values()) for lang in sorted(coverage)],
        dtype=np.float32,
    )
    return LanguageModel(
        tuple(sorted(coverage)),
        crf,
        seen_bitmap,
        np.array([coverage[lang] for lang in sorted(coverage)]),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, each text's predicted dominant language, and `score`, that language's expected share of words.

    A word that occurs n times has a total weight of sqrt(n), so a heavily repeated phrase cannot dominate the
    prediction. Each text is processed as a single sequence regardless of length, and no shuffle is required.

    The CRF always predicts a known language, even for an unknown script or gibberish. Use `familiarity` to detect
    these: it is near 1 if the text's n-gram coverage is typical of the predicted language, and near 0 otherwise.

    Words with no letters are skipped. Null, empty and letterless texts are labelled `und` with both metrics set to
    0. Ties resolve to the first language in sort order. Returns one row per input row, so empty input gives empty
    output. Existing columns with the same names as the three output columns are overwritten.
    """

    def predict_languages(texts: pa.Array) -> tuple:
        (_, word_ids), features = _extract_word_features(texts)
        doc_word_ids = (
            pa.array(word_ids.rows() << 32 | word_ids.values)
            .dictionary_encode()
            .indices.to_numpy()
        )
        weights = (np.bincount(doc_word_ids) ** -0.5)[doc_word_ids, None]
        lang_scores = word_ids.sums(
            model.marginals(features, word_ids) * weights
        ) / np.maximum(word_ids.sums(weights), 1)
        label_ids = lang_scores.argmax(axis=1)
        predictions = np.where(
            word_ids.lengths > 0,
            model.labels.take(label_ids).to_numpy(zero_copy_only=False),
            UNDETERMINED,
        )
        return (
            predictions,
            np.minimum(lang_scores.max(axis=1), 1),
            model.familiarity(features, word_ids, weights[:, 0], label_ids),
        )

    output_schema = "lang_pred string, score double, familiarity double"
    return with_text_columns(
        docs, text_col, output_schema, predict_languages, model.chunk_bytes
    )


def label_words(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite `words`: each word containing a letter, in order, with its most likely language and probability.

    Each text is processed as a single sequence regardless of length; null and empty texts have no words. Ties resolve
    to the first language in sort order. Returns one row per input row, including duplicates, with other columns
    unchanged. Empty input gives empty output.
    """

    def predict_word_labels(texts: pa.Array) -> list[pa.Array]:
        (vocabulary, word_ids), features = _extract_word_features(texts)
        marginals = model.marginals(features, word_ids)
        fields = [
            vocabulary.take(word_ids.values),
            model.labels.take(marginals.argmax(axis=1)),
            marginals.max(axis=1),
        ]
        return [
            RaggedArray(
                pa.StructArray.from_arrays(fields, ["word", "lang", "probability"]),
                word_ids.offsets,
            ).to_arrow()
        ]

    return with_text_columns(
        docs, text_col, _WORD_LABELS_SCHEMA, predict_word_labels, model.chunk_bytes
    )


def _extract_word_features(texts: pa.Array) -> tuple[TokenizedTexts, WordFeatures]:
    """Return the tokenized texts, keeping only words that contain a letter, and the features of each distinct word."""
    vocabulary, word_ids = TokenizedTexts.of_texts(texts)
    features = WordFeatures.of(vocabulary)
    return (
        TokenizedTexts(
            vocabulary, word_ids.where(features.has_letter[word_ids.values])
        ),
        features,
    )


def _sample_per_language(
    hashed_df: DataFrame, n_texts: dict[str, int], docs_per_language: int
) -> DataFrame:
    """Sample the distinct texts with the smallest `draw` hashes for each language.

    Hashes are uniformly distributed, so an approximate distinct count is enough to pre-filter the scan to a little
    more than the target sample size.
    """
    fractions = (
        (col("lang") == lang, lit((1.5 * docs_per_language + 20) / n))
        for lang, n in n_texts.items()
    )
    candidates_df = hashed_df.where(
        col("draw") / 2.0**64 + 0.5 < first_matching_case(fractions, "double")
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = (
        candidates_df.withColumn("turn", row_number)
        .where(col("turn") <= docs_per_language)
        .drop("turn")
    )
    return sample_df.repartition(
        hashed_df.sparkSession.sparkContext.defaultParallelism, "draw"
    )


def _build_vocabulary(
    sample_df: DataFrame,
) -> tuple[dict[str, float], np.ndarray, pa.Table, int]:
    """Return the per-language coverage, the n-gram bitmap, the lexicon entries and the sample size in bytes.

    Coverage is a Good-Turing estimate: n-grams that occur only once approximate the unseen fraction in new texts.
    Languages with no words are omitted.
    """

    def count_words_and_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in gathered(batches, CHUNK_BYTES):
            (_, word_ids), features = _extract_word_features(chunk["text"])
            langs = chunk["lang"].dictionary_encode()
            word_lang_ids = langs.indices.to_numpy()[word_ids.rows()]
            for lang_id, lang in enumerate(langs.dictionary):
                unique_word_ids, word_counts = np.unique(
                    word_ids.values[word_lang_ids == lang_id], return_counts=True
                )
                word_ngrams = features.fragments.take(unique_word_ids)
                ngrams, ngram_indices = np.unique(
                    word_ngrams.values.astype(np.int64), return_inverse=True
                )
                ngram_stats = ngrams, np.bincount(
                    ngram_indices, np.repeat(word_counts, word_ngrams.lengths)
                ).astype(np.int64)
                for is_word, (keys, n) in (
                    True,
                    (features.keys[unique_word_ids].view(np.int64), word_counts),
                ), (False, ngram_stats):
                    group_cols = {
                        "lang": pa.repeat(lang, len(keys)),
                        "is_word": np.full(len(keys), is_word),
                    }
                    yield pa.record_batch(group_cols | {"key": keys, "n": n})

    partial_counts_df = limit_arrow_batch_size(sample_df).mapInArrow(
        count_words_and_ngrams, "lang string, is_word boolean, key long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    ngrams_df = counts_df.where("NOT is_word")
    words_df = counts_df.where(f"is_word AND n >= {_LEXICON_COUNT}")
    coverage, bitmap_bytes, lexicon_entries, (n_bytes,) = run_concurrently(
        sample_df.sparkSession,
        [
            ngrams_df.groupBy("lang")
            .agg(expr("1 - count_if(n = 1) / (sum(n) + 1)"))
            .collect,
            ngrams_df.groupBy(expr("int(key DIV 8)"))
            .agg(expr("bit_or(shiftleft(1, int(key % 8)))"))
            .toArrow,
            words_df.orderBy(desc("n"), "key", "lang").limit(_LEXICON_ENTRIES).toArrow,
            sample_df.agg(F.sum(octet_length("text"))).first,
        ],
    )
    seen_bitmap = np.zeros(2**FRAGMENT_BITS // 8, np.uint8)
    seen_bitmap[bitmap_bytes[0].to_numpy()] = bitmap_bytes[1].to_numpy()
    return dict(coverage), seen_bitmap, lexicon_entries, n_bytes


def _descend(
    untrained: Callable[[], LinearChainCrf],
    languages: pa.Array,
    epochs: int,
    switch_rate: float,
    seed: int,
    chunks: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard and return its parameters and their squared gradients, which weight the cross-shard average."""
    crf = untrained()
    rng = np.random.default_rng(seed)
    squared_grads = np.zeros_like(crf.flat)
    for chunk in chunks:
        (_, word_ids), features = _extract_word_features(chunk["text"])
        labels = np.repeat(
            pc.index_in(chunk["lang"], languages).fill_null(0).to_numpy(),
            word_ids.lengths,
        )
        for _ in range(epochs):
            crf.learn(
                features,
                word_ids.values,
                labels,
                make_code_switched_order(len(labels), switch_rate, rng),
                squared_grads,
            )
    return crf.flat.ravel(), squared_grads.ravel()
