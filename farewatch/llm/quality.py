"""A quality classifier using regularised quadratic discriminant analysis (QDA) on document-level text statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from farewatch.functions.columns import column
from farewatch.llm.ragged import RaggedArray, run_start_mask
from farewatch.llm.texts import (
    TokenizedTexts,
    to_code_points,
    in_unicode_categories,
    with_text_columns,
)

# Sizes are log-transformed and ratios use the arcsine square root transform, which makes both closer to normal.
SIZE_FEATURES = ("words", "word_length", "words_per_line")
RATIO_FEATURES = (
    "non_letters",
    "capitals",
    "digits",
    "symbols",
    "sentence_ends",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
)
_N_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)
# Smoothing pseudocount added to each ratio's denominator, so one symbol cannot make a very short text an outlier.
_PLAIN_ITEMS = 10
_SENTENCE_END_CHARS = ".?!"
_PROSE_PUNCTUATION = ".,;:?'\"()-"


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by the class prior, with its covariance factorised once for all documents."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def with_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add or replace `statistics`: the transformed `SIZE_FEATURES` and `RATIO_FEATURES` of the untruncated text.

    All features are 0 for a null, empty or blank text. Other columns and duplicate rows pass through unchanged.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            RaggedArray.of_lengths(
                compute_text_statistics(texts).ravel(), np.full(len(texts), _N_FEATURES)
            ).to_arrow()
        ]

    return with_text_columns(
        docs, text_col, "statistics array<double>", extract_features
    )


def fit_quality_model(
    examples: DataFrame,
    label_col: str,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.05
) -> QualityModel:
    """Fit on all rows with `statistics` and a label of 0 or 1. Only two small matrices are collected to the driver.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the diagonal of overall
    variances by `shrinkage`, so that it can be factorised even with constant features or a single example.

    Rows with a null or any other label are ignored, and duplicate rows each count. If either class has no examples,
    the model predicts the Laplace-smoothed prior of label 1 for every text, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(examples, label_col)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(_N_FEATURES), np.eye(_N_FEATURES), prior)
                for prior in priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    diagonal = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
    )
    regularised = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
        + shrinkage * diagonal
        for cov in covariances
    ]
    return QualityModel(*map(ClassDensity.of, means, regularised, priors))


def score_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score` (probability of label 1 given `statistics`) and `predicted` (1 if score >= `threshold`).

    Rows are scored independently, so identical texts get the same score and empty input gives empty output.
    """

    @arrow_udf("double")
    def probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(statistics)))

    scored = features_df.withColumn("score", probability("statistics"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of transformed statistics per text."""
    vocab, word_ids = TokenizedTexts.of_texts(texts)
    vocab_chars = to_code_points(vocab)
    code_points = vocab_chars.values
    n_words = word_ids.lengths

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return word_ids.sums(word_values[word_ids.values])

    def char_mask(chars: str) -> np.ndarray:
        return np.isin(code_points, [ord(char) for char in chars])

    letters_per_word = vocab_chars.sums(in_unicode_categories(code_points, "L", "M"))
    is_last_char = vocab_chars.places() == np.repeat(
        vocab_chars.lengths - 1, vocab_chars.lengths
    )
    n_characters = sum_per_text(vocab_chars.lengths)
    n_letters = sum_per_text(letters_per_word)
    has_previous = word_ids.places() > 0
    previous_ids = np.roll(word_ids.values, 1).astype(np.int64)
    bigrams = RaggedArray(
        previous_ids * len(vocab) + word_ids.values, word_ids.offsets
    ).where(has_previous)
    repeated_words, max_word_repeats = _count_repeats(word_ids)
    sizes = {
        "words": n_words,
        "word_length": n_characters / np.maximum(n_words, 1),
        "words_per_line": n_words / (pc.count_substring(texts, "\n").to_numpy() + 1),
    }
    ratios = {
        "non_letters": (n_characters - n_letters, n_characters),
        "capitals": (
            sum_per_text(vocab_chars.sums(in_unicode_categories(code_points, "Lu"))),
            n_letters,
        ),
        "digits": (
            sum_per_text(vocab_chars.sums(in_unicode_categories(code_points, "N"))),
            n_characters,
        ),
        "symbols": (
            sum_per_text(
                vocab_chars.sums(
                    in_unicode_categories(code_points, "P", "S", "C")
                    & ~char_mask(_PROSE_PUNCTUATION)
                )
            ),
            n_characters,
        ),
        "sentence_ends": (
            sum_per_text(
                vocab_chars.sums(is_last_char & char_mask(_SENTENCE_END_CHARS))
            ),
            n_words,
        ),
        "short_words": (
            sum_per_text((letters_per_word > 0) & (vocab_chars.lengths <= 3)),
            n_words,
        ),
        "words_without_letters": (sum_per_text(letters_per_word == 0), n_words),
        "repeated_words": (repeated_words, n_words),
        "commonest_word": (max_word_repeats, n_words),
        "doubled_words": (
            word_ids.sums(has_previous & (previous_ids == word_ids.values)),
            n_words,
        ),
        "repeated_word_pairs": (_count_repeats(bigrams)[0], n_words),
    }
    transformed_ratios = (
        np.arcsin(np.sqrt(ratios[name][0] / (ratios[name][1] + _PLAIN_ITEMS)))
        for name in RATIO_FEATURES
    )
    return np.column_stack(
        [*(np.log1p(sizes[name]) for name in SIZE_FEATURES), *transformed_ratios]
    )


def _count_repeats(items: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the number of duplicate values and the number of repeats of the most frequent value."""
    dense_ids = pa.array(items.values).dictionary_encode().indices.to_numpy()
    keys = np.sort(items.rows() << 32 | dense_ids)
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows = keys[run_starts] >> 32
    max_repeats = np.zeros(len(items.lengths), np.int64)
    np.maximum.at(max_repeats, rows, np.diff(run_starts, append=len(keys)) - 1)
    return items.lengths - np.bincount(rows, minlength=len(max_repeats)), max_repeats


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return RaggedArray.of_arrow(statistics).values.reshape(-1, _N_FEATURES)


def _compute_class_moments(examples: DataFrame, label_col: str) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class, giving the count, sums and second moments in one pass."""
    shape = (2, _N_FEATURES + 1, _N_FEATURES + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "part"])

    labelled = examples.select(
        column(label_col).try_cast("double").alias("label"), "statistics"
    )
    partial_sums = labelled.where(
        "label IN (0, 1) AND statistics IS NOT NULL"
    ).mapInArrow(aggregate_partition, "cell long, part double")
    moments = np.zeros(shape)
    for flat_idx, total in partial_sums.groupBy("cell").sum("part").collect():
        moments.flat[flat_idx] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
