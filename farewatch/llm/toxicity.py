"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans. When only document-level labels are available, `infer_spans`
derives weak span labels from the words that distinguish toxic documents from clean ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    octet_length,
    size,
    struct,
    xxhash64,
)

from farewatch.functions.columns import column
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.shards import average_over_shards
from farewatch.llm.span_field import N_WEIGHTS, SpanCrf, Tokens
from farewatch.llm.texts import mix_hash, sanitize_text, with_text_columns
from farewatch.llm.workers import CHUNK_BYTES
from farewatch.sources.workspace import materialize

SPANS_SCHEMA = "array<struct<start: int, end: int, probability: double>>"

# A document is scored on its top word marginals and its word count, since longer texts have more chances to score high.
_N_TOP_MARGINALS = 3
# Size of the bottom-k sketch of word trigram hashes. A text is a near-duplicate if earlier texts cover most of its sketch.
_SKETCH_SIZE = 16
_SHARD_BYTES = 4 * 2**20
_WORDS_PER_STEP = 4096
_LEAST_STEPS = 40
_LEARNING_RATE = 0.7
_CHUNK_BYTES = CHUNK_BYTES // 2


@dataclass(frozen=True)
class ToxicityModel:
    """A span CRF plus logistic regression weights (intercept last) that score a summary of a document's marginals."""

    field: SpanCrf
    summary_weights: np.ndarray

    def scores(self, summaries: np.ndarray) -> np.ndarray:
        return _sigmoid(
            summaries @ self.summary_weights[:-1] + self.summary_weights[-1]
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    docs_per_class: int = 5000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a seeded stratified sample of (text, toxic, weight), with up to `docs_per_class` ids per label (0 and 1).

    Only the sampled ids are broadcast, and only their full texts are shuffled. `weight` is the number of labelled
    ids that a row represents. Null ids and other labels are ignored; an id with conflicting labels counts as toxic.
    Rows are deduplicated by id, and null text is treated as empty.
    """
    label = column(label_col).try_cast("double")
    valid_labels = labels.where(label.isin(0, 1) & column(id_col).isNotNull())
    labelled_ids = valid_labels.groupBy(column(id_col).alias("id")).agg(
        (F.max(label) == 1).alias("toxic")
    )
    labelled_ids = materialize(
        labelled_ids.join(
            docs.select(column(id_col).alias("id")).distinct(), "id", "left_semi"
        ),
        "labels",
    )
    class_counts = dict(labelled_ids.groupBy("toxic").count().collect())

    def sample_class(toxic: bool) -> DataFrame:
        sampled_ids = (
            labelled_ids.where(col("toxic") == toxic)
            .orderBy(xxhash64(lit(seed), "id"))
            .limit(docs_per_class)
        )
        return sampled_ids.withColumn(
            "weight", lit(max(1.0, class_counts.get(toxic, 0) / docs_per_class))
        )

    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    sample = texts.join(
        broadcast(sample_class(True).union(sample_class(False))), "id"
    ).groupBy("id", "toxic", "weight")
    return materialize(
        sample.agg(F.max("text").alias("text")).select("text", "toxic", "weight"),
        "sample",
    )


def infer_spans(examples: DataFrame, *, min_ratio: float = 10.0) -> DataFrame:
    """Add `spans` to (text, toxic, weight) by marking the discriminative words in toxic texts.

    A word or five-letter stem is discriminative if its document frequency is at least `min_ratio` times as high in
    toxic texts as in clean ones, and the difference is significant given the number of candidates tested.
    Near-duplicates within a class are excluded from these counts because they would inflate the frequency of their
    rare words. Exact duplicates are merged into one row.
    """
    deduplicated = examples.groupBy(sanitize_text("text").alias("text"), "toxic").agg(
        F.sum("weight").alias("weight")
    )
    feature_schema = "cues array<long>, sketch array<long>, words array<struct<start: int, end: int, key: long, stem: long>>"
    features_df = with_text_columns(
        deduplicated.withColumn("draw", xxhash64("text", "toxic")),
        "text",
        feature_schema,
        _extract_text_features,
    )
    features_df = materialize(features_df, "cues")
    toxic_cues = materialize(
        _select_toxic_cues(_drop_near_duplicates(features_df), min_ratio), "telling"
    )
    words = features_df.where("toxic").select("draw", inline("words"))
    matched_words = words.withColumn("cue", explode(array("key", "stem"))).join(
        toxic_cues, "cue", "left_semi"
    )
    spans = matched_words.groupBy("draw").agg(
        array_sort(collect_set(struct("start", "end"))).alias("spans")
    )
    annotated = features_df.join(spans, "draw", "left")
    return annotated.select(
        "text", "toxic", "weight", coalesce("spans", array()).alias("spans")
    )


def fit_toxicity_model(
    examples: DataFrame, *, epochs: int = 3, seed: int = 0
) -> ToxicityModel:
    """Train on all words in (text, spans), where each span has character offsets `start` and `end` (exclusive).

    Each epoch runs gradient descent per shard on the executors and averages the resulting weights. The document
    scorer is then fitted to `toxic` (default: whether the row has a span), using `weight` as the sample weight
    (default: 1). Only model weights and a histogram are collected to the driver.

    A word is toxic if it overlaps a span. Null text is treated as empty, null spans and spans with a null bound are
    ignored, and duplicate rows each count. A model trained on empty input finds no spans and scores every text near 0.
    """
    spans = F.filter(
        coalesce("spans", array()), lambda span: span["start"] < span["end"]
    )
    optional_cols = {
        name: col(name) if name in examples.columns else lit(None)
        for name in ("toxic", "weight")
    }
    train_df = examples.select(
        sanitize_text("text").alias("text"),
        *(
            spans[name].cast("array<long>").alias(f"{name}s")
            for name in ("start", "end")
        ),
        coalesce(optional_cols["toxic"].cast("boolean"), size(spans) > 0).alias(
            "toxic"
        ),
        coalesce(optional_cols["weight"].cast("double"), lit(1.0)).alias("weight"),
    )
    train_df = materialize(
        train_df.withColumn("draw", xxhash64(lit(seed), "text", "starts", "ends")),
        "examples",
    )
    n_shards = max(
        1,
        math.ceil(
            (train_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / _SHARD_BYTES
        ),
    )
    crf = SpanCrf.untrained()
    for _ in range(epochs):
        crf = _train_epoch(crf, train_df, n_shards)
    return ToxicityModel(crf, _fit_summary_weights(train_df, crf))


def tag_toxic_spans(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `score` (toxicity probability), `predicted` (1 if `score` >= `threshold`, else 0) and `spans`.

    A span is a run of words that each have a toxicity marginal of at least 0.5. It holds zero-based character offsets
    `start` and `end` (exclusive) and the maximum `probability` of its words. Each text is processed as a single
    sequence regardless of length, and no shuffle is needed.

    Null or empty text has no spans and scores like a text with no toxic words. Every input row produces one output
    row, so identical texts get the same score up to rounding, and empty input produces empty output.
    """

    def tag_batch(texts: pa.Array) -> list:
        tokens = Tokens.of(texts)
        marginals, _ = model.field.marginals(tokens.features(), tokens.follows)
        return [
            model.scores(_summarize_marginals(tokens, marginals)),
            _extract_spans(tokens, marginals),
        ]

    tagged = with_text_columns(
        docs, text_col, f"score double, spans {SPANS_SCHEMA}", tag_batch, _CHUNK_BYTES
    )
    return tagged.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_text_features(texts: pa.Array) -> list[pa.Array]:
    """Return each text's cues (distinct words and stems), its trigram sketch, and its words in order."""
    tokens = Tokens.of(texts)
    keys = tokens.keys.values
    stems = tokens.stems
    offsets = tokens.keys.offsets
    trigram_hashes = keys
    for _ in range(2):
        trigram_hashes = mix_hash(np.roll(trigram_hashes, 1) * tokens.follows) + keys
    texts = [slice(*bounds) for bounds in pairwise(offsets)]
    cues = [
        np.union1d(keys[text_slice], stems[text_slice]).view(np.int64)
        for text_slice in texts
    ]
    sketches = [
        np.unique(trigram_hashes[text_slice])[:_SKETCH_SIZE].view(np.int64)
        for text_slice in texts
    ]
    fields = (
        tokens.starts.astype(np.int32),
        tokens.ends.astype(np.int32),
        keys.view(np.int64),
        stems.view(np.int64),
    )
    words = RaggedArray(
        pa.StructArray.from_arrays(fields, ["start", "end", "key", "stem"]), offsets
    )
    return [cues, sketches, words.to_arrow()]


def _drop_near_duplicates(features_df: DataFrame) -> DataFrame:
    """Keep a text only if over half of its sketch hashes appear in no earlier text (by `draw`) of the same class."""
    sketch_entries = features_df.select(
        "draw", "toxic", explode("sketch").alias("entry")
    )
    first_seen_counts = (
        sketch_entries.groupBy("toxic", "entry")
        .agg(F.min("draw").alias("draw"))
        .groupBy("draw")
        .count()
    )
    return (
        features_df.join(first_seen_counts, "draw")
        .where(2 * col("count") > size("sketch"))
        .select("toxic", "cues")
    )


def _select_toxic_cues(cues_df: DataFrame, min_ratio: float) -> DataFrame:
    """Select cues that are at least `min_ratio` times as frequent in toxic texts and pass a likelihood-ratio test.

    To correct for multiple testing, the likelihood ratio of per-class rates to a pooled rate must exceed the number
    of candidates.
    """
    count_exprs = count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias(
        "n_clean"
    )
    # Append a null cue to every text so that the same aggregation also yields the class totals.
    exploded = cues_df.select(
        "toxic", explode(array_append("cues", lit(None))).alias("cue")
    )
    cue_counts = materialize(
        exploded.groupBy("cue").agg(*count_exprs).where("cue IS NULL OR n_toxic > 1"),
        "cue-counts",
    )
    n_toxic, n_clean, n_candidates = cue_counts.agg(
        F.max("n_toxic"), F.max("n_clean"), count("*")
    ).first()
    if not (n_toxic and n_clean):
        return cue_counts.select("cue").limit(0)
    toxic_rate = col("n_toxic") / n_toxic
    clean_rate = col("n_clean") / n_clean
    pooled_rate = (col("n_toxic") + col("n_clean")) / (n_toxic + n_clean)
    log_likelihood_ratio = col("n_toxic") * log(toxic_rate / pooled_rate) + coalesce(
        col("n_clean") * log(clean_rate / pooled_rate), lit(0)
    )
    return cue_counts.where(
        (toxic_rate >= min_ratio * clean_rate)
        & (log_likelihood_ratio > math.log(n_candidates))
    ).select("cue")


def _train_epoch(crf: SpanCrf, train_df: DataFrame, n_shards: int) -> SpanCrf:
    """Train one epoch, averaging the shards' updates to each weight in proportion to their squared gradients."""

    def train_shard(chunks: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        local_crf = SpanCrf(crf.weights.copy(), crf.squares.copy())
        for chunk in chunks:
            tokens = Tokens.of(chunk["text"])
            features = tokens.features()
            follows = tokens.follows
            labels = _span_overlap_mask(tokens, chunk)
            offsets = tokens.keys.offsets
            boundaries = np.unique(
                [
                    *offsets[
                        np.unique(offsets // _WORDS_PER_STEP, return_index=True)[1]
                    ],
                    offsets[-1],
                ]
            )
            minibatches = [slice(*bounds) for bounds in pairwise(boundaries)]
            for minibatch in minibatches * math.ceil(
                _LEAST_STEPS / max(1, len(minibatches)) / n_shards
            ):
                local_crf.learn(
                    features[:, minibatch],
                    follows[minibatch],
                    labels[minibatch],
                    _LEARNING_RATE,
                )
        return local_crf.weights - crf.weights, local_crf.squares - crf.squares

    weight_deltas, squared_gradients = average_over_shards(
        train_df, n_shards, train_shard, N_WEIGHTS, _CHUNK_BYTES
    )
    return SpanCrf(
        crf.weights + weight_deltas, crf.squares + squared_gradients / n_shards
    )


def _span_overlap_mask(tokens: Tokens, chunk: pa.RecordBatch) -> np.ndarray:
    """Return whether each word overlaps a span, i.e. more spans start before its end than end at or before its start."""
    row_offsets = tokens.keys.rows() << 32

    def count_bounds_before(
        col_name: str, positions: np.ndarray, side: str
    ) -> np.ndarray:
        bounds = RaggedArray.of_arrow(chunk[col_name])
        return np.searchsorted(
            np.sort((bounds.rows() << 32) + bounds.values.clip(0, 2**31)),
            row_offsets + positions,
            side,
        )

    return count_bounds_before("starts", tokens.ends, "left") > count_bounds_before(
        "ends", tokens.starts, "right"
    )


def _summarize_marginals(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return each text's top marginals (descending, zero-padded), followed by log10(word count + 1)."""
    text_indices = tokens.keys.rows()
    remaining = marginals.copy()
    top_marginals = np.zeros((_N_TOP_MARGINALS, len(tokens.keys.lengths)))
    for maxima in top_marginals:
        np.maximum.at(maxima, text_indices, remaining)
        max_indices = np.flatnonzero(remaining == maxima[text_indices])
        remaining[max_indices[np.diff(text_indices[max_indices], prepend=-1) > 0]] = 0
    return np.column_stack([*top_marginals, np.log10(tokens.keys.lengths + 1)])


def _extract_spans(tokens: Tokens, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    run_starts = np.flatnonzero(
        (np.diff(toxic_indices, prepend=-2) > 1) | ~tokens.follows[toxic_indices]
    )
    first_words = toxic_indices[run_starts]
    last_words = np.maximum.reduceat(toxic_indices, run_starts)
    bounds = tokens.starts[first_words].astype(np.int32), tokens.ends[
        last_words
    ].astype(np.int32)
    fields = *bounds, np.maximum.reduceat(marginals[toxic_indices], run_starts)
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return RaggedArray(
        spans, np.searchsorted(first_words, tokens.keys.offsets)
    ).to_arrow()


def _fit_summary_weights(train_df: DataFrame, crf: SpanCrf) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method on a histogram of the summaries (bin width 0.1)."""

    def summarize_batch(texts: pa.Array) -> np.ndarray:
        tokens = Tokens.of(texts)
        return _summarize_marginals(
            tokens, crf.marginals(tokens.features(), tokens.follows)[0]
        ).T.round(1)

    summary_cols = [f"summary_{i}" for i in range(_N_TOP_MARGINALS + 1)]
    summaries = with_text_columns(
        train_df,
        "text",
        ", ".join(f"{name} double" for name in summary_cols),
        summarize_batch,
        _CHUNK_BYTES,
    )
    histogram = sorted(
        summaries.groupBy(*summary_cols, "toxic").sum("weight").collect()
    )
    *features, labels, counts = (
        np.array(histogram, float).reshape(-1, len(summary_cols) + 2).T
    )
    design_matrix = np.column_stack([*features, np.ones(len(histogram))])
    # Regularize towards a prior under which a text's score approximates its highest word marginal.
    prior = np.array([8.0, *[0.0] * _N_TOP_MARGINALS, -4.0])
    weights = prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (counts * probabilities * (1 - probabilities))
        ) @ design_matrix + np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (counts * (labels - probabilities)) - (weights - prior),
        )
        weights += step / max(1, np.abs(step).max())
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
