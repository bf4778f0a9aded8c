"""Importance resampling towards a target corpus using hashed n-gram features (Xie et al., 2023).

A document's weight is the log ratio of its likelihood under the target to that under the source corpus, stored as an
integer scaled by 1000. Adding Gumbel noise and taking the top scores samples without replacement in proportion to
that ratio.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    shiftright,
    substring,
    when,
)

from farewatch.functions.columns import column
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.rows import unnest_columns, nest_columns
from farewatch.llm.terms import to_space_delimited_terms
from farewatch.llm.texts import (
    TokenizedTexts,
    gathered,
    sanitize_text,
    with_text_columns,
)
from farewatch.llm.workers import limit_arrow_batch_size
from farewatch.operators.ordering import with_global_row_number
from farewatch.session import run_concurrently
from farewatch.sources.workspace import materialize

_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of 1 to `longest_run` terms, joined with spaces and hashed with CRC-32 into `buckets` buckets."""

    longest_run: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest_run < 1 or self.buckets < 1:
            raise ValueError("longest_run and buckets must be at least 1")

    def of(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the bucket ids of each text, one array per n-gram order. Each distinct n-gram is hashed only once."""
        tokenized = TokenizedTexts.of_texts(
            pa.array(to_space_delimited_terms(texts), pa.large_binary()).view(
                pa.large_string()
            )
        )
        vocab = tokenized.distinct.view(pa.large_binary())
        codes = tokenized.codes
        yield RaggedArray(self._hashed(vocab)[codes.values], codes.offsets)
        for n in range(2, self.longest_run + 1):
            end_indices = RaggedArray(
                np.arange(len(codes.values)), codes.offsets
            ).where(codes.places() >= n - 1)
            ngram_terms = (
                vocab.take(codes.values[end_indices.values - lag])
                for lag in reversed(range(n))
            )
            ngrams = pc.binary_join_element_wise(
                *ngram_terms, pa.scalar(b" ", vocab.type)
            ).dictionary_encode()
            yield RaggedArray(
                self._hashed(ngrams.dictionary)[ngrams.indices.to_numpy()],
                end_indices.offsets,
            )

    def count(self, docs: DataFrame, text_col: str) -> np.ndarray:
        """Count the features in each bucket across all texts. Each task pre-aggregates before the shuffle."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for buckets in (
                buckets
                for chunk in gathered(batches)
                for buckets in self.of(chunk["text"])
            ):
                np.add.at(totals, buckets.values, 1)
            yield pa.record_batch(
                {"bucket": np.arange(self.buckets), "n": totals}
            ).filter(totals > 0)

        texts_df = limit_arrow_batch_size(docs).select(
            sanitize_text(text_col).alias("text")
        )
        bucket_totals = (
            texts_df.mapInArrow(count_partition, "bucket long, n long")
            .groupBy("bucket")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
        return counts

    def _hashed(self, ngrams: pa.Array) -> np.ndarray:
        return (
            np.fromiter(
                map(zlib.crc32, ngrams.to_numpy(zero_copy_only=False)),
                np.int64,
                len(ngrams),
            )
            % self.buckets
        )


@dataclass(frozen=True)
class ImportanceModel:
    """A feature extractor and the scaled log ratio (`gains`) that each bucket's features add to a document's weight."""

    features: HashedNgramFeatures
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    *,
    text_col: str = "text",
    target_text_col: str = "text",
) -> ImportanceModel:
    """Fit the model from the add-one smoothed bucket frequencies of the target texts and the source documents.

    Each gain is floor(1000 * ln(target frequency / source frequency)). Null and empty texts have no features,
    duplicate rows are counted every time, and a table with no features is treated as a uniform distribution.
    """
    count_jobs = [
        lambda: features.count(docs, text_col),
        lambda: features.count(target, target_text_col),
    ]
    source_counts, target_counts = (
        counts + 1.0 for counts in run_concurrently(docs.sparkSession, count_jobs)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(_LOG_RATIO_SCALE * np.log(ratios)).astype(np.int64)
    )


def with_importance_weights(
    docs: DataFrame, model: ImportanceModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace `n_words`, `n_features` and `weight` (the sum of the features' gains) without a shuffle.

    Texts are never truncated; null and empty texts get 0 in all three columns. Each input row produces one output
    row, so identical texts get equal weights and empty input returns empty output.
    """

    def compute_weights(texts: pa.Array) -> list[np.ndarray]:
        buckets_by_order = list(model.features.of(texts))
        weights = sum(
            buckets.sums(model.gains[buckets.values]) for buckets in buckets_by_order
        )
        return [
            buckets_by_order[0].lengths,
            sum(buckets.lengths for buckets in buckets_by_order),
            weights,
        ]

    return with_text_columns(
        docs, text_col, "n_words long, n_features long, weight long", compute_weights
    )


def sample_by_weight(
    weighted_df: DataFrame,
    share: float,
    *,
    eligible: Column | None = None,
    seed: int = 0,
    halvings_per_job: int = 8,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add or replace `score` (`weight` plus seeded noise) and `rank` (1-based for sampled rows, otherwise null).

    Samples the top-scoring fraction `share` of the `eligible` rows (all by default), rounding the count down. The
    input is materialized once, and count jobs over the scores and integer ids bisect to the cutoff, so only the
    sampled rows are sorted. All columns are passed through, so drop the text first if only the ids are needed.

    Ties are broken by the smaller id. Rows with a null id or weight have no score and are ineligible. Duplicate rows
    get consecutive ranks and are sampled only up to the sample size. Empty input returns empty output.
    """
    if not 0 <= share <= 1 or not 1 <= halvings_per_job <= 16:
        raise ValueError("share must lie in [0, 1] and halvings_per_job in [1, 16]")
    key = column(id_col).cast("long")
    score = col("weight").cast("long") + _gumbel_noise(key, seed)
    is_eligible = (
        score.isNotNull() & (lit(True) if eligible is None else eligible)
    ).eqNullSafe(True)
    helper_cols = key.alias("id"), score.alias("score"), is_eligible.alias("takes_part")
    scored_df = materialize(
        nest_columns(
            weighted_df, *helper_cols, monotonically_increasing_id().alias("place")
        ),
        "scores",
    )

    eligible_df = scored_df.where("takes_part")
    sample_size = math.floor(Fraction(str(share)) * eligible_df.count())
    is_selected = lit(False)
    if sample_size:
        cutoff, n_tied = find_nth_value(
            eligible_df, "score", sample_size, True, halvings_per_job
        )
        last_id, _ = find_nth_value(
            eligible_df.where(col("score") == cutoff),
            "id",
            n_tied,
            False,
            halvings_per_job,
        )
        meets_cutoff = (col("score") > cutoff) | (col("score") == cutoff) & (
            col("id") <= last_id
        )
        is_selected = col("takes_part") & meets_cutoff
    # `place` is a unique tiebreaker, so range partitioning can split even a large group of identical rows.
    ranked_df = with_global_row_number(
        scored_df.where(is_selected), [desc("score"), "id", "place"], "rank"
    )
    combined_df = ranked_df.unionByName(
        scored_df.where(~is_selected), allowMissingColumns=True
    )
    result_cols = {
        "score": col("score"),
        "rank": when(col("rank") <= sample_size, col("rank")),
    }
    return unnest_columns(combined_df, weighted_df.columns, result_cols)


def find_nth_value(
    df: DataFrame, col_name: str, n: int, descending: bool, halvings_per_job: int
) -> tuple[int, int]:
    """Find the n-th value of an integer column by bisection, and return it with its 1-based position among ties.

    Each job splits the remaining range into the buckets given by `halvings_per_job` bisection steps and counts
    their rows exactly. Bucket boundaries are multiples of a power of two, so the arithmetic cannot overflow.
    """
    low, high = df.agg(F.min(col_name), F.max(col_name)).first()
    while low < high:
        shift = max(0, (high - low).bit_length() - halvings_per_job)
        histogram = (
            df.where(col(col_name).between(low, high))
            .groupBy(shiftright(col_name, shift))
            .count()
            .collect()
        )
        for bucket, count in sorted(histogram, reverse=descending):
            if n <= count:
                low = max(low, bucket << shift)
                high = min(high, (bucket + 1 << shift) - 1)
                break
            n -= count
        else:
            raise ValueError(f"'{col_name}' has too few values")
    return low, n


def _gumbel_noise(key: Column, seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of SHA-256('<seed>:<id>'), so it is independent of partitioning."""
    hash_prefix = substring(
        sha2(concat(lit(f"{seed}:"), key.cast("string")), 256), 1, 8
    )
    uniform = (conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_LOG_RATIO_SCALE * log(-log(uniform)))
