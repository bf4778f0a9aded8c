"""Exact corpus word counts and add-one smoothed unigram scoring, used as a baseline for language models."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from farewatch.functions.columns import column, quoted
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.rows import unnest_columns, nest_columns
from farewatch.llm.texts import (
    WordIndex,
    TokenizedTexts,
    gathered,
    sanitize_text,
    with_text_columns,
)
from farewatch.llm.workers import limit_arrow_batch_size
from farewatch.sources.workspace import materialize

# Larger chunks produce fewer partial counts for Spark to aggregate.
_COUNTING_CHUNK_BYTES = 12 * 2**20
# Maximum number of most frequent words shipped to executors in the task closure.
HEAD_WORDS = 2**19


@dataclass(frozen=True)
class WordCounts:
    """A materialized (`word`, `count`) table. End-of-text counts as an extra token, distinct from every word."""

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    _heads: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def commonest(self, max_words: int = HEAD_WORDS) -> tuple[WordIndex, np.ndarray]:
        """Return up to `max_words` of the most frequent words and their counts. The result is cached per limit."""
        if max_words not in self._heads:
            top_words = _most_frequent_words(self, max_words)
            self._heads[max_words] = (
                WordIndex(top_words["word"].combine_chunks()),
                top_words["count"].to_numpy(),
            )
        return self._heads[max_words]


class WordScorer(NamedTuple):
    """Extra output `columns` as (name, type) pairs, and a function that computes them from a tokenized chunk."""

    columns: Sequence[tuple[str, str]] = ()
    compute: Callable[[TokenizedTexts], Sequence] = lambda tokenized: ()


@dataclass(frozen=True)
class StoredTexts:
    """The materialized results of one pass over the texts. The `row` struct holds the `carried` input columns."""

    table: DataFrame
    carried: list[str]

    def where(self, condition: Column | str) -> Self:
        """Filter the texts by a condition on their pass-through (`carried`) columns."""
        struct_col = f"whole_{uuid4().hex}"
        filtered_df = self.table.select("row.*", struct("*").alias(struct_col)).where(
            condition
        )
        return replace(self, table=filtered_df.select(f"{struct_col}.*"))


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return TokenizedTexts.of_texts(pc.ascii_lower(texts))


def count_words(docs: DataFrame, *, text_col: str = "text") -> WordCounts:
    """Count words across all rows. Map-side aggregation means a frequent word is shuffled only once per task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, _COUNTING_CHUNK_BYTES):
            vocab, token_ids = tokenize_lowercase(batch["text"])
            counts = np.bincount(token_ids.values, minlength=len(vocab))
            yield pa.record_batch([vocab, counts], ["word", "count"]).filter(counts > 0)

    texts_df = limit_arrow_batch_size(docs).select(
        sanitize_text(text_col).alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(count_partition, "word string, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    (n_words, n_distinct), n_texts = (
        counts_df.agg(F.sum("count"), count("*")).first(),
        docs.count(),
    )
    return WordCounts(
        counts_df, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def score_unigrams(
    docs: DataFrame,
    counts: WordCounts,
    *,
    beside: WordScorer = WordScorer(),
    head_words: int = HEAD_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text with `n_tokens` (words plus end-of-text), `n_known` (in-vocabulary tokens) and `base_score`.

    The score sums log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's count, N the total token count
    and V the vocabulary size. Up to `head_words` of the most frequent words are shipped with the tasks. The rest
    are joined to the materialized counts, so frequent words are never shuffled and the vocabulary can be any size.
    The columns of `beside` are computed in the same pass over the texts.

    A null or empty text has only the end-of-text token. Every input row, including duplicates, produces one output
    row. Its other columns pass through unchanged, except that any sharing a name with a result column are replaced.
    """
    stored_texts = look_up_words(
        docs, counts, beside=beside, head_words=head_words, text_col=text_col
    )
    return score_stored_texts(
        stored_texts, counts, [name for name, _ in beside.columns]
    )


def look_up_words(
    docs: DataFrame,
    counts: WordCounts,
    *extra_cols: Column,
    beside: WordScorer = WordScorer(),
    head_words: int = HEAD_WORDS,
    text_col: str = "text",
) -> StoredTexts:
    """Run step 1 of `score_unigrams`: look up frequent words and materialize them with `n_words` and `extra_cols`."""
    head_index, head_counts = counts.commonest(head_words)
    log_counts = np.append(np.log10(head_counts + 1), 0)

    def look_up_chunk(texts: pa.Array) -> tuple:
        vocab, token_ids = tokenized = tokenize_lowercase(texts)
        head_ids = head_index.places(vocab)
        rare_ids = token_ids.where((head_ids < 0)[token_ids.values])
        rare_words = RaggedArray(
            vocab.take(rare_ids.values), rare_ids.offsets
        ).to_arrow()
        return (
            token_ids.lengths,
            token_ids.sums(log_counts[head_ids][token_ids.values]),
            rare_ids.lengths,
            rare_words,
            *beside.compute(tokenized),
        )

    row_without_text = col("row").withField(quoted(text_col), lit(""))
    texts_df = nest_columns(
        docs, column(text_col).alias("text"), *extra_cols
    ).withColumn("row", row_without_text)
    schema = ", ".join(
        [
            "n_words long, gain double, n_rare long, rare array<string>",
            *map(" ".join, beside.columns),
        ]
    )
    looked_up_df = with_text_columns(texts_df, "text", schema, look_up_chunk).drop(
        "text"
    )
    stored_df = materialize(
        looked_up_df.withColumn("number", monotonically_increasing_id()), "looked-up"
    )
    return StoredTexts(
        stored_df, [name for name in docs.columns if name.lower() != text_col.lower()]
    )


def score_stored_texts(
    texts: StoredTexts, counts: WordCounts, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Run step 2 of `score_unigrams`: join the rare words to their counts and compute scores, keeping `extra_cols`."""
    stored_df = texts.table
    matches_df = stored_df.select("number", explode("rare").alias("word")).join(
        counts.table, "word"
    )
    rare_totals_df = matches_df.groupBy("number").agg(
        expr("count(*) AS n_found"), expr("sum(log10(count + 1)) AS more")
    )
    n_tokens = col("n_words") + 1
    end_token_log_count = float(np.log10(counts.n_texts + 1))
    n_known = (
        col("n_words")
        - col("n_rare")
        + coalesce("n_found", lit(0))
        + int(counts.n_texts > 0)
    )
    log_count_sum = col("gain") + coalesce("more", lit(0.0)) + end_token_log_count
    score = log_count_sum - n_tokens * float(
        np.log10(counts.n_tokens + counts.n_distinct + 1)
    )
    result_cols = {"n_tokens": n_tokens, "n_known": n_known, "base_score": score}
    result_cols |= {name: col(name) for name in extra_cols}
    return unnest_columns(
        stored_df.join(rare_totals_df, "number", "left"), texts.carried, result_cols
    )


def _most_frequent_words(counts: WordCounts, max_words: int) -> pa.Table:
    """Collect the words of up to 64 bytes above the lowest count threshold that admits at most `max_words` words.

    N tokens yield at most sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    histogram = (
        counts.table.groupBy("count")
        .agg(count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n"].to_numpy()) > max_words
    ]
    is_short = octet_length("word") <= 64
    return counts.table.where(
        is_short & (col("count") > int(excluded_counts.max(initial=0)))
    ).toArrow()
