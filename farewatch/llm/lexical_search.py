"""Batch BM25 ranking of documents against many queries (items), computed directly from the raw text.

No document index is built and no document text is shuffled. Instead, an Aho-Corasick automaton of the query terms
is broadcast to every task. A first scan computes document frequencies, and a second scan scores the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    octet_length,
    row_number,
    size,
)

from farewatch.functions.columns import column
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.terms import to_space_delimited_terms, extract_terms
from farewatch.llm.texts import gathered, sanitize_text
from farewatch.llm.workers import limit_arrow_batch_size
from farewatch.operators.ordering import with_running_total
from farewatch.schemas import LONG, table
from farewatch.sources.tables import create_empty_df
from farewatch.sources.workspace import materialize

# The automaton needs at most about one state (roughly 50 bytes) per byte of item text.
BLOCK_BYTES = 4 * 2**20

# Terms this long are replaced by their digest, because ahocorasick traverses keys recursively, one frame per byte.
_LONG_TERM_PATTERN = re.compile(rb"(?<![^ ])[^ ]{256,}")
# Limits the number of scores and per-term score contributions held in memory at once.
_MAX_CELLS_PER_BATCH = 2**20
# Indices of the corpus-level totals, stored after the per-term document frequencies.
_DOCUMENTS, _TERMS = -2, -1


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order. Both parameters are scaled to integers.

    Given N documents with L terms in total, a term with document frequency df has the IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has the length norm m = 100 - b + (b n N) div L. Its
    score is the sum, over the item's terms, of the weight times (10^9 tf) div (1000 tf + k1 m).
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        return np.floor(
            1000 * np.log((2 * n_documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def saturations(
        self, matches: TermMatches, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the saturated term frequency of each match. Python ints avoid int64 overflow in the norm on large corpora."""
        relative_lengths = (
            matches.lengths.astype(object)
            * (self.b_percent * n_documents)
            // max(1, n_terms)
        ).astype(np.int64)
        norms = np.repeat(
            100 - self.b_percent + relative_lengths, matches.terms.lengths
        )
        return (
            10**9 * matches.counts // (1000 * matches.counts + self.k1_tenths * norms)
        )


class TermMatches(NamedTuple):
    """Per-text matches: the query `terms` found, their frequencies (`counts`) and the total term count (`lengths`)."""

    terms: RaggedArray
    counts: np.ndarray
    lengths: np.ndarray


class TermAutomaton:
    """Matches whole terms only: each key is a term padded with spaces, and adjacent matches share their delimiter."""

    def __init__(self, terms: pa.Array):
        keys = to_space_delimited_terms(terms)
        self.size = len(terms)
        self._has_long_terms = any(map(_LONG_TERM_PATTERN.match, keys))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, key in enumerate(self._shortened(keys)):
            self._automaton.add_word(f" {key.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> TermMatches:
        """Find all term matches in a single pass over the bytes of the texts."""
        delimited_texts = self._shortened(to_space_delimited_terms(texts))
        stream = b" ".join([b"", *delimited_texts, b""])
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in delimited_texts)])
        in_term = np.frombuffer(stream, np.uint8) != ord(" ")
        lengths = np.diff(
            np.searchsorted(np.flatnonzero(in_term[1:] > in_term[:-1]), text_offsets)
        )

        matches = self._automaton.iter(stream.decode("latin-1"))
        match_ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        terms_by_text = RaggedArray(
            term_ids, np.searchsorted(match_ends, text_offsets, side="right")
        )
        text_term_keys, counts = np.unique(
            terms_by_text.rows() * self.size + terms_by_text.values, return_counts=True
        )
        offsets = np.searchsorted(
            text_term_keys, np.arange(len(text_offsets)) * self.size
        )
        return TermMatches(
            RaggedArray(text_term_keys % self.size, offsets), counts, lengths
        )

    def _shortened(self, texts: list[bytes]) -> list[bytes]:
        """Replace long terms with digests. Their 0xFF prefix is invalid UTF-8, so they cannot collide with real terms."""
        if not self._has_long_terms:
            return texts
        return [
            _LONG_TERM_PATTERN.sub(
                lambda term: b"\xff" + hashlib.sha256(term[0]).hexdigest().encode(), s
            )
            for s in texts
        ]


@dataclass(frozen=True)
class _Scorer:
    """Scores matches using an inverted index that maps each term to the `items` containing it and their `weights`."""

    items: RaggedArray
    weights: np.ndarray
    item_keys: np.ndarray
    n_documents: int
    n_terms: int
    formula: Bm25

    def scores(self, matches: TermMatches) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and the texts-by-items score matrix for each consecutive batch of texts."""
        saturations = self.formula.saturations(matches, self.n_documents, self.n_terms)
        n_items = len(self.item_keys)
        text_indices = matches.terms.rows()
        fan_out = self.items.lengths[matches.terms.values]
        postings = RaggedArray(np.arange(len(self.weights)), self.items.offsets)
        batch_ids = (
            np.cumsum(matches.terms.sums(fan_out) + n_items) // _MAX_CELLS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(batch_ids)]
        ):
            match_slice = slice(
                matches.terms.offsets[start], matches.terms.offsets[end]
            )
            posting_indices = postings.take(matches.terms.values[match_slice]).values
            cell_indices = (
                np.repeat(
                    (text_indices[match_slice] - start) * n_items, fan_out[match_slice]
                )
                + self.items.values[posting_indices]
            )
            scores = np.zeros((end - start) * n_items, np.int64)
            np.add.at(
                scores,
                cell_indices,
                np.repeat(saturations[match_slice], fan_out[match_slice])
                * self.weights[posting_indices],
            )
            yield start, scores.reshape(-1, n_items)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    formula: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for up to `k` top documents with a positive score per item.

    Items are processed in blocks of `block_bytes` of text plus at most one extra item, which bounds driver memory and
    broadcast size. Each block requires two scans of the documents. A task emits only its per-term counts and its
    local top `k` per item, so neither very common terms nor heavily duplicated documents cause skew.

    Texts are never truncated. Null and empty texts have no terms: such documents are excluded from N, and such items
    return no results. Ties are broken by ascending id, nulls last. Documents are not deduplicated, so each row of
    `docs` is counted and ranked separately. Rows of `items` with the same id, including null, are merged into one
    item with the terms of their distinct texts. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be at least 1")
    texts_df = limit_arrow_batch_size(docs).select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    keyed_items_df = _assign_item_keys(
        items.select(
            column(item_id_col).alias("item_id"),
            sanitize_text(item_text_col).alias("text"),
        )
    )
    block_expr = expr(f"item DIV {block_bytes}")
    blocks = (
        keyed_items_df.where(block_expr == block_id)
        for (block_id,) in keyed_items_df.select(block_expr).distinct().collect()
    )
    empty_df = create_empty_df(
        docs.sparkSession,
        table(item=LONG, score=LONG, doc_id=texts_df.schema["doc_id"].dataType),
    )
    candidates_df = reduce(
        DataFrame.union,
        (_candidates(texts_df, block_df, k, formula) for block_df in blocks),
        empty_df,
    )
    rank_window = Window.partitionBy("item").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked_df.join(keyed_items_df, "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _assign_item_keys(items: DataFrame) -> DataFrame:
    """Return (item_id, terms, item) for items with terms. The `item` key is the total byte size of all preceding items."""
    terms_df = (
        items.distinct()
        .groupBy("item_id")
        .agg(flatten(collect_list(extract_terms(col("text")))).alias("terms"))
    )
    sizes_df = terms_df.where(size("terms") > 0).withColumn(
        "size", octet_length(array_join("terms", " ")) + 1
    )
    offsets_df = with_running_total(sizes_df, [], ["item_id"], col("size").cast("long"))
    return materialize(
        offsets_df.select("item_id", "terms", col("before").alias("item")), "items"
    )


def _candidates(
    texts_df: DataFrame, items: DataFrame, k: int, formula: Bm25
) -> DataFrame:
    """Return (item, score, doc_id) for each partition's top `k` documents per item, for one block of items."""
    sc = texts_df.sparkSession.sparkContext
    postings = (
        items.select("item", explode("terms").alias("term"))
        .groupBy("term", "item")
        .count()
    )
    postings = postings.toArrow().sort_by("term")
    terms = postings["term"].combine_chunks().dictionary_encode()
    automaton = sc.broadcast(TermAutomaton(terms.dictionary))
    corpus_stats = _compute_corpus_stats(texts_df, automaton)
    n_documents = int(corpus_stats[_DOCUMENTS])
    term_ids = terms.indices.to_numpy()
    item_keys, item_indices = np.unique(
        postings["item"].to_numpy(), return_inverse=True
    )
    weights = (
        formula.weights(corpus_stats[term_ids], n_documents)
        * postings["count"].to_numpy()
    )
    items_by_term = RaggedArray.of_lengths(item_indices, np.bincount(term_ids))
    scorer = sc.broadcast(
        _Scorer(
            items_by_term,
            weights,
            item_keys,
            n_documents,
            int(corpus_stats[_TERMS]),
            formula,
        )
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, top_k = scorer.value.item_keys, []
        min_scores = np.ones(len(keys), np.int64)
        for chunk in gathered(batches):
            for start, scores in scorer.value.scores(
                automaton.value.scan(chunk["text"])
            ):
                rows, columns = np.nonzero(scores >= min_scores)
                candidates = {
                    "item": columns,
                    "score": scores[rows, columns],
                    "doc_id": chunk["doc_id"].take(start + rows),
                }
                top_k = [
                    _top_k_per_item(
                        pa.concat_batches([*top_k, pa.record_batch(candidates)]),
                        k,
                        min_scores,
                    )
                ]
        return (
            batch.set_column(0, "item", pa.array(keys).take(batch["item"]))
            for batch in top_k
        )

    return texts_df.mapInArrow(
        rank_partition,
        table(item=LONG, score=LONG, doc_id=texts_df.schema["doc_id"].dataType),
    )


def _compute_corpus_stats(texts_df: DataFrame, automaton: Broadcast) -> np.ndarray:
    """Return each term's document frequency, followed by the number of documents with terms and their total term count."""
    n_stats = automaton.value.size + 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_stats, np.int64)
        for chunk in gathered(batches):
            matches = automaton.value.scan(chunk["text"])
            np.add.at(totals, matches.terms.values, 1)
            totals[[_DOCUMENTS, _TERMS]] += (
                np.count_nonzero(matches.lengths),
                matches.lengths.sum(),
            )
        yield pa.record_batch({"term": np.arange(n_stats), "n": totals}).filter(
            totals > 0
        )

    aggregated = (
        texts_df.select("text")
        .mapInArrow(count_partition, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    corpus_stats = np.zeros(n_stats, np.int64)
    corpus_stats[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return corpus_stats


def _top_k_per_item(
    candidates: pa.RecordBatch, k: int, min_scores: np.ndarray
) -> pa.RecordBatch:
    """Return the top `k` rows per item. For items with `k` rows, update `min_scores` in place to the k-th score."""
    sorted_batch = candidates.sort_by(
        [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    items = sorted_batch["item"].to_numpy()
    ranks = np.arange(len(items)) - np.searchsorted(items, items)
    min_scores[items[ranks == k - 1]] = sorted_batch["score"].to_numpy()[ranks == k - 1]
    return sorted_batch.filter(ranks < k)
