import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from farewatch.llm import defaults, queries
from farewatch.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    build_training_sequences,
)
from farewatch.llm.subwords import JsonTokenizer, resolve_tokenizer_path
from farewatch.llm.texts import WordCache, to_code_points
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

WORD_FILE = resolve_tokenizer_path(defaults.WORD_TOKENIZER)
BYTE_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(WORD_FILE)
WORDWISE = JsonTokenizer(WORD_FILE, wordwise=True)


def expected_pieces(rows, window, tokenizer=LIBRARY):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def sequence_lengths(pieces):
    """Return the unpadded length of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    window, lengths = case
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=window,
        )
        if best_fit < window:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sorted(window - np.bincount(sequence_ids, lengths)) == sorted(
        remaining_capacities
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \t\n\x85\xa0'sAΣe\u0301!1"), max_size=4))
def test_wordwise_encoding_matches_reference_tokenizer(texts):
    encoded = WORDWISE.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert encoded == [
        LIBRARY.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    with pytest.raises(ValueError, match="word by word"):
        JsonTokenizer(BYTE_FILE, wordwise=True)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    pieces = pack_documents(table(spark, rows), JsonTokenizer(BYTE_FILE), 1, 16)
    expected = expected_pieces(rows, 16, Tokenizer.from_file(BYTE_FILE))
    assert_rows(
        pieces.select("doc_id", "start", "length", "doc_tokens", "token_ids"), expected
    )


def test_each_token_is_packed_exactly_once_across_pools(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        *(generate_text(rng, n) for n in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "twice"), (5, "twice")]
    pieces = pack_documents(
        add_conflicting_columns(table(spark, rows)), WORDWISE, 1, 64, pool_bytes=40_000
    ).toArrow()
    assert_rows(
        collect_rows(pieces, "doc_id", "start", "length", "doc_tokens", "token_ids"),
        expected_pieces(rows, 64),
    )
    assert max(sequence_lengths(pieces)) == 64


def test_task_retry_after_worker_crash_gives_same_result(spark):
    class CrashOnFirstAttemptTokenizer(JsonTokenizer):
        pools = 0

        def encode(self, texts):
            self.pools += 1
            if self.pools == 3 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().encode(texts)

    rng = random.Random(26)
    docs = table(spark, [(doc_id, generate_text(rng, 30)) for doc_id in range(400)])
    retried, expected = (
        pack_documents(docs, tokenizer, 1, 64, pool_bytes=4000)
        for tokenizer in (CrashOnFirstAttemptTokenizer(WORD_FILE), WORDWISE)
    )
    assert_rows(retried, collect_rows(expected))


def test_sequences_preserve_piece_order_and_are_padded(spark):
    pieces = pack_documents(
        table(spark, [(1, "a a a a"), (2, "b"), (3, "c c c")]), WORDWISE, 1, 8
    )
    a, b, c = LIBRARY.encode("a b c").ids
    sequences = [
        (np.frombuffer(token_ids, "<u4").tolist(), doc_ids, lengths)
        for _, token_ids, doc_ids, lengths in sorted(
            collect_rows(build_training_sequences(pieces, pad_id=300, window=8))
        )
    ]
    assert sequences == [
        ([a, a, a, a, 1, b, 1, 300], [1, 2], [5, 2]),
        ([c, c, c, 1, 300, 300, 300, 300], [3], [4]),
    ]


def test_sequences_contain_all_tokens_of_long_empty_and_duplicate_documents(spark):
    pieces = pack_documents(
        table(spark, [(1, "a " * 30), (None, None), (2, "b"), (2, "b")]),
        WORDWISE,
        1,
        window=8,
    )
    sequences = build_training_sequences(
        pieces.selectExpr("*", "1 AS pieces", "2 AS lengths"), pad_id=300, window=8
    )
    tokens_per_doc = (
        sequences.selectExpr("inline(arrays_zip(doc_ids, lengths))")
        .groupBy("doc_ids")
        .sum("lengths")
    )
    assert_rows(tokens_per_doc, [(1, 31), (None, 1), (2, 4)])


def test_empty_input_returns_no_pieces(spark):
    pieces = pack_documents(table(spark, []), WORDWISE, 1)
    assert (
        collect_rows(pieces)
        == collect_rows(build_training_sequences(pieces, pad_id=0))
        == []
    )


def test_query_packs_all_tokens_with_minimal_padding(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    pieces = queries.packed_pieces(spark, data_dir).toArrow()
    rows = collect_rows(read_documents(spark, data_dir), "doc_id", "text")
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected_pieces(rows, 2048)
    ]
    assert_rows(
        collect_rows(pieces, "doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        expected,
    )
    assert (
        0.99 * 2048
        < np.mean(sequence_lengths(pieces))
        <= max(sequence_lengths(pieces))
        == 2048
    )


@pytest.mark.parametrize("most_bytes, computed", [(0, 6), (12, 4), (1000, 3)])
def test_cached_words_are_not_reencoded(most_bytes, computed):
    cache_misses = []

    def spy_encode(words):
        cache_misses.extend(words)
        return to_code_points(words)

    cache = WordCache(spy_encode, most_bytes)
    for words in (["a", "bc"], ["def", "a"], ["bc", "def"]):
        assert cache(pa.array(words)).to_arrow().to_pylist() == [
            list(map(ord, word)) for word in words
        ]
    assert len(cache_misses) == computed
