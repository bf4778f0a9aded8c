import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farewatch.llm import defaults, queries
from farewatch.llm.subwords import load_sentencepiece_model, resolve_tokenizer_path
from farewatch.llm.token_counts import BpeTokenCounter, count_merges, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir

TOKENIZER_MODEL = resolve_tokenizer_path(defaults.PIECE_MODEL)
LIBRARY = load_sentencepiece_model(TOKENIZER_MODEL)
COUNTER = BpeTokenCounter(TOKENIZER_MODEL)


@pytest.mark.parametrize(
    "unit, ranks, merges",
    [
        ("", {}, 0),
        ("abcd", {"bc": 0, "ab": 1, "cd": 2}, 1),
        ("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 4}, 3),
        ("aaab", {"aa": 0, "ab": 1}, 2),
    ],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(unit, ranks, merges):
    assert count_merges(unit, ranks) == merges


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r;=abthe1é🙂", max_size=60), max_size=5))
def test_counts_match_sentencepiece(texts):
    assert COUNTER.count(pa.array(texts, pa.string())).tolist() == [
        len(LIBRARY.encode(text)) for text in texts
    ]


def test_counts_edge_case_long_and_duplicate_rows_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 50_000),
        "theand" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    counts_df = count_tokens(
        add_conflicting_columns(table(spark, rows)), TOKENIZER_MODEL
    )
    expected = [
        (doc_id, len((text or "").encode()), len(LIBRARY.encode(text or "")), "extra")
        for doc_id, text in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens", "row"), expected)


def test_malformed_bytes_count_as_replacement_characters(spark):
    malformed_df = spark.sql("SELECT CAST(x'6162ff63' AS STRING) AS text")
    assert collect_rows(count_tokens(malformed_df, TOKENIZER_MODEL).drop("text")) == [
        (4, len(LIBRARY.encode("ab\ufffdc")))
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(count_tokens(table(spark, []), TOKENIZER_MODEL)) == []


def test_query_matches_sentencepiece(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    docs = collect_rows(read_documents(spark, tables_dir), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(LIBRARY.encode(text)),
            n_tokens > 4096,
        )
        for doc_id, text in docs
    ]
    assert_rows(queries.token_counts(spark, tables_dir), expected)
