"""Utilities for processing whole texts in size-bounded chunks and tokenizing those chunks into words.

Words are dictionary-encoded, so per-word work runs once per distinct word in a chunk and is mapped back by index.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewatch.functions.columns import column
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.workers import CHUNK_BYTES, limit_arrow_batch_size, release_memory

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_WORDS_PER_SLICE = 2**16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, and one row of indices into them per text."""

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Build from one list of strings per text, skipping empty strings."""
        encoded = pc.list_flatten(word_lists).dictionary_encode()
        codes = RaggedArray.of_lengths(
            encoded.indices.to_numpy(), pc.list_value_length(word_lists).to_numpy()
        )
        empty_code = pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes if empty_code < 0 else codes.where(codes.values != empty_code),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenizedTexts:
        """Build by splitting each text on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def expand(self, word_rows: RaggedArray) -> RaggedArray:
        """For each text, look up its words in `word_rows` and concatenate their rows."""
        return RaggedArray.joined(self.expand_in_parts(word_rows))

    def expand_in_parts(self, word_rows: RaggedArray) -> Iterator[RaggedArray]:
        """Yield the result of `expand` a few texts at a time to keep the index arrays small."""
        (codes, offsets), packed_rows = self.codes, word_rows.to_bytes()
        for text_slice in slice_by_word_count(self.codes.lengths):
            bounds = offsets[text_slice.start : text_slice.stop + 1]
            expanded = RaggedArray.of_bytes(
                packed_rows.take(codes[bounds[0] : bounds[-1]]), word_rows.values.dtype
            )
            yield RaggedArray(expanded.values, expanded.offsets[bounds - bounds[0]])


class WordIndex:
    """A hash index over a large vocabulary, built once per task so that lookup cost scales with the query size."""

    def __init__(self, words: pa.Array):
        self.words = words.cast(pa.string())
        self._bits = (4 * len(words) + 1).bit_length()
        self._last = None, None

    def __reduce__(self) -> tuple:
        return WordIndex, (self.words,)

    def places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if absent. The result for the most recent array is cached."""
        last_query, indices = self._last
        if last_query is not distinct_words:
            indices = self._search(distinct_words)
            indices.flags.writeable = False
            self._last = distinct_words, indices
        return indices

    def _search(self, distinct_words: pa.Array) -> np.ndarray:
        hash_table, overflow_words, overflow_indices = self._index
        indices = hash_table.take(self._slots(distinct_words))
        candidates = self.words.take(pa.array(indices, mask=indices < 0))
        mismatches = np.flatnonzero(
            pc.not_equal(candidates, distinct_words)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        indices[mismatches] = overflow_indices[
            find_word_indices(distinct_words.take(mismatches), overflow_words)
        ]
        return indices

    @cached_property
    def _index(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """The slot-to-index hash table, the few words displaced by collisions, and their indices plus a -1 sentinel."""
        slots = self._slots(self.words)
        indices = np.arange(len(self.words), dtype=np.int32)
        hash_table = np.full(1 << self._bits, -1, np.int32)
        hash_table[slots] = indices
        overflow_indices = np.flatnonzero(hash_table.take(slots) != indices)
        return (
            hash_table,
            self.words.take(overflow_indices),
            np.append(overflow_indices, -1),
        )

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word to a slot using its first and last eight bytes, or the whole word if it is shorter."""
        lengths = pc.binary_length(words).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
        )[0]
        padded_bytes = np.concatenate(
            [np.frombuffer(joined.as_buffer(), np.uint8), np.zeros(8, np.uint8)]
        )
        windows = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))
        ends = np.cumsum(lengths, dtype=np.int64)
        used_bytes = np.minimum(lengths, 8)
        unused_bits = (64 - 8 * used_bytes).astype(np.uint64)
        hashes = mix_hash(
            mix_hash(windows[ends - lengths] << unused_bits)
            + (windows[ends - used_bytes] << unused_bits)
        )
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class WordCache:
    """Memoizes the row of values computed for each word across the chunks of a task.

    Caches the first `max_bytes` of distinct words, which include the frequent ones. Others are recomputed each time.
    """

    def __init__(
        self, compute: Callable[[pa.Array], RaggedArray], max_bytes: int = 10 * 2**20
    ):
        self._compute = compute
        self._most_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._rows = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> RaggedArray:
        indices = find_word_indices(distinct_words, self._words)
        is_new = indices < 0
        new_words = distinct_words.filter(is_new).cast(pa.string())
        cached = self._rows.take(indices[~is_new])
        computed = self._compute(new_words)
        if self._words.nbytes + new_words.nbytes <= self._most_bytes:
            self._words, self._rows = pa.concat_arrays(
                [self._words, new_words]
            ), RaggedArray.joined([self._rows, computed])
        order = (
            np.where(
                is_new, np.cumsum(is_new) + len(cached.lengths), np.cumsum(~is_new)
            )
            - 1
        )
        return RaggedArray.joined([cached, computed]).take(order)


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, converting null to the empty string and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(column(col_name).cast("string"), lit("")))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of Python strings, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def find_word_indices(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return the index in `vocab` of each of the distinct `words`, or -1 if absent.

    The hash table is built on `words` only, since `vocab` may be large.
    """
    matches = pc.index_in(vocab, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1, np.int32)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def to_code_points(words: pa.Array) -> RaggedArray:
    """Convert each word to a row of Unicode code points."""
    code_points = np.frombuffer(
        "".join(to_python_strings(words)).encode("utf-32-le"), np.uint32
    )
    return RaggedArray.of_lengths(code_points, pc.utf8_length(words).to_numpy())


def in_unicode_categories(code_points: np.ndarray, *categories: str) -> np.ndarray:
    """Return a mask of the code points that belong to any of the given Unicode categories, such as 'L' or 'Lu'."""
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), bool)
    lookup[distinct_points] = [
        unicodedata.category(chr(point)).startswith(categories)
        for point in distinct_points
    ]
    return lookup[code_points]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values, for chaining hashes. The multiplier is 2^64 over the golden ratio."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split whole texts into evenly sized slices, each at most `chunk_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = max(1, int(sizes.sum()))
    chunk_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // chunk_bytes) // total_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slice_by_word_count(word_counts: np.ndarray) -> Iterator[slice]:
    """Split whole texts by word count into slices small enough for their ids to fit in the CPU cache."""
    boundaries = (
        np.flatnonzero(
            np.diff((np.cumsum(word_counts) - word_counts) // _MAX_WORDS_PER_SLICE)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(word_counts)])
    )


def gathered(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = 2 * CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that have a `text` column into batches just over `chunk_bytes`, followed by any remainder."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], -(-chunk_bytes // 8)):
            pending.append(batch[row_slice])
            pending_bytes += pending[-1].nbytes
            if pending_bytes > chunk_bytes:
                chunk = pa.concat_batches(pending)
                pending = []
                pending_bytes = 0
                yield chunk
                release_memory()
    if pending:
        yield pa.concat_batches(pending)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle. `compute` maps a chunk of texts to one array per column.

    Only the text is sent to the Python worker. Existing columns with the same names are replaced.
    """
    return with_computed_columns(
        df, sanitize_text(text_col), schema, compute, chunk_bytes
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int,
) -> DataFrame:
    """Add columns as `with_text_columns` does, computed from any non-null string or binary `source` column."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def to_struct_array(arrays: Sequence) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(a, f.type) for a, f in zip(arrays, fields)], fields=fields
        )

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            to_struct_array(compute(texts[text_slice]))
            for text_slice in slice_by_bytes(texts, chunk_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    compute_udf = arrow_udf(compute_in_chunks, result_type).asNondeterministic()
    result_col = f"result_{uuid4().hex}"
    computed_df = limit_arrow_batch_size(df).withColumn(result_col, compute_udf(source))
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)
