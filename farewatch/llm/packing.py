"""Pack documents into training sequences using best-fit decreasing bin packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
)

from farewatch.functions.columns import column
from farewatch.llm.ragged import RaggedArray
from farewatch.llm.subwords import JsonTokenizer
from farewatch.llm.texts import gathered, sanitize_text
from farewatch.llm.workers import limit_arrow_batch_size

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENS_PER_OUTPUT_BATCH = 2**18


def pack_documents(
    docs: DataFrame,
    tokenizer: JsonTokenizer,
    end_id: int,
    window: int = 2048,
    *,
    pool_bytes: int = 4 * 2**20,
    pools_per_task: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack all tokens into sequences of at most `window` tokens.

    A document longer than a window is first split into full windows; the remainder, like any shorter document, stays
    in one piece. Pieces are placed longest first, each in the open sequence with the least capacity that fits it.
    Round-robin repartitioning gives every task the same mix of lengths and sources, even if the input is sorted or
    skewed. Each task orders its documents by hash and packs them in pools of about `pool_bytes` of text.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id` (unique, not consecutive), `offset` in the sequence, and `token_ids` as little-endian uint32 values.

    A null or empty text produces only `end_id`. Each row is a separate document, even with a null or duplicate id.
    Ties in length are broken by a hash of the id. Empty input gives empty output, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window holds at least one token")
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    (total_bytes,) = docs.select(
        F.sum(coalesce(octet_length(column(text_col).cast("string")), lit(0)) + 16)
    ).first()
    n_pools = -(-(total_bytes or 1) // pool_bytes)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_pools, n_cores * -(-n_pools // (pools_per_task * n_cores)))
    repartitioned = (
        limit_arrow_batch_size(texts)
        .repartition(n_partitions)
        .sortWithinPartitions(xxhash64("doc_id"), "text")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in gathered(batches, pool_bytes):
            token_ids = tokenizer.encode(pool["text"]).append(end_id)
            doc_idx, starts, lengths = _split_into_pieces(token_ids.lengths, window)
            sequence_ids, offsets = best_fit_decreasing(lengths, window)
            numeric_arrays = (
                starts,
                lengths,
                token_ids.lengths[doc_idx],
                (pool["task"][0].as_py() << 32) + n_sequences + sequence_ids,
                offsets,
            )
            n_sequences += sequence_ids.max() + 1
            order = np.lexsort((offsets, sequence_ids))
            for batch_idx in np.array_split(
                order, 1 + len(token_ids.values) // _TOKENS_PER_OUTPUT_BATCH
            ):
                token_bytes = _to_binary_array(
                    token_ids.slices(
                        token_ids.offsets[doc_idx[batch_idx]] + starts[batch_idx],
                        lengths[batch_idx],
                    )
                )
                arrays = [
                    pool["doc_id"].take(doc_idx[batch_idx]),
                    *(values[batch_idx] for values in numeric_arrays),
                    token_bytes,
                ]
                yield pa.record_batch(arrays, [*_NUMERIC_COLUMNS, "token_ids"])

    schema = ", ".join(
        [*(f"`{name}` long" for name in _NUMERIC_COLUMNS), "token_ids binary"]
    )
    return repartitioned.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per sequence, with `token_ids` padded to `window` and its pieces' `doc_ids` and `lengths`.

    A long document spans several sequences. Duplicate documents and null ids are preserved. Other columns are
    ignored, and empty input gives empty output.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    padded = rpad(
        concatenated,
        window * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    lengths = col("pieces.length").alias("lengths")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select("sequence_id", padded.alias("token_ids"), doc_ids, lengths)


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and its offset in that sequence."""
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        capacity, sequence_id = open_sequences.take_tightest(length) or (
            window,
            n_sequences,
        )
        n_sequences += sequence_id == n_sequences
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, window - capacity
        if capacity > length:
            open_sequences.add(capacity - length, sequence_id)
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """A max segment tree of open sequences, indexed by remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(window)]

    def add(self, capacity: int, sequence_id: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the sequence with the least capacity that fits `length`; return (capacity, sequence id) or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        self._refresh(capacity)
        return capacity, sequence_id

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        largest = self._largest
        largest[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            largest[node] = max(largest[2 * node], largest[2 * node + 1])


def _split_into_pieces(
    doc_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of each piece."""
    piece_counts = -(-doc_lengths // window)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = RaggedArray.of_lengths(doc_idx, piece_counts).places() * window
    return doc_idx, starts, np.minimum(window, doc_lengths[doc_idx] - starts)


def _to_binary_array(pieces: RaggedArray) -> pa.Array:
    offsets = (pieces.offsets * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(pieces.values.astype(_TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
