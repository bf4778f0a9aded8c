"""Distributed training by parameter averaging: each shard starts from the same weights and the updates are averaged.

Shard assignment and row order depend only on a hash of each row, so the model is independent of the cluster and
the input partitioning, and failed tasks can be retried safely.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from farewatch.llm.workers import CHUNK_BYTES, limit_arrow_batch_size, release_memory

# Trains on the chunks of one shard and returns each parameter's delta and the shard's averaging weight for it.
ShardTrainer = Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]]


def average_over_shards(
    rows: DataFrame,
    n_shards: int,
    descend: ShardTrainer,
    size: int,
    chunk_bytes: int = CHUNK_BYTES,
    bytes_col: str | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Train for one epoch and return the weighted mean delta and total averaging weight of each of `size` parameters.

    `rows` needs a `text` column and a hash column `draw`. Each shard is streamed through its task, and the driver
    collects only two aggregates per parameter. If the text is stored in another form, give its length in `bytes_col`.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas, averaging_weights = (
            values.astype(np.float64)
            for values in descend(rechunk_by_bytes(batches, chunk_bytes, bytes_col))
        )
        yield pa.record_batch(
            {
                "weight": np.arange(size),
                "moved": deltas * averaging_weights,
                "say": averaging_weights,
            }
        ).filter(averaging_weights > 0)

    sharded_df = limit_arrow_batch_size(rows).repartitionById(
        n_shards, pmod("draw", lit(n_shards)).cast("int")
    )
    updates_df = sharded_df.sortWithinPartitions("draw").mapInArrow(
        train_shard, "weight long, moved double, say double"
    )
    averaged = (
        updates_df.groupBy("weight")
        .agg(F.sum("moved") / F.sum("say"), F.sum("say"))
        .toArrow()
    )
    deltas, total_weights = np.zeros((2, size), np.float32)
    deltas[averaged[0].to_numpy()], total_weights[averaged[0].to_numpy()] = (
        averaged[1].to_numpy(),
        averaged[2].to_numpy(),
    )
    return deltas, total_weights


def rechunk_by_bytes(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, bytes_col: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks that end with the text that reaches `chunk_bytes`, regardless of input batching."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        sizes = batch[bytes_col] if bytes_col else pc.binary_length(batch["text"])
        end_offsets = np.cumsum(sizes.to_numpy() + 1, dtype=np.int64)
        start = 0
        consumed_bytes = 0
        while (
            last := int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes))
        ) < len(batch):
            yield pa.concat_batches([*pending, batch[start : last + 1]])
            pending = []
            remaining_bytes = chunk_bytes
            start = last + 1
            consumed_bytes = end_offsets[last]
            release_memory()
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)
