"""Hot key detection and skew-aware joins."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from farewatch.functions.columns import all_of, column, first_matching_case, quoted
from farewatch.operators.membership import bloom_prefilter
from farewatch.sources.workspace import materialize

HOT_ROWS_SETTING = "spark.farewatch.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000
BROADCAST_BYTES_SETTING = "spark.farewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Once this many keys are salted, any remaining key holds less than 1/4096 of the table.
_MAX_HOT_KEYS = 4096
# Approximate cap on salt buckets across all hot keys, which also bounds row replication in a salted join.
_MAX_SALT_BUCKETS = 16_384
_SAMPLED_ROWS_PER_HOT_KEY = 30


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, each mapped to its number of salt buckets.

    These only affect partitioning. Results never depend on which keys are listed.
    """

    keys: tuple[str, ...]
    ways_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.ways_by_hash)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._among(self.ways_by_hash)

    def ways(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, n_buckets in self.ways_by_hash.items():
            hashes_by_bucket_count[n_buckets].append(key_hash)
        return first_matching_case(
            (
                (self._among(hashes), lit(n_buckets))
                for n_buckets, hashes in hashes_by_bucket_count.items()
            ),
            "int",
        ).otherwise(1)

    def _among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"xxhash64({', '.join(map(quoted, self.keys))}) IN ({', '.join(f'{h}L' for h in hashes)})"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns to find keys that would each fill more than a quarter of a shuffle partition.

    Keys with at most `spark.farewatch.hotKeyRows` rows are never worth salting.
    """
    conf = df.sparkSession.conf
    row_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    estimated_counts = dict(
        df.sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .agg((count("*") / fraction).alias("size"))
        .where(col("size") > row_threshold)
        .orderBy(desc("size"))
        .limit(_MAX_HOT_KEYS + 1)
        .collect()
    )
    rows_per_partition = estimated_counts.pop(None, 0) / int(
        conf.get("spark.sql.shuffle.partitions")
    )
    hot_counts = {
        key_hash: n_rows
        for key_hash, n_rows in estimated_counts.items()
        if n_rows > rows_per_partition / 4
    }
    rows_per_task = max(
        rows_per_partition / 16, sum(hot_counts.values()) / _MAX_SALT_BUCKETS
    )
    log2_buckets = {
        key_hash: max(0, math.ceil(math.log2(n_rows / rows_per_task)))
        for key_hash, n_rows in hot_counts.items()
    }
    return HotKeys(
        tuple(keys),
        {key_hash: 2**exponent for key_hash, exponent in log2_buckets.items()},
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_skew_aware(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a table with at most one row per key, using null-safe key equality.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation, so hot keys are salted here: their rows are spread across salt buckets and the lookup
    row is replicated to each. Pass `hot` if it is already computed for `keys` or a subset of them.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return join_null_safe(df, lookup_df, keys, how)
    n_buckets = hot.ways()
    hashable_cols = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition id spreads exact duplicates across buckets, and the salt stays deterministic on task retry.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*hashable_cols, spark_partition_id()), n_buckets)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A table with at most one row per key that is usually, but not always, much smaller than the other join side.

    The table is materialized and its uncompressed size measured. Up to `spark.farewatch.broadcastBytes` it is
    broadcast, which avoids both a shuffle and hot key detection. Larger tables fall back to `join_skew_aware`.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.table = materialize(lookup_df, "lookup")
        self._keys = keys
        (size_bytes,) = self.table.agg(
            F.sum(octet_length(to_json(struct("*"))))
        ).first()
        broadcast_threshold = int(
            lookup_df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self._is_small = (size_bytes or 0) <= broadcast_threshold

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table, using null-safe key equality."""
        if self._is_small:
            return join_null_safe(df, broadcast(self.table), self._keys, how)
        return join_skew_aware(df, self.table, self._keys, how)

    def pick(self, df: DataFrame) -> DataFrame:
        """Perform a selective inner join, using a Bloom filter to drop most unmatched rows before any shuffle."""
        return self.join(
            df if self._is_small else bloom_prefilter(df, self.table, self._keys[0])
        )
