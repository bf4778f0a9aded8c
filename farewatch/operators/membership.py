"""Bloom filter pre-filtering to discard wide rows before a join that may shuffle them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 18.
BLOOM_FILTER_WORDS = 2**20


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus a few false positives, using a bounded-size broadcast Bloom filter.

    Each key's hash selects one word of the filter and three bits within it. `df` is not shuffled.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(words))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), _bit_index(key_hash, shift))
        for shift in (40, 46, 52)
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _bit_index(key_hash: Column, shift: int) -> Column:
    return shiftright(key_hash, shift).bitwiseAND(63).cast("int")
