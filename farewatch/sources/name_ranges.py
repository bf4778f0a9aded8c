"""Parallel listing of a flat object store folder by key range.

Object stores return keys in sorted order and can start after any key, so ranges can be listed in parallel.
The key distribution is unknown up front. Each task therefore lists a limited number of entries per range and splits
the remainder based on the keys it saw; the next pass lists those subranges. Dense ranges are split again, empty ones
cost a single request, and no task holds more than one page of keys in memory.
"""

import math
import string
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice, pairwise, takewhile
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from farewatch.schemas import LISTING_SCHEMA, TEXT, table
from farewatch.sources.folders import MAX_ENTRIES_PER_LISTING_TASK, ListingEntry
from farewatch.sources.workspace import materialize

# Lists the files directly in a folder whose names sort after a given key, by code point. `path` is the file name.
ListAfterFn = Callable[[str], Iterator[ListingEntry]]

# Each row is either a file or a pending key range (`after`, `until`]. A null `until` means no upper bound.
_RANGE_LISTING_SCHEMA = table(LISTING_SCHEMA, after=TEXT, until=TEXT)
_ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
_RANGES_PER_TASK, _ROWS_PER_BATCH = 16, 1000


def make_s3_lister(location: str) -> ListAfterFn:
    """Return a paginated lister for a folder on S3 or a compatible store. Requires `boto3` on the executors."""
    bucket, _, prefix = f"{location.partition('://')[2].rstrip('/')}/".partition("/")

    def list_after(start_key: str) -> Iterator[ListingEntry]:
        try:
            import boto3
        except ImportError as error:
            raise ImportError(
                "Listing by ranges needs the optional package boto3 on every executor"
            ) from error
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "StartAfter": prefix + start_key,
        }
        for page in (
            boto3.client("s3").get_paginator("list_objects_v2").paginate(**request)
        ):
            for item in page.get("Contents", ()):
                yield ListingEntry(
                    item["Key"][len(prefix) :],
                    item["Size"],
                    round(item["LastModified"].timestamp() * 1e6),
                )

    return list_after


def list_by_ranges(
    spark: SparkSession,
    folder_name: str,
    list_after: ListAfterFn,
    entries_per_range: int = MAX_ENTRIES_PER_LISTING_TASK,
) -> DataFrame:
    """Return exactly one (path, size_bytes, modified_at) row for each file that exists throughout the listing."""
    schema = to_arrow_schema(_RANGE_LISTING_SCHEMA)

    def list_range(after: str, until: str | None) -> Iterator[tuple]:
        first = last = after
        for n_listed, entry in enumerate(
            takewhile(lambda e: until is None or e.path <= until, list_after(after))
        ):
            if n_listed == entries_per_range:
                yield from (
                    (None, None, None, *bounds)
                    for bounds in pairwise(
                        [last, *compute_split_points(first, last, until), until]
                    )
                )
                return
            first, last = first if n_listed else entry.path, entry.path
            yield f"{folder_name}/{entry.path}", entry.size_bytes, entry.modified_at, None, None

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for bounds in batch.to_pylist()
            for row in list_range(**bounds)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    ranges_df = spark.sql("SELECT '' AS after, CAST(NULL AS STRING) AS until")
    n_ranges = 1
    listing_dfs = []
    while n_ranges:
        n_partitions = max(
            min(n_ranges, spark.sparkContext.defaultParallelism),
            math.ceil(n_ranges / _RANGES_PER_TASK),
        )
        listing_dfs.append(
            materialize(
                ranges_df.repartition(n_partitions).mapInArrow(
                    list_partition, _RANGE_LISTING_SCHEMA
                ),
                "listing",
            )
        )
        ranges_df = listing_dfs[-1].where(col("path").isNull()).select("after", "until")
        n_ranges = ranges_df.count()
    return (
        reduce(DataFrame.union, listing_dfs)
        .where(col("path").isNotNull())
        .select(*LISTING_SCHEMA.names)
    )


def compute_split_points(first: str, last: str, until: str | None) -> list[str]:
    """Return split points for the keys after `last`, given that `first` through `last` reached the per-range limit.

    The first position where the two keys differ changes about once per task, and earlier positions change less often.
    At each of these positions, a subrange starts at every later character in the same class (digit, uppercase or
    lowercase) and at the first character of each later class.
    """
    split_points = set()
    for position, char in enumerate(last[: len(commonprefix([first, last])) + 1]):
        candidates = "".join(
            alphabet if char in alphabet else alphabet[0] for alphabet in _ALPHABETS
        )
        split_points |= {
            last[:position] + candidate for candidate in candidates if candidate > char
        }
    return sorted(point for point in split_points if until is None or point < until)
