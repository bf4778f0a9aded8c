"""Tables that support upserts at a cost proportional to the size of the update rather than the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, pmod, unix_date
from pyspark.sql.types import IntegerType, StructType

from farewatch.operators.conform import conform_to_schema
from farewatch.operators.latest import keep_last
from farewatch.schemas import LONG, table
from farewatch.sources.journal import Draft, Journal, get_compaction_start
from farewatch.sources.location import Location
from farewatch.sources.tables import NULL_PARTITION, read_parquet_folders
from farewatch.sources.workspace import scratch_space, write_partitioned

_NUM_BUCKETS = 4096


class KeyedTable:
    """A merge-on-read table with one current row per key. Upserts only append, and readers combine rows by key.

    By default the last write wins. A custom `combine` receives rows with their `_commit`, must return one row per
    key, and must be associative: the newest parts are compacted every `fan_in` commits, and older parts
    progressively less often. Files are sorted by a hash bucket of the `lookup` columns (the keys by default), so
    looking up a few keys reads only a few pages.
    """

    def __init__(
        self,
        journal: Journal,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        lookup: Sequence[str] = (),
        fan_in: int = 16,
    ):
        self.journal = journal
        self.name = name
        self.schema = schema
        self._combine = combine or (lambda df: keep_last(df, keys, ["_commit"]))
        self._lookup = list(lookup or keys)
        self._fan_in = fan_in
        self._stored = table(schema, _commit=LONG, _bucket=IntegerType())
        self._bucket = pmod(F.hash(*self._lookup), lit(_NUM_BUCKETS))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to those that match `only` on the lookup columns."""
        candidates_df = self.journal.read(self.name, self._stored)
        if only is not None:
            buckets = [
                str(bucket)
                for (bucket,) in only.select(self._bucket).distinct().collect()
            ]
            if len(buckets) < _NUM_BUCKETS // 4:
                candidates_df = candidates_df.where(
                    f"_bucket IN ({', '.join(buckets or ['-1'])})"
                )
            candidates_df = candidates_df.join(only, self._lookup, "left_semi")
        return conform_to_schema(self._combine(candidates_df), self.schema)

    def upsert(self, updates_df: DataFrame, draft: Draft) -> None:
        """Append rows to a pending commit of the table's journal, compacting earlier parts when due."""
        if compaction_start := get_compaction_start(len(draft.earlier), self._fan_in):

            def compact_parts(parts_df: DataFrame) -> DataFrame:
                return self._stamped(
                    self._combine(parts_df), len(draft.earlier)
                ).orderBy("_bucket")

            self.journal.begin_compaction(
                self.name, self._stored, compact_parts, compaction_start
            )()
        draft.append(
            self.name,
            self._stamped(updates_df, draft.entry.number).sortWithinPartitions(
                "_bucket"
            ),
        )

    def _stamped(self, df: DataFrame, commit_number: int) -> DataFrame:
        metadata_columns = {
            "_commit": lit(commit_number).cast(LONG),
            "_bucket": self._bucket,
        }
        return conform_to_schema(df, self.schema).withColumns(metadata_columns)


class DatePartitionedTable:
    """A table partitioned by fixed-length periods of a date column. A merge rewrites only the affected partitions.

    Shorter periods mean less data to rewrite but more files. The period length must never change for a given table.
    """

    def __init__(
        self,
        journal: Journal,
        name: str,
        schema: StructType,
        date_column: str,
        period_days: int = 7,
    ):
        self.journal = journal
        self.name = name
        self.schema = schema
        self._period = date_sub(
            date_column, pmod(unix_date(date_column), lit(period_days))
        )

    def read(self) -> DataFrame:
        """Return the current rows of all partitions."""
        return read_parquet_folders(
            self.journal.spark, self._locations().values(), self.schema
        )

    def merge(
        self,
        label: str,
        updates_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `resolve(existing_df, updates_df)`."""
        updates_df = conform_to_schema(updates_df, self.schema)
        periods_df = (
            updates_df.select(self._period.alias("period"))
            .distinct()
            .select(col("period").cast("string"))
        )
        affected_periods = {
            period or NULL_PARTITION for (period,) in periods_df.collect()
        }
        with scratch_space(self.journal.spark), self.journal.begin(label) as draft:
            locations = [
                location
                for period, location in self._locations().items()
                if period in affected_periods
            ]
            existing_df = read_parquet_folders(
                self.journal.spark, locations, self.schema
            )
            merged_df = resolve(existing_df, updates_df).withColumn(
                "period", self._period
            )
            write_partitioned(
                merged_df, "period", len(affected_periods), draft.location(self.name)
            )

    def _locations(self) -> dict[str, str]:
        return {
            name.removeprefix("period="): f"{part.location}/{name}"
            for part in self.journal.parts(self.name)
            for name in Location(self.journal.spark, part.location).names()
            if name.startswith("period=")
        }
