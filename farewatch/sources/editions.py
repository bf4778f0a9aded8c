"""Versioned published tables that are updated incrementally instead of being fully rewritten.

Each table version is a manifest of immutable Parquet parts: most of the previous version's parts plus one new
part. Any table with the same rows, such as a snapshot, is just another manifest that references the same parts.
"""

import zlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from farewatch.sources.headers import rename_to_headers
from farewatch.sources.journal import Commit, Draft
from farewatch.sources.location import Location
from farewatch.sources.tables import create_empty_df, read_parquet_folders


class TableVersion:
    """A table version being staged by a commit. Its parts are stored with shared-file headers as column names.

    If the previous version has the same schema and `config_key` (e.g. the same filter), this one inherits its
    `parts`, and `through` is the number of the commit that created it. Otherwise it starts empty, with `through` 0.
    """

    def __init__(
        self,
        draft: Draft,
        name: str,
        schema: StructType,
        config_key: str = "",
        max_parts: int = 64,
    ):
        self._draft = draft
        self._name = name
        self._schema = schema
        self._most_parts = max_parts
        self._spark = draft.journal.spark
        self._stored = rename_to_headers(create_empty_df(self._spark, schema)).schema
        fingerprint = zlib.crc32(f"{schema.simpleString()} {config_key}".encode())
        inherited = (
            draft.journal.parts(name, draft.earlier)
            if draft.facts.get(name) == fingerprint
            else []
        )
        draft.facts[name] = fingerprint
        self.parts = [part.location for part in inherited]
        self.through = inherited[0].last if inherited else 0

    def start_anew(self) -> None:
        """Discard the inherited parts and start from an empty table."""
        self.parts, self.through = [], 0

    def read(self, with_part: bool = False) -> DataFrame:
        """Read the current parts, optionally adding `_part`, the number of the commit that wrote each row."""
        return self._scan(self.parts, with_part)

    def take_out(self, commit_numbers: Collection[int]) -> DataFrame:
        """Remove the given commits' parts from this version and return their rows for rewriting."""
        removed_parts = [
            part
            for part in self.parts
            if _commit_from_location(part).number in commit_numbers
        ]
        self.parts = [part for part in self.parts if part not in removed_parts]
        return self._scan(removed_parts)

    def close(self, df: DataFrame | None) -> None:
        """Append this version's new rows, if any, and store its manifest.

        At the part limit, the newest parts are compacted into the new one, starting from the oldest part that is no
        larger than all later parts combined. A row is therefore rewritten only when its part at least doubles in
        size, and large old parts stay untouched.
        """
        if df is not None or not self.parts:
            df = self._scan([]) if df is None else df
            if len(self.parts) >= self._most_parts:
                sizes = [Location(self._spark, part).size() for part in self.parts]
                compact_from = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(sizes),
                )
                df = self.take_out(
                    [
                        _commit_from_location(part).number
                        for part in self.parts[compact_from:]
                    ]
                ).union(df)
            self._draft.append(self._name, rename_to_headers(df))
            self.parts.append(self._draft.location(self._name))
        self.show_as(self._name)

    def show_as(self, table_name: str) -> None:
        """Replace the contents of a journal table with links to this version's parts."""
        self._draft.clear(table_name)
        self._draft.link(table_name, *self.parts)

    def render(
        self, table_name: str, write_fn: Callable[[DataFrame, str], None]
    ) -> list[str]:
        """Export the parts to another format and return their locations. Parts in the previous export are reused."""
        draft, locations = self._draft, []
        exported = {
            _commit_from_location(part.location).number: part.location
            for part in draft.journal.parts(table_name, draft.earlier)
        }
        for part in self.parts:
            commit = replace(_commit_from_location(part), attempt=draft.entry.attempt)
            locations.append(
                exported.get(commit.number)
                or replace(draft, entry=commit).location(table_name)
            )
            if commit.number not in exported:
                write_fn(self._scan([part]), locations[-1])
        draft.clear(table_name)
        draft.link(table_name, *locations)
        return locations

    def _scan(self, parts: Sequence[str], with_part: bool = False) -> DataFrame:
        df = read_parquet_folders(self._spark, parts, self._stored)
        if not with_part:
            return df.toDF(*self._schema.names)
        file_path = df.metadataColumn("_metadata")["file_path"] if parts else lit(None)
        commit_number = regexp_extract(file_path, "/([0-9]+)_[^/]*/[^/]*$", 1).cast(
            "long"
        )
        return df.select("*", commit_number).toDF(*self._schema.names, "_part")


def _commit_from_location(location: str) -> Commit:
    return Commit.named(location.rpartition("/")[2])
