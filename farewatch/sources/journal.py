"""Parquet tables with atomic commits.

A job writes its tables to new folders and then creates a single commit marker. Readers only see folders
that have a marker, so a failed job never affects results and a restart does not create duplicates.
Nothing is ever deleted or modified in place:

    <root>/<table>/<number>_<label>_<attempt>/part-*.parquet
    <root>/_commits/<number>_<label>_<attempt>

A commit either appends to a table or overwrites it, and compaction merges the parts of earlier commits.
Superseded folders are retained until the operator expires them, so in-flight reads are unaffected.
Only one job may commit to a root at a time; a compaction may run concurrently with it.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farewatch.sources.location import Location
from farewatch.sources.tables import read_parquet_folders
from farewatch.sources.workspace import write_and_read

COMMITS_DIR = "_commits"
# Sidecar file suffixes: LINK lists a part's external data locations, OVERWRITE supersedes all earlier parts,
# and FINISHED publishes a compaction.
LINK = ".link"
OVERWRITE = ".overwrite"
FINISHED = ".finished"

WriteTransform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed since this job read the table state."""


@dataclass(frozen=True, order=True)
class Commit:
    """A journal entry, identified by its sequence number, caller-supplied label and write attempt ID."""

    number: int
    label: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> "Commit | None":
        """Parse a commit from a marker or folder name, or return None if the name does not match."""
        match = re.fullmatch(r"(\d+)_(.+)_([0-9a-f]+)", name)
        return cls(int(match[1]), match[2], match[3]) if match else None

    @property
    def name(self) -> str:
        return f"{self.number:06d}_{self.label}_{self.attempt}"


@dataclass(frozen=True, order=True)
class TablePart:
    """A folder containing the rows written to a table by commits `first` through `last`."""

    first: int
    last: int
    location: str
    label: str | None = None
    is_linked: bool = False


class Journal:
    """Commit log for the tables under one root folder, which does not need to exist yet.

    A journal with a `leader` shares the leader's commit markers, so one commit publishes the tables of both.
    """

    def __init__(self, spark: SparkSession, root: str, leader: "Journal | None" = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.markers = leader.markers if leader else f"{self.root}/{COMMITS_DIR}"

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(
            filter(None, map(Commit.named, Location(self.spark, self.markers).names()))
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def begin(self, label: str) -> "Draft":
        """Begin a transaction. When used as a context manager, it commits unless the block raises."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        history = self.commits()
        metadata = (
            json.loads(
                Location(self.spark, f"{self.markers}/{history[-1].name}").read()
                or "{}"
            )
            if history
            else {}
        )
        return Draft(
            self, Commit(len(history) + 1, label, uuid4().hex[:8]), history, metadata
        )

    def parts(
        self, table: str, commits: Sequence[Commit] | None = None
    ) -> list[TablePart]:
        """Return a table's parts, oldest first, optionally restricted to a range of commits."""
        table_dir, commits = f"{self.root}/{table}", (
            self.commits() if commits is None else commits
        )
        names, parts = set(Location(self.spark, table_dir).names()), []
        commits = commits[
            max(
                (
                    i
                    for i, commit in enumerate(commits)
                    if commit.name + OVERWRITE in names
                ),
                default=0,
            ) :
        ]
        for commit in commits:
            location, is_linked = (
                f"{table_dir}/{commit.name}",
                commit.name + LINK in names,
            )
            if is_linked or commit.name in names:
                locations = (
                    Location(self.spark, location + LINK).read().split("\n")
                    if is_linked
                    else [location]
                )
                parts += [
                    TablePart(
                        commit.number, commit.number, path, commit.label, is_linked
                    )
                    for path in locations
                ]
        commit_numbers = {commit.number for commit in commits}
        for _, first, last, name in _parse_compacted_folders(
            name for name in names if name + FINISHED in names
        ):
            if {first, last} <= commit_numbers:
                parts = [part for part in parts if not first <= part.last <= last]
                parts.append(TablePart(first, last, f"{table_dir}/{name}"))
            elif last in commit_numbers and all(part.last != last for part in parts):
                raise FileNotFoundError(
                    f"{table_dir} has lost the separate parts of the commits {first} to {last}"
                )
        return sorted(parts)

    def read(
        self, table: str, schema: StructType, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the parts selected by `parts()`. A missing table reads as empty; an unreadable one raises."""
        return self._scan(self.parts(table, commits), schema)

    def latest(self, table: str, label: str | None = None) -> str | None:
        """Return the location of the table's latest part, optionally filtered by `label`."""
        locations = [
            part.location for part in self.parts(table) if label in (None, part.label)
        ]
        return locations[-1] if locations else None

    def begin_compaction(
        self,
        table: str,
        schema: StructType,
        transform: WriteTransform | None = None,
        since: int = 0,
    ) -> Callable[[], None]:
        """Compact the parts from commit `since` onward into one, and return a callback that publishes the result.

        Rows committed in the meantime are unaffected. `transform` may reduce or sort the rows. Without it,
        rows are copied without a shuffle and linked parts are left in place.
        """
        table_dir = f"{self.root}/{table}"
        generation = self._finished_joins(table_dir) + 1
        parts = [part for part in self.parts(table) if part.first >= since]
        if not transform:
            parts = parts[
                max(
                    (i + 1 for i, part in enumerate(parts) if part.is_linked), default=0
                ) :
            ]
        if len(parts) < (1 if transform else 2):
            return lambda: None
        location = f"{table_dir}/joined-{generation}-{parts[0].first}-{parts[-1].last}-{uuid4().hex[:8]}"
        df = self._scan(parts, schema)
        (transform(df) if transform else df).write.parquet(location)

        def publish() -> None:
            if self._finished_joins(table_dir) >= generation:
                raise ConcurrentWriteError(
                    f"Another compaction of {table_dir} has finished first"
                )
            Location(self.spark, location + FINISHED).create()

        return publish

    def obsolete(self) -> list[str]:
        """Return folders that were superseded or orphaned by a later write, for a retention job to expire."""
        commits, candidates, active = self.commits(), [], set()
        for table in (
            name
            for name in Location(self.spark, self.root).names()
            if not name.startswith("_")
        ):
            names = Location(self.spark, f"{self.root}/{table}").names()
            n_compactions = sum(name.endswith(FINISHED) for name in names)
            candidates += [
                (table, name)
                for name in names
                if (commit := Commit.named(name)) and commit.number <= len(commits)
            ]
            candidates += [
                (table, name)
                for generation, _, _, name in _parse_compacted_folders(names)
                if generation <= n_compactions
            ]
            active |= {
                tuple(part.location.split("/")[-2:])
                for part in self.parts(table, commits)
            }
        return [
            f"{self.root}/{table}/{name}"
            for table, name in candidates
            if (table, name) not in active
        ]

    def _scan(self, parts: Sequence[TablePart], schema: StructType) -> DataFrame:
        """Read and union the parts. Each linked part is scanned separately so it can use 'column=value' partitions."""
        managed = [part.location for part in parts if not part.is_linked]
        linked = [[part.location] for part in parts if part.is_linked]
        return reduce(
            DataFrame.unionByName,
            (
                read_parquet_folders(self.spark, paths, schema)
                for paths in (managed, *linked)
            ),
        )

    def _finished_joins(self, table_dir: str) -> int:
        return sum(
            name.endswith(FINISHED) for name in Location(self.spark, table_dir).names()
        )


def get_compaction_start(n_commits: int, fan_in: int) -> int | None:
    """Return the first commit number to compact, or None if no compaction is due.

    Compaction is tiered: every `fan_in` commits it covers the last `fan_in`, every `fan_in` squared commits the last
    `fan_in` squared, and so on. This keeps the part count low and rewrites each row a logarithmic number of times.
    """
    span = 1
    while n_commits and n_commits % (span * max(2, fan_in)) == 0:
        span *= max(2, fan_in)
    return n_commits - span + 1 if span > 1 else None


@dataclass(frozen=True)
class Draft:
    """An open transaction whose writes are invisible to readers until `commit` is called.

    `earlier` lists the commits it is based on. `facts` is metadata carried to the next draft in the commit marker.
    """

    journal: Journal
    entry: Commit
    earlier: list[Commit]
    facts: dict[str, int | str]

    def location(self, table: str) -> str:
        """Return the output folder for this commit's part of `table`."""
        return f"{self.journal.root}/{table}/{self.entry.name}"

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them read back from storage."""
        return write_and_read(df, self.location(table))

    def clear(self, table: str) -> None:
        """Mark all data written to a table before this commit as superseded."""
        Location(self.journal.spark, self.location(table) + OVERWRITE).create()

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the new rows read back from storage."""
        self.clear(table)
        return self.append(table, df)

    def link(self, table: str, *locations: str) -> None:
        """Register existing tables as this commit's parts of `table` without copying them."""
        qualified_paths = (
            Location(self.journal.spark, location).qualified() for location in locations
        )
        Location(self.journal.spark, self.location(table) + LINK).create(
            "\n".join(qualified_paths)
        )

    def commit(self) -> None:
        """Atomically publish everything written so far."""
        marker = Location(
            self.journal.spark, f"{self.journal.markers}/.{self.entry.name}"
        )
        marker.create(json.dumps(self.facts))
        if len(self.journal.commits()) >= self.entry.number:
            raise ConcurrentWriteError(
                f"{self.journal.root} changed while {self.entry.label} was being written"
            )
        marker.rename(f"{self.journal.markers}/{self.entry.name}")

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.commit()


def _parse_compacted_folders(names: Iterable[str]) -> list[tuple[int, int, int, str]]:
    """Return sorted (generation, first commit, last commit, name) tuples for the compaction output folders."""
    matches = filter(
        None,
        (re.fullmatch(r"joined-(\d+)-(\d+)-(\d+)-[0-9a-f]+", name) for name in names),
    )
    return sorted((*map(int, match.groups()), match[0]) for match in matches)
