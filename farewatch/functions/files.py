"""Column expressions for file names, paths and sizes."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    unix_seconds,
    upper,
)

from farewatch.functions.columns import first_matching_case
from farewatch.rules import MONITORED_ROUTES

FILE_KINDS = ("parquet", "csv", "pdf")


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def get_dataset_path(path: Column) -> Column:
    """Map a Spark part file to its parent 'name.parquet' folder, leaving other paths unchanged."""
    return regexp_replace(
        path, r"(?<=\.parquet)/part-[0-9]{5,}-[0-9a-f-]{36}[^/]*\.parquet\z", ""
    )


def route_of(file_name: Column) -> Column:
    """Extract the route from a capture's file name: the uppercased prefix before the first '_', '.' or '-'."""
    return upper(
        reduce(
            lambda name, separator: substring_index(name, separator, 1),
            "_.-",
            file_name,
        )
    )


def is_monitored(route: Column, routes: Sequence[str] = MONITORED_ROUTES) -> Column:
    """Check whether a route is in `routes`, ignoring case. Return null for null input."""
    return upper(route).isin([name.upper() for name in routes])


def safe_name(name: Column) -> Column:
    """Sanitize a file name by replacing each sequence of reserved characters with a single '_'."""
    return regexp_replace(name, r'[\\/:*?"<>|]+', "_")


def signature(size_bytes: Column, modified_at: Column) -> Column:
    """Build a change-detection signature from a file's size and its modification time in whole seconds."""
    return concat_ws("-", size_bytes, unix_seconds(modified_at))


def get_file_kind(path: Column, kinds: Sequence[str] = FILE_KINDS) -> Column:
    """Return the entry of `kinds` that matches the file extension, ignoring case, or null if none does."""
    lowered_path = lower(path)
    return first_matching_case(
        (lowered_path.endswith(f".{kind.lower()}"), kind.lower()) for kind in kinds
    )


def name_starts_with(path: Column, prefix: str) -> Column:
    """Check whether the file name starts with the trimmed prefix, ignoring case."""
    return lower(base_name(path)).startswith(prefix.strip().lower())


def name_matches(path: Column, pattern: str) -> Column:
    """Check whether the file name matches a case-sensitive glob pattern. Supports `*`, `?`, `[a-z]` and `[!a-z]`."""

    def token_to_regex(token: re.Match) -> str:
        if token["members"]:
            return (
                ("[^" if token["negated"] else "[")
                + re.sub(r"[\\\[^&]", r"\\\g<0>", token["members"])
                + "]"
            )
        return {"*": ".*", "?": "."}.get(token[0]) or re.escape(token[0])

    regex = re.sub(
        r"(?s)\[(?P<negated>!)?(?P<members>[^]]+)]|.", token_to_regex, pattern
    )
    return base_name(path).rlike(rf"(?s)\A{regex}\z")


def path_sort_key(path: Column) -> Column:
    """Build a sort key that compares paths component by component, so that 'a/z' sorts before 'a-b'."""
    return replace(path, lit("/"), lit("\0"))


def size_kb(size_bytes: Column) -> Column:
    """Convert bytes to KiB, rounded half to even to one decimal place."""
    return bround(size_bytes / 1024, 1)
