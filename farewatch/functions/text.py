"""Column expressions for text. Whitespace always means Unicode whitespace, including non-breaking spaces."""

import re
from collections.abc import Iterable
from itertools import groupby, islice

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# The characters matched by WHITESPACE_PATTERN: those with the Unicode White_Space property.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def normalize_name(text: Column) -> Column:
    """Normalize text for seller name matching by lowercasing it and removing all whitespace."""
    return regexp_replace(lower(text), f"{WHITESPACE_PATTERN}+", "")


def has_text(text: Column) -> Column:
    """Check whether the value contains a non-whitespace character. Return false for null input.

    Most values start with a printable ASCII character, so a range comparison serves as a fast path before the regex.
    """
    return text.isNotNull() & (
        text.between("!", "~") | text.rlike(f"[^{WHITESPACE_PATTERN}]")
    )


def build_longest_match_pattern(names: Iterable[str]) -> str:
    """Build a regex that finds the leftmost-longest match among the names.

    Java tries each alternative in turn at every position. A lookahead on up to three characters rules out
    most positions early, and grouping names by first character leaves one test per group at the rest.
    """
    sorted_names = sorted(
        {name for name in names if name}, key=lambda name: (name[0], -len(name), name)
    )
    if not sorted_names:
        return "(?!)"
    lookahead_classes = [
        "".join(map(re.escape, sorted(set(chars))))
        for chars in islice(zip(*sorted_names), 3)
    ]
    branches = [
        re.escape(first_char)
        + "(?:"
        + "|".join(re.escape(name[1:]) for name in group)
        + ")"
        for first_char, group in groupby(sorted_names, key=lambda name: name[0])
    ]
    return (
        "(?="
        + "".join(f"[{chars}]" for chars in lookahead_classes)
        + ")(?:"
        + "|".join(branches)
        + ")"
    )
