"""Term extraction for search and corpus comparison. A term is a run of ASCII alphanumerics and non-ASCII characters.

Only A to Z are lowercased, so terms are the same in every locale and Unicode version.
"""

import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def extract_terms(text: Column) -> Column:
    """Return the terms of a text in order, including duplicates."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def to_space_delimited_terms(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 with non-term bytes replaced by spaces; the Arrow counterpart of `extract_terms`."""
    return [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
