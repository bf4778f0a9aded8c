"""Where the records and cells of CSV text end, for a delimiter that differs from row to row.

A quote opens a cell only at its start, and is doubled inside it. Anywhere else it is an ordinary character, as is
whatever follows the closing quote. Spreadsheets and Python's `csv` module read such text in the same way.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    replace,
    split,
    transform,
    when,
)

# In these patterns a comma stands for the delimiter.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_COMPLETE_RECORDS_PATTERN = rf"{_CELL_PATTERN}(?:[,\n]{_CELL_PATTERN})*+"
_MAYBE_UNCLOSED_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\n]*+'


def has_unclosed_quote(text: Column, delimiter: Column) -> Column:
    """Whether text that starts a record leaves a quoted cell open."""
    return text.contains('"') & (
        regexp_instr(text, _pattern(rf"\A{_COMPLETE_RECORDS_PATTERN}\z", delimiter))
        == 0
    )


def has_multiline_record(block: bytes, delimiter: str) -> bool:
    """Whether any of these lines, of which the first starts a record, ends inside a cell."""
    whole = re.compile(_COMPLETE_RECORDS_PATTERN.replace(",", delimiter).encode())
    return any(
        b'"' in line and not whole.fullmatch(line) for line in block.split(b"\n")
    )


def split_records(text: Column, delimiter: Column) -> Column:
    """The records of a whole file, empty ones included. A cell that is never closed takes in all the rest."""
    record = (
        rf"\n({_MAYBE_UNCLOSED_CELL_PATTERN}(?:[,]{_MAYBE_UNCLOSED_CELL_PATTERN})*+)"
    )
    return regexp_extract_all(concat(lit("\n"), text), _pattern(record, delimiter))


def split_cells(record: Column, delimiter: Column) -> Column:
    """The cells of a record that does not end inside one, without their enclosing quotes."""

    def unquoted(cell: Column) -> Column:
        inside, after = (
            regexp_extract(cell, f'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        return when(
            cell.startswith('"'), concat(replace(inside, lit('""'), lit('"')), after)
        ).otherwise(cell)

    as_written = regexp_extract_all(
        concat(record, delimiter), _pattern(rf"\G({_CELL_PATTERN})[,]", delimiter)
    )
    plain = split(record, concat(lit("\\"), delimiter))
    return when(record.contains('"'), transform(as_written, unquoted)).otherwise(plain)


def _pattern(with_commas: str, delimiter: Column) -> Column:
    """All functions but `rlike` compile it again only when it differs from that of the row before."""
    return replace(lit(with_commas), lit(","), delimiter)
