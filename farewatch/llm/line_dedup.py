"""Passage deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farewatch.functions.columns import column, let, record, explode_structs
from farewatch.llm.rows import unnest_columns, nest_columns
from farewatch.llm.texts import ASCII_WHITESPACE
from farewatch.operators.skew import LookupTable, join_skew_aware
from farewatch.sources.workspace import materialize

_DOCUMENT_KEY = ["id", "version"]
_WINDOW_KEY = ["hash_1", "hash_2"]
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line covered by a window of `window` lines that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by line number. Texts are split on line feeds, and lines are trimmed
    before comparison. Blank lines do not count towards a window, but are removed if they fall inside a duplicate one.
    Windows are shuffled only as 128-bit hashes; frequent windows are pre-aggregated in each task and then salted.

    Every input row is returned with its deduplicated text, `n_lines` (before removal), `n_removed`, and
    `removed_spans`: the merged, zero-based [start, stop) ranges of removed line numbers.

    A null text stays null and has 0 lines. A text with fewer than `window` non-blank lines is unchanged, and one
    with all its lines removed becomes empty. Cost is linear in text length. Null ids sort first. Rows with the same
    id and text are treated as one document and get the same result; different texts with the same id are ordered by
    hash. Empty input gives empty output. Other columns are preserved, unless an output column overwrites them.
    """
    if window < 1:
        raise ValueError("A window holds at least one line")
    text = column(text_col).cast("string")
    key_cols = [column(id_col).alias("id"), xxhash64(text).alias("version")]
    hashed_df = docs.select(
        *key_cols, _hash_line_windows(split(text, "\n"), window).alias("windows")
    )
    windows_df = materialize(
        hashed_df.select(*_DOCUMENT_KEY, explode_structs("windows")), "windows"
    )

    position = struct(*_DOCUMENT_KEY, "start")
    repeated_df = (
        windows_df.groupBy(*_WINDOW_KEY)
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = join_skew_aware(
        windows_df, repeated_df.drop("n"), _WINDOW_KEY
    ).where(position != col("first"))
    ranges_df = duplicates_df.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("covered")
    )
    spans_lookup = LookupTable(
        ranges_df.select(
            *_DOCUMENT_KEY, let(col("covered"), _merge_ranges).alias("spans")
        ),
        _DOCUMENT_KEY,
    )

    original_text = col("row")[text_col].cast("string")
    lines = split(original_text, "\n")
    removed_spans = coalesce("spans", array().cast(_SPANS_SCHEMA))
    deduplicated_text = when(col("spans").isNull(), original_text).otherwise(
        let(lines, lambda doc_lines: _remove_spans(doc_lines, removed_spans))
    )
    output_cols = {
        text_col: deduplicated_text,
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": aggregate(
            removed_spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        ).cast("long"),
        "removed_spans": removed_spans,
    }
    return unnest_columns(
        spans_lookup.join(nest_columns(docs, *key_cols), "left"),
        docs.columns,
        output_cols,
    )


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return the two hashes and the line range of each sliding window of `window_size` non-blank lines."""

    def hash_window_at(non_blank_lines: Column, index: Column) -> Column:
        window_lines = [
            non_blank_lines[index + offset] for offset in range(window_size)
        ]
        contents = [line["content"] for line in window_lines]
        hashes = {name: xxhash64(lit(name), *contents) for name in _WINDOW_KEY}
        return record(
            **hashes,
            start=window_lines[0]["number"],
            stop=window_lines[-1]["number"] + 1
        )

    def hash_windows(non_blank_lines: Column) -> Column:
        start_lines = F.slice(
            non_blank_lines,
            1,
            greatest(array_size(non_blank_lines) - (window_size - 1), lit(0)),
        )
        return transform(
            start_lines, lambda _, index: hash_window_at(non_blank_lines, index)
        )

    numbered_lines = transform(
        lines,
        lambda line, i: record(number=i, content=btrim(line, lit(ASCII_WHITESPACE))),
    )
    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""), hash_windows
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Assumes the ranges are sorted and none is nested inside another."""
    opening_ranges = F.filter(
        ranges,
        lambda span, i: coalesce(get(ranges, i - 1)["stop"] < span["start"], lit(True)),
    )
    closing_ranges = F.filter(
        ranges,
        lambda span, i: coalesce(span["stop"] < get(ranges, i + 1)["start"], lit(True)),
    )
    return zip_with(
        opening_ranges,
        closing_ranges,
        lambda first, last: record(start=first["start"], stop=last["stop"]),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by `spans` and join the remaining lines into a single string."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], array_size(lines))
    retained_segments = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(retained_segments), "\n")
