import random

import pytest

from farewatch.llm import queries, sql
from farewatch.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, get_sample_tables_dir


def reference_line_dedup(rows, window):
    seen = set()
    for doc_id, text in rows:
        lines, removed = [] if text is None else text.split("\n"), set()
        non_blank_lines = [
            (line_number, content)
            for line_number, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(non_blank_lines) - window + 1):
            line_numbers, contents = zip(*non_blank_lines[start : start + window])
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, None if text is None else deduplicated_text, len(lines), len(
            removed
        )


def test_duplicate_windows_are_merged_and_removed(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\n\nb\r\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "a\nb\nc"),
        (5, "a\nb"),
    ]
    assert sorted(collect_rows(remove_repeated_lines(table(spark, rows)))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 10, 8, [{"start": 1, "stop": 6}, {"start": 7, "stop": 10}]),
        (3, "a\nb\nz", 3, 0, []),
        (4, "", 3, 3, [{"start": 0, "stop": 3}]),
        (5, "a\nb", 2, 0, []),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_skewed_windows_and_edge_case_texts_match_sequential_reference(
    spark, as_if_large, window
):
    rng = random.Random(6)
    lines = ["", " ", "a", "b", " b", "ab", "c\r", *"defgh"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 25))) + "\nx\ny\nz"
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                "\n".join(str(n % 40_000) for n in range(60_000)),
            ]
        )
    )
    deduplicated = remove_repeated_lines(
        add_conflicting_columns(table(spark, rows)).repartition(3), window
    )
    assert_rows(
        deduplicated.select("doc_id", "text", "n_lines", "n_removed"),
        reference_line_dedup(rows, window),
    )


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(
    spark, as_if_large
):
    rows = [
        (None, "a\nb\nc"),
        (1, "p\nq\nr"),
        (1, "p\nq\nr"),
        (1, "a\nb\nc\nown"),
        *[(2, "p\nq\nr\ns")] * 60,
    ]
    deduplicated = remove_repeated_lines(add_conflicting_columns(table(spark, rows)))
    assert_rows(
        deduplicated.select("doc_id", "text"), [*rows[:3], (1, "own"), *[(2, "s")] * 60]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(table(spark, []))) == []


def test_query_matches_sql(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    assert_matches_sql(
        queries.deduplicated_lines(spark, data_dir), sql.DEDUPLICATED_LINES, data_dir
    )
