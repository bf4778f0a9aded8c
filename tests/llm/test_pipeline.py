import random
import string
from collections import Counter

import pytest

import corpus_pipeline
from farewatch.llm import stages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, collect_rows


def make_document(doc_id, text, lang="en", source="src0"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_clean_rows():
    rng = random.Random(21)
    return [
        make_document(
            doc_id,
            "\n".join(generate_text(rng, 20, lang) for _ in range(5)),
            lang,
            f"src{doc_id % 11}",
        )
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]


def make_edge_case_rows():
    long_text = generate_text(random.Random(22), 30_000)
    null_id_row = make_document(None, "thering anou", None, None)
    return [
        *(
            make_document(doc_id, text, None, None)
            for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text], 500)
        ),
        null_id_row,
        null_id_row,
    ]


def through(spark, stage, rows):
    result = stage(
        spark, add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), ""
    )
    assert result.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
    return collect_rows(result)


def test_language_filter_drops_unidentified_texts_and_fills_missing_languages(spark):
    rng = random.Random(23)
    clean_rows = make_clean_rows()
    french_text = generate_text(rng, 30_000, "fr")
    mixed_language_text = " ".join(
        word
        for lang in SYLLABLES
        for word in sorted(set(generate_text(rng, 60, lang).split()))[:20]
    )
    rows = [*clean_rows, clean_rows[0], make_document(None, french_text, None, None)]
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(40)
    )
    unseen_language_texts = (
        "Это предложение написано на другом языке.",
        "これは別の言語で書かれた文です。",
    )
    rows += [
        make_document(200, text, None)
        for text in (
            mixed_language_text,
            None,
            "",
            "1 2",
            gibberish,
            *unseen_language_texts,
        )
    ]
    expected = [
        *clean_rows,
        clean_rows[0],
        make_document(None, french_text, "fr", None),
    ]
    assert_rows(through(spark, stages.keep_identified_languages, rows), expected)


def test_line_dedup_drops_duplicate_lines_and_mostly_duplicate_documents(spark):
    unchanged_rows = make_clean_rows() + make_edge_case_rows()
    text = make_clean_rows()[0][1]
    unique_text = generate_text(random.Random(26), 40)
    lines = [generate_text(random.Random(seed), 20, "de") for seed in range(30)]
    unchanged_rows.append(make_document(150, "\n".join(lines)))
    near_duplicate = "\n".join(
        f"{line} edit" if line_number % 10 == 5 else line
        for line_number, line in enumerate(lines)
    )
    rows = [
        *unchanged_rows,
        make_document(200, text + "\n\n"),
        make_document(201, f"{text}\n{unique_text}"),
        make_document(202, near_duplicate),
    ]
    assert_rows(
        through(spark, stages.drop_repeated_lines, rows),
        [*unchanged_rows, make_document(201, unique_text)],
    )


def test_near_dedup_keeps_one_document_per_cluster(spark):
    clean_rows = make_clean_rows()
    edge_case_rows = make_edge_case_rows()
    duplicates = [
        make_document(200, clean_rows[0][1]),
        make_document(
            201, replace_random_words(random.Random(24), clean_rows[1][1], 1)
        ),
        clean_rows[2],
        clean_rows[2],
    ]
    assert_rows(
        through(
            spark, stages.drop_near_duplicates, clean_rows + duplicates + edge_case_rows
        ),
        clean_rows + edge_case_rows,
    )


def test_mixing_samples_approximate_budget_share_without_replacement(spark):
    rows = make_clean_rows()
    sampled = through(spark, stages.mix_to_weights, rows + make_edge_case_rows()[:4])
    assert len(set(sampled)) == len(sampled) and set(sampled) < set(rows)
    assert len(sampled) / len(rows) == pytest.approx(
        stages.MIXTURE_BUDGET_SHARE, abs=0.05
    )


def test_mixing_does_not_truncate_long_texts_and_samples_duplicate_rows_together(spark):
    rows = [*make_clean_rows() * 2, *make_edge_case_rows()]
    sampled = through(spark, stages.mix_to_weights, rows)
    assert sampled and all(sampled.count(row) == rows.count(row) for row in sampled)


def test_packing_preserves_token_count_of_every_row(spark):
    rows = [*make_edge_case_rows(), *make_clean_rows()[:1] * 2]
    pieces = stages.pack_sequences(
        spark, add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), ""
    )
    packed = collect_rows(pieces.groupBy("doc_id", "doc_tokens").sum("length"))
    assert {doc_id: length / tokens for doc_id, tokens, length in packed} == Counter(
        row[0] for row in rows
    )


def test_pipeline_excludes_filtered_documents_from_packed_output(spark, tmp_path):
    clean_rows = make_clean_rows()
    rows_to_drop = [
        make_document(200, clean_rows[0][1]),
        make_document(201, clean_rows[3][1].replace("\n", " ")),
        make_document(202, "1 2 3"),
    ]
    pieces = corpus_pipeline.run(
        spark,
        write_table(
            tmp_path,
            "documents",
            clean_rows * 2 + rows_to_drop + make_edge_case_rows(),
            DOCUMENTS_SCHEMA,
        ),
    )
    packed = collect_rows(
        pieces.where("doc_id IS NOT NULL").groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert all(tokens == length for _, tokens, length in packed)
    assert len(packed) > 100 and not {doc_id for doc_id, _, _ in packed} & {
        200,
        201,
        202,
        500,
        501,
    }


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(
                spark, write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
            )
        )
        == []
    )
