"""Unit tests for the column expressions."""

import fnmatch
import re
from collections.abc import Callable
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, get, transform

from farewatch.functions import dates, files, first_page, lines, prices, text
from farewatch.rules import DEFAULT_RULES


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper that asserts an expression maps each key of `cases` to its expected value."""

    def assert_cases(expression: Callable[[Column], Column], cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        results = (
            input_df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_printed_price_keeps_only_digits_and_decimal_comma(check):
    valid_cases = {
        "R$ 1.234,56": 1234.56,
        "R$1.234": 1234,
        "R$ 12.50": 1250,
        "R$ 450 10x": 45010,
        "R$\xa0450, sem": 450,
    }
    invalid_cases = dict.fromkeys(
        ["R$ 99,90, taxas", "R$ -- R$ 200", "r$ 10", "R$ ,", "450", None]
    )
    check(
        prices.printed_price,
        valid_cases
        | invalid_cases
        | {"R$ 300 ou R$ 200": 300, "R$ 0": 0, "R$x R$ 5": 5},
    )


def test_typed_price_allows_one_decimal_separator_between_digits(check):
    invalid_cases = dict.fromkeys(
        ["1.234,56", "5,", ",5", "-1", "1e3", "1d", "7\n", "\t7", ""]
    )
    check(
        prices.typed_price,
        {"742.34": 742.34, " 99,5  ": 99.5, "007": 7} | invalid_cases,
    )


def test_strip_and_has_text_agree_on_whitespace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    df = spark.createDataFrame(pa.table({"value": characters}))
    is_blank = text.strip(col("value")) == ""
    assert df.where(is_blank == text.has_text(col("value"))).isEmpty()
    assert df.where(is_blank).count() == 25


@given(
    st.sets(st.text("ab.]^-", max_size=4), max_size=6), st.text("ab.]^-x", max_size=12)
)
def test_longest_match_pattern_finds_leftmost_longest_name(names, line):
    matching_names = [name for name in names if name and name in line]
    expected = min(
        matching_names, key=lambda name: (line.index(name), -len(name)), default=None
    )
    match = re.search(text.build_longest_match_pattern(names), line)
    assert (match and match[0]) == expected


def test_numbers_split_across_lines_are_rejoined_without_overlapping_matches(check):
    check(
        lines.whole_text,
        {
            ("1\n2\n3",): "12\n3",
            ("R$ 8", "99"): "R$ 899",
            ("8", None, "9"): "8\n\n9",
            None: None,
        },
    )


def test_offer_lines_are_stripped_and_truncated_at_end_marker(check):
    cases = {
        (" a\r\n\xa0\nb\u2028c\x1dd\t", "e"): ["a", "b", "c", "d", "e"],
        ("a\nx COMPLEMENTE sua viagem", "b"): ["a"],
        ("Complemente sua viagem",): [],
        (): [],
    }
    check(
        lambda pages: lines.extract_offer_lines(pages, DEFAULT_RULES.offers_end), cases
    )


def test_search_date_uses_only_first_timestamp_in_first_ten_lines(check):
    cases = {
        ("x",) * 9 + ("26/08/2025,14:05",): date(2025, 8, 26),
        ("x",) * 10 + ("26/08/2025, 14:05",): None,
        ("31/02/2025, 10:00", "26/08/2025, 14:05"): None,
        ("26/08/2025,", "14:05"): None,
    }
    check(lambda page_lines: lines.search_date(page_lines, 10), cases)


def test_line_is_tagged_with_leftmost_longest_seller(check):
    cases = {
        "Max Milhas": "maxmilhas",
        "mytrip.com": "mytrip",
        "Decolar voo Gol": "decolar",
        "Hotéis.com": None,
    }
    check(
        lambda line: get(lines.tag_lines(array(line), DEFAULT_RULES.sellers), 0)[
            "seller"
        ],
        cases,
    )


def test_seller_is_paired_only_with_next_price(check):
    def format_offers(offer_lines: Column) -> Column:
        offers = lines.parse_offers(offer_lines, DEFAULT_RULES.sellers)
        return transform(
            offers,
            lambda offer: concat_ws(
                " ", offer["price_rank"], offer["seller"], offer["price"]
            ),
        )

    mixed_lines = (
        "R$ 9",
        "Gol",
        "Decolar",
        "R$ --",
        "R$ 100",
        "R$ 50",
        "Kayak R$ 70",
        "CVC",
    )
    cases = {
        mixed_lines: ["1 kayak 70.0", "2 decolar 100.0"],
        ("Gol R$ 9", "Tap R$ 5", "Cvc R$ 5", "Azul R$ 1"): [
            "1 azul 1.0",
            "2 tap 5.0",
            "2 cvc 5.0",
            "4 gol 9.0",
        ],
        ("R$ 9",): [],
    }
    check(format_offers, cases)


def test_clock_times_require_two_digits_and_word_boundaries(check):
    check(
        first_page.clock_times,
        {"6:00 07:30 99:99 123:45 é08:00 (09:10)": ["07:30", "99:99", "09:10"]},
    )


def test_stop_type_is_parsed_after_second_clock_time(check):
    cases = {
        "14:05 06:00 1 escala": "1 ESCALAS",
        "14:05 06:00 2 paradas": "2 PARADAS",
        "14:05 06:00 2 paradas 01 escala": "01 ESCALAS",
        "14:05 06:00 1 escala direto": "DIRETO",
        "14:05 06:00 09:10 escala": "10 ESCALAS",
        "14:05 direto 06:00": None,
        "14:05 06:00" + "🌱" * 194 + "diretos": "DIRETO",
        "14:05 06:00" + "🌱" * 195 + "direto": None,
    }
    check(lambda page: first_page.stop_type(first_page.stop_text(page, 200)), cases)


def test_airline_is_selected_by_priority_not_position(check):
    cases = {"azul e latam": "LATAM", "latam para angola": "GOL", "air france": None}
    check(lambda page: first_page.airline(page, DEFAULT_RULES.airlines), cases)


def test_flight_date_is_null_for_invalid_dates(check):
    valid_cases = {
        "ida 5 de março de 2026": date(2026, 3, 5),
        "partida\nsex., 12 de dez. de 2025": date(2025, 12, 12),
    }
    invalid_inputs = [
        "ida 5 de xyz de 2026",
        "ida 31 de fev. de 2026",
        "ida 1 adulto 5 de mar. de 2026",
        "ida 1 de jan de 0000",
    ]
    check(first_page.flight_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_route_is_parsed_from_file_name_prefix(check):
    check(
        files.route_of,
        {
            "grurec_01.pdf": "GRUREC",
            "GRU-REC.pdf": "GRU",
            "GRUREC (1).pdf": "GRUREC (1)",
            "_x": "",
        },
    )


def test_safe_name_collapses_consecutive_unsafe_characters_to_one_underscore(check):
    check(
        files.safe_name, {"GRUREC 14:05/a??.pdf": "GRUREC 14_05_a_.pdf", '\\*"<>|': "_"}
    )


def test_size_kb_rounds_half_to_even(check):
    check(files.size_kb, {256: 0.2, 768: 0.8, 0: 0.0, 1_000_000: 976.6})


@pytest.mark.parametrize(
    "pattern", ["OFERTAS_*.parquet", "?_[0-4].csv", "*[!0-9].*", "a+b[.*"]
)
def test_glob_matching_agrees_with_fnmatch(check, pattern):
    names = [
        "OFERTAS_1:2.parquet",
        "OFERTAS_.PARQUET",
        "OFERTAS_\n.parquet",
        "a_3.csv",
        "a_5.csv",
        "a+b[.txt",
        "OFERTAS_xparquet",
    ]
    cases = {
        f"OFERTAS_folder/{name}": fnmatch.fnmatchcase(name, pattern) for name in names
    }
    check(lambda path: files.name_matches(path, pattern), cases)


def test_run_labels_use_local_time(check):
    assert (
        dates.format_run_label(datetime(2026, 1, 5, 9, tzinfo=timezone.utc))
        == "2026-01-05_06-00-00"
    )
    valid_cases = {
        "2025-08-26_14-00-00": "2025-08-26T17:00:00Z",
        "2018-01-10_22-30-00": "2018-01-11T00:30:00Z",
    }
    invalid_cases = dict.fromkeys(
        ["2025-02-30_10-00-00", "2025-08-26_24-00-00", "2025-08-26_14-00-00\n", "run 7"]
    )
    check(
        lambda label: dates.format_iso_utc(dates.parse_run_label(label)),
        valid_cases | invalid_cases,
    )


@pytest.mark.parametrize(
    "cutoff",
    ["2025-08-26T14:00:00", "2025-08-26 14:00:00", "2025-08-26T17:00:00+00:00"],
)
def test_cutoffs_without_offset_default_to_local_time(cutoff):
    assert dates.parse_local_datetime(cutoff) == datetime(
        2025, 8, 26, 17, tzinfo=timezone.utc
    )
