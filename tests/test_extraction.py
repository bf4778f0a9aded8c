"""Extraction tests using synthetic search pages and hand-computed expected results."""

from dataclasses import replace
from datetime import date

from farewatch.plans.extract import failure_pages, trials
from farewatch.plans.extract.findings import (
    capture_errors,
    capture_outcomes,
    parse_and_validate,
    ranked_offers,
    select_rejected_offers,
)
from farewatch.rules import BLOCKED_PAGE_RULES, DEFAULT_RULES, PageRule, Rules
from farewatch.schemas import CAPTURES_SCHEMA, DATE, table
from tests.prints import HEADER, ROBOT_CHECK, make_capture, make_df, make_search_page
from tests.support import assert_rows, collect_rows

PAGE_1 = make_search_page(
    "Skyscanner R$ 400", "Decolar", "R$ 1.234,56", "Max Milhas R$ 899"
)
PAGE_2 = "Kayak\nR$ 8\n99\nR$ 10\nComplemente sua viagem\nBooking.com R$ 50"


def test_offers_are_ranked_before_excluded_sellers_are_dropped(spark):
    offers_df = ranked_offers(
        make_df(
            spark, [make_capture("grurec_001.pdf", PAGE_1, PAGE_2)], CAPTURES_SCHEMA
        )
    )
    flight = (
        "GRUREC_001.PDF",
        "LATAM",
        "14:05",
        "06:00",
        "09:10",
        "DIRETO",
        date(2025, 9, 10),
        date(2025, 8, 26),
    )
    expected_offers = [
        ("MAXMILHAS", 899.0, 2),
        ("KAYAK", 899.0, 2),
        ("DECOLAR", 1234.56, 4),
    ]
    assert_rows(
        offers_df,
        [
            (*flight, seller, price, "GRUREC", 15, rank)
            for seller, price, rank in expected_offers
        ],
    )


def test_every_capture_has_an_outcome(spark):
    cases = {
        "A_blocked.pdf": ([f"{PAGE_1}\n{ROBOT_CHECK}", PAGE_2], (2, 4, 3, 1, "both")),
        "A_landing.pdf": (
            [f"{PAGE_1}\nPacotes de viagens", PAGE_2],
            (2, 4, 0, 1, "error"),
        ),
        "A_twice.pdf": (
            [
                "Passagens aéreas Hotéis Aluguel de carros\nAs melhores ofertas e promoções"
            ],
            (1, 0, 0, 2, "error"),
        ),
        "A_no_stops.pdf": (
            [PAGE_1.replace("Direto", "")],
            (1, 3, 0, 0, "all_rejected"),
        ),
        "A_late_check.pdf": ([PAGE_1, ROBOT_CHECK], (2, 3, 2, 0, "offers")),
        "A_no_pages.pdf": ([], (0, 0, 0, 1, "error")),
        "A_blank.pdf": ([None], (1, 0, 0, 0, "silent")),
    }
    captures_df = make_df(
        spark,
        [make_capture(name, *pages) for name, (pages, _) in cases.items()],
        CAPTURES_SCHEMA,
    )
    assert_rows(
        capture_outcomes(captures_df),
        [(f"inbox/{name}", *outcome) for name, (_, outcome) in cases.items()],
    )


def test_first_matching_rule_applies_and_snippet_is_sliced_by_code_point(spark):
    page = (
        f"{ROBOT_CHECK}\n"
        + "🚧" * 30
        + "\nDestinos Nacionais mais buscados\nmaße"
        + " " * 20
        + "cut"
    )
    errors_df = capture_errors(
        make_df(spark, [make_capture("a.pdf", page)], CAPTURES_SCHEMA)
    )
    snippet = "🚧" * 24 + " DESTINOS NACIONAIS MAIS BUSCADOS MASSE"
    assert_rows(errors_df, [("inbox/a.pdf", "ERRO DE PAGINA", "A.PDF", snippet, 1)])


def test_rejected_offer_gets_first_applicable_reason(spark):
    page = make_search_page("Kayak R$ 1")
    pages_by_reason = {
        "landing_page": "Pacotes de viagens\nKayak R$ 1",
        "no_airline": "Kayak R$ 1",
        "too_few_times": page.replace("09:10", "9h10"),
        "no_stop_type": page.replace("Direto", ""),
        "no_flight_date": page.replace("set.", "sep."),
        "no_search_date": page.replace("26/08", "32/08"),
        "excluded_seller": make_search_page("Sky Scanner R$ 1"),
    }
    captures = [
        make_capture(f"A_{reason}", text) for reason, text in pages_by_reason.items()
    ] + [make_capture("_no_route", page)]
    rejected_df = select_rejected_offers(
        parse_and_validate(make_df(spark, captures, CAPTURES_SCHEMA))
    )
    assert_rows(
        rejected_df.select("path", "reason"),
        [(row["path"], row["path"].split("_", 1)[1]) for row in captures],
    )


def test_custom_rules_override_default_names_and_phrases(spark):
    rules = Rules(
        sellers=["loja", "kayak"],
        airlines=["rec"],
        excluded_sellers=["KAYAK"],
        offers_end="fim",
    )
    captures_df = make_df(
        spark,
        [
            make_capture(
                "A.pdf", make_search_page("Kayak R$ 1", "Loja R$ 2", "Fim", "Loja R$ 3")
            )
        ],
        CAPTURES_SCHEMA,
    )
    assert_rows(
        ranked_offers(captures_df, rules).select("airline", "seller", "price_rank"),
        [("REC", "LOJA", 2)],
    )
    assert ranked_offers(
        captures_df, Rules(sellers=[], airlines=[], excluded_sellers=[])
    ).isEmpty()


def test_explicit_search_date_overrides_page_timestamp(spark):
    rows = [
        make_capture("A.pdf", make_search_page("Gol R$ 1"))
        | {"search_date": search_date}
        for search_date in (date(2025, 9, 9), None)
    ]
    offers_df = ranked_offers(
        make_df(spark, rows, table(CAPTURES_SCHEMA, search_date=DATE))
    )
    assert_rows(
        offers_df.select("search_date", "advance_days"),
        [(date(2025, 9, 9), 1), (date(2025, 8, 26), 15)],
    )


def test_large_capture_is_parsed_without_truncation(spark):
    n_offers = 20_000
    page = make_search_page(*(f"Kayak R$ {1 + i // 2}" for i in range(n_offers)))
    offers_df = ranked_offers(
        make_df(spark, [make_capture("A.pdf", page)], CAPTURES_SCHEMA)
    )
    assert_rows(
        offers_df.select("price", "price_rank"),
        [(1.0 + i // 2, 1 + i // 2 * 2) for i in range(n_offers)],
    )


def test_unknown_failure_pages_are_grouped_and_proposed_rules_match_exactly(spark):
    messages = {
        "sessão (web) terminou": "Sessão (web) terminou\nEntre de novo para continuar",
        "volte em 0 minutos?": "  Volte em {n}\xa0minutos?\nO serviço está em manutenção",
    }
    timestamp_line = HEADER.splitlines()[0]
    noise_lines = ["", "Esqueci a senha", "Tarifa sem reembolso"]
    expected_groups = {
        "A_blank.pdf": "(no_wording)",
        "A_sold_out.pdf": "(no_offers)",
        "_nameless.pdf": "(no_route)",
    }
    captures = [
        make_capture("A_blank.pdf", ""),
        make_capture("A_sold_out.pdf", HEADER),
        make_capture("_nameless.pdf", PAGE_1),
    ]
    for n in range(6):
        captures += [
            make_capture(f"A_ok{n}.pdf", f"{PAGE_1}\n{noise_lines[2]}"),
            make_capture(f"A_known{n}.pdf", ROBOT_CHECK),
        ]
        captures.append(
            make_capture(
                f"A_unstamped{n}.pdf", PAGE_1.replace("26/08/2025,", "Voos às")
            )
        )
        expected_groups[f"A_unstamped{n}.pdf"] = "(no_search_date)"
        for group_index, (group, message) in enumerate(messages.items()):
            name = f"A_new{group_index}{n}.pdf"
            captures.append(
                make_capture(
                    name,
                    f"{timestamp_line}\n{message.format(n=n)}\n{noise_lines[n % 3]}\nRef. {n}f3a",
                )
            )
            expected_groups[name] = group
    captures_df = make_df(spark, captures, CAPTURES_SCHEMA)

    groups_df = failure_pages.group_by_line_templates(captures_df)
    assert_rows(
        groups_df.select("path", "page_group"),
        [(f"inbox/{name}", group) for name, group in expected_groups.items()],
    )

    proposals = collect_rows(
        failure_pages.summarize_proposed_rules(groups_df),
        "proposed_rule",
        "wording",
        "n_captures",
        "n_false_alarms",
    )
    assert [counts for _, _, *counts in proposals] == [[6, 0], [6, 0]]
    extended_rules = replace(
        DEFAULT_RULES,
        blocked_pages=BLOCKED_PAGE_RULES
        + tuple(PageRule(*row[:2]) for row in proposals),
    )
    matched_df = (
        capture_errors(captures_df, extended_rules)
        .where("error_code <> 'ERRO ANTIBOT'")
        .select("path", "error_code")
    )
    assert_rows(
        matched_df,
        [
            (f"inbox/{name}", group)
            for name, group in expected_groups.items()
            if "new" in name
        ],
    )


def test_rule_change_impact_reports_new_and_reassigned_offers(spark):
    pages = [
        make_search_page("Gol R$ 9", "Nova Loja R$ 5", "Rara R$ 7", "1 x R$ 1"),
        make_search_page("Gol R$ 9", "Nova Loja R$ 10", "1 x R$ 1"),
        make_search_page("Kayak", "parceira da Nova Loja", "R$ 3"),
    ]
    captures_df = make_df(
        spark,
        [
            *(make_capture("A.pdf", page) for page in pages),
            make_capture("unreadable.pdf"),
        ],
        CAPTURES_SCHEMA,
    )
    proposed_rules = DEFAULT_RULES.with_more_sellers(["Nova Loja", "GOL", " "])
    assert set(proposed_rules.sellers) - set(DEFAULT_RULES.sellers) == {"novaloja"}
    expected = [
        ("GOL", 2, 2, 0, 0, 2, 1),
        ("KAYAK", 1, 0, 0, 1, 1, 0),
        ("NOVALOJA", 0, 3, 3, 0, 0, 2),
    ]
    assert_rows(
        trials.rule_change_impact(captures_df, DEFAULT_RULES, proposed_rules), expected
    )


def test_seller_suggestions_reject_baggage_fees_and_accept_short_and_long_names(spark):
    lines = [
        "Gol R$ 700",
        "Mala despachada R$ 120",
        "Voe R$ 650",
        "Agência de Viagens do Litoral Sul",
        "R$ 900",
    ]
    captures_df = make_df(
        spark,
        [make_capture(f"A_{i}.pdf", make_search_page(*lines)) for i in range(3)],
        CAPTURES_SCHEMA,
    )
    assert trials.collect_plausible_sellers(captures_df, DEFAULT_RULES) == [
        "agênciadeviagensdolitoralsul",
        "voe",
    ]
    rejected_df = trials.suggest_sellers(captures_df, DEFAULT_RULES).where(
        "NOT plausible"
    )
    assert_rows(rejected_df, [("maladespachada", 3, 3, 0, False)])
