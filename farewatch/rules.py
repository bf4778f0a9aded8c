"""Extraction rules for printed search pages. All lists, phrases and window sizes are configurable."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

LOCAL_ZONE = "America/Sao_Paulo"

# Routes to publish, each as concatenated origin and destination airport codes.
MONITORED_ROUTES = tuple(
    "BELGRU BSBGRU CGHGIG CGHREC FORGRU GIGCGH GRUMCZ GRUREC GRUSSA RECGRU SAOMCZ".split()
)

# Airline names in priority order: if a page mentions several, the first in this list is the flight's airline.
AIRLINES = tuple(
    """gol latam azul voepass jetsmart airfrance unitedairlines iberia lufthansa aeromexico aircanada
    americanairlines tap""".split()
)

# Names of travel agencies and search sites, in alphabetical order.
AGENCIES = tuple(
    """123milhas agoda airbnb ancoradouro booking.com capoviagens cestarollitravel confianca cvc decolar esferatur
    expedia flipmilhas flytourgapnet googleflights gotogate hoteis.com hurb kayak kissandfly kiwi.com maxmilhas
    momondo mrsmrssmith mytrip passagenspromo primetour queensberryviagens rexturadvance sakuratur skyscanner
    submarinoviagens trendoperadora traveloka trip.com viajanet visualturismo vrbo zarpo zupper""".split()
)

# Error codes written to the error log.
WRONG_PAGE = "ERRO DE PAGINA"
ROBOT_CHECK = "ERRO ANTIBOT"
HOME_PAGE = "ERROPAGINAINICIAL"
PACKAGES_PAGE = "ERROPAGINADECOLAR"
UNREADABLE = "ERRO DE LEITURA"


class PageRule(NamedTuple):
    """A Java regex, matched case-insensitively against the first page, and the error code for a match."""

    pattern: str
    code: str


# Patterns for pages shown instead of search results. Within each list, the first matching rule applies.
BLOCKED_PAGE_RULES = (
    PageRule(r"as melhores ofertas e promoções", WRONG_PAGE),
    PageRule(r"destinos nacionais mais buscados", WRONG_PAGE),
    PageRule(r"encaminhando para o website soli", WRONG_PAGE),
    PageRule(r"passagens aéreas em promoção\s*\|\s*l", WRONG_PAGE),
    PageRule(r"skyscanner\s+você\s+é\s+uma\s+pessoa\s+ou", ROBOT_CHECK),
)
LANDING_PAGE_RULES = (
    PageRule(r"passagens aéreas.*hotéis.*aluguel de carros", HOME_PAGE),
    PageRule(r"pacotes de viagens", PACKAGES_PAGE),
)

MAX_SELLER_NAMES = 50_000


def collect_seller_names(seller_names: DataFrame) -> list[Row]:
    """Collect a (seller, airline_priority) table to the driver.

    The table is manually maintained config that does not grow with the data. Its size is checked because
    it is embedded in query plans.
    """
    rows = (
        seller_names.select("seller", "airline_priority")
        .limit(MAX_SELLER_NAMES + 1)
        .collect()
    )
    if len(rows) > MAX_SELLER_NAMES:
        raise ValueError(f"A seller list may hold at most {MAX_SELLER_NAMES} names")
    return rows


@dataclass(frozen=True)
class Rules:
    """Extraction settings. Names and phrases are lowercase; seller names contain no whitespace."""

    sellers: tuple[str, ...] = AIRLINES + AGENCIES
    airlines: tuple[str, ...] = AIRLINES
    excluded_sellers: tuple[str, ...] = ("skyscanner",)
    blocked_pages: tuple[PageRule, ...] = BLOCKED_PAGE_RULES
    landing_pages: tuple[PageRule, ...] = LANDING_PAGE_RULES
    header_end: str = "verificando preços e disponibilidade"
    offers_end: str = "complemente sua viagem"
    stamp_lines: int = 10
    stop_window: int = 200
    snippet_margin: int = 25

    def __post_init__(self) -> None:
        for name in (
            "sellers",
            "airlines",
            "excluded_sellers",
            "blocked_pages",
            "landing_pages",
        ):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def with_more_sellers(self, names: Iterable[str]) -> "Rules":
        """Return a copy with additional sellers, lowercasing their names and removing whitespace."""
        normalized = ("".join(name.lower().split()) for name in names)
        return replace(
            self,
            sellers=tuple(dict.fromkeys([*self.sellers, *filter(None, normalized)])),
        )

    def with_sellers(self, seller_names: DataFrame) -> "Rules":
        """Return a copy with sellers and airlines replaced by those in a (seller, airline_priority) table."""
        rows = [row for row in collect_seller_names(seller_names) if row.seller]
        airlines = sorted(
            (row.airline_priority, row.seller)
            for row in rows
            if row.airline_priority is not None
        )
        return replace(
            self,
            sellers=tuple(sorted({row.seller for row in rows})),
            airlines=tuple(name for _, name in airlines),
        )


DEFAULT_RULES = Rules()
