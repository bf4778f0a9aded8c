"""Small input tables of edge-case rows, skewed so that one hot key holds about a third of each table.

All data is synthetic, including the deliberately garbled page texts.
"""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from farewatch.schemas import HEADERS, OFFER, OFFER_COLUMNS
from farewatch.sources.tables import TABLE_SCHEMAS
from tests.prints import ROBOT_CHECK, make_arrow_table, parquet_bytes

CUTOFF = datetime(2025, 8, 26, 17, tzinfo=timezone.utc)
RUN_IDS = [
    "2025-08-26_14-00-00",
    "2025-08-26_14-09-59",
    "2025-08-27_02-00-00",
    "2025-12-11_08-00-00",
]
EDGE_CASE_RUN_IDS = [
    "2027-01-01_00-00-00",
    "2025-02-30_10-00-00",
    "2025-08-26_24-00-00",
    "2025-8-26_14-00-00",
    "manual",
    "",
]
SELLERS = {
    "gol": 1,
    "azul": 2,
    "tap": 2,
    "azultur": None,
    "trip.com": None,
    "mytrip": None,
    "123voos": None,
}
SELLERS |= {"skyscanner": None, "Upper": None, "two words": 3, "": 0, "a+b": None}

TIMESTAMP_TEXTS = ["26/08/2025, 14:05"] * 9 + [
    "31/02/2025, 10:00",
    "26/08/2025 14:05",
    "26/08/2025,\xa014:05",
    "01/01/0000,00:00",
]
OUTBOUND = ["Ida qua., 10 de set. de 2025"] * 6 + [
    "Partida\n5\xa0de\xa0MARÇO de 2026",
    "Ida 1 de jan de 2025",
]
OUTBOUND += [
    "Ida 31 de fev. de 2026",
    "Ida 5 de xyz de 2026",
    "Ida 1 adulto 5 de mar. de 2026",
]
LEGS = ["06:00 GRU 09:10 REC Direto"] * 5 + [
    "06:00 2\xa0paradas 99:99",
    "06:00 09:10 escala",
    "é06:00 09:10 direto",
]
LEGS += [
    "06:00 09:10 indireto 01 ESCALA",
    "06:00 09:10" + "🌱" * 188 + "direto",
    "06:00 09:10" + "🌱" * 189 + "direto",
]
FAILURE_PAGES = [
    ROBOT_CHECK,
    "🚧" * 30 + "AS MELHORES OFERTAS E PROMOÇÕES\n" + "🚧" * 30,
    "Passagens aéreas em promoção\n|\xa0L",
]
FAILURE_PAGES += [
    "Pacotes de Viagens",
    "Passagens aéreas\rHotéis Aluguel de carros",
    "Passagens aéreas\nHotéis Aluguel de carros",
]
WORDS = [
    "Gol",
    "Azul Tur",
    "AZUL",
    "MyTrip.com",
    "tripxcom",
    "123 Voos",
    "Skyscanner",
    "Upper",
    "A + B",
    "etapa",
    "Nova",
]
WORDS += [
    "R$ 1.234,56",
    "R$450",
    "R$\xa0450",
    "R$ 12.50",
    "R$ 0",
    "R$ ,5",
    "R$ 9,9,9",
    "R$ --",
    "r$ 10",
    "R$ 8",
    "99",
    "7",
]
SEPARATORS = ["\n"] * 8 + [
    " ",
    " ",
    "\r\n",
    "\n \t\xa0\n",
    "\u2028",
    "\x0b",
    "\x1c",
    "\x85",
    "\u3000\n",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate all input tables and write each one as a Parquet file."""
    rng = Random(seed)
    captures = _make_captures(rng)
    file_names = [row["file_name"] for row in captures]
    data_files, remote_tree = _make_data_folder_listings(rng)
    tables = {
        "captures": captures,
        "seller_names": [
            {"seller": seller, "airline_priority": priority}
            for seller, priority in SELLERS.items()
        ],
        "file_ledger": _make_file_ledger(rng, captures),
        "offer_history": make_edge_case_offers(rng, 1500),
        "error_history": _errors(rng),
        "upload_manifest": _make_manifest(rng, file_names),
        "id_ledger": [{"file_id": f"id{i}"} for i in range(0, 400, 2)],
        "data_files": data_files,
        "remote_tree": remote_tree,
        "report_rows": _make_report_rows(rng),
        "capture_files": _make_capture_files(rng, captures),
    }
    for file in data_files:
        file["content"] = (
            _make_csv_file(rng) if file["path"].endswith("Csv") else _make_run_file(rng)
        )
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def make_edge_case_offers(rng: Random, count: int) -> list[dict]:
    """Generate offers with duplicates, nulls, blanks and non-finite prices; about a third belong to one search."""
    rows = []
    for row_id in rng.sample(range(10 * count), count):
        search_date = date(2025, 11, 12) + timedelta(
            rng.choice([0, 1, 2, 7, 8, 9, 14, 20])
        )
        advance_days = rng.choice([-1, 0, 1, 7, 30, 31, 45])
        route = rng.choice(
            ["GRUREC", "GRUREC", "RECGRU", "grurec", "GRUGRU", "GRUREC\n", "POACWB", ""]
        )
        row = {
            "run_id": rng.choice(RUN_IDS * 3 + EDGE_CASE_RUN_IDS),
            "file_name": rng.choice(
                [f"{route}_{rng.randrange(4)}.PDF", "GRUREC_ROBO.PDF", "ÓTIMO.PDF", ""]
            ),
            "airline": rng.choice(["GOL", "GOL", "gol", "AZUL", "\xa0 "]),
            "time_1": rng.choice(["10:00", "11:00"]),
            "time_2": rng.choice(["06:00", "06:00", "07:00"]),
            "time_3": rng.choice(
                ["09:10", "09:10", " 09:10 ", 'a "b",\r\nc\\', "\r", "#"]
            ),
            "stop_type": rng.choice(["DIRETO", "DIRETO", "1 ESCALAS", ""]),
            "flight_date": search_date + timedelta(advance_days),
            "search_date": search_date,
            "seller": rng.choice(
                ["GOL", "AZUL", "MYTRIP", "mytrip", "TRIP.COM", "ÁGUIA", "🌱", "～", ""]
            ),
            "price": rng.choice(
                [100.0, 100.0, 120.5, 500.0, rng.randrange(8000, 20000) / 100]
            ),
            "route": route,
            "advance_days": rng.choice([advance_days] * 9 + [3]),
            "price_rank": rng.randrange(1, 5),
        }
        if rng.random() < 1 / 3:
            row |= {
                "run_id": RUN_IDS[0],
                "file_name": "GRUREC_ROBO.PDF",
                "route": "GRUREC",
                "search_date": date(2025, 11, 19),
            }
        if rng.random() < 0.1:
            row["price"] = rng.choice(
                [0.0, -5.0, 20.0, 1e7, float("nan"), float("inf"), float("-inf")]
            )
        row = {
            name: None if name != "run_id" and rng.random() < 0.03 else value
            for name, value in row.items()
        }
        rows.append(
            (rng.choice(rows) if rows and rng.random() < 0.1 else row)
            | {"row_id": row_id}
        )
    return rows


def _make_captures(rng: Random) -> list[dict]:
    rows = []
    for i in range(300):
        header_lines = [
            rng.choice(TIMESTAMP_TEXTS),
            rng.choice(OUTBOUND),
            rng.choice(["Azul e Tap", "Angola", "two words", "?"]),
        ]
        header_lines += [rng.choice(LEGS), "Verificando preços e disponibilidade 23:59"]
        header_lines += rng.sample(FAILURE_PAGES, rng.choice([0, 0, 0, 0, 1, 2]))
        pages = [
            "\n".join(header_lines) + "\n" + _make_garbled_text(rng),
            *(_make_garbled_text(rng) for _ in range(rng.randrange(3))),
        ]
        pages += rng.choice(
            [[], [None, "5"], ["x COMPLEMENTE SUA VIAGEM Gol R$ 1", "Gol R$ 2"]]
        )
        if i % 3 == 0 and rows:
            pages = rows[0]["pages"]
        if i % 10 == 1:
            pages = rng.choice(
                [
                    None,
                    [],
                    [None],
                    ["", ""],
                    [None, "a"],
                    ["", "a"],
                    ["a", ""],
                    ["a"],
                    ["\n" * 11],
                ]
            )
        prefix = rng.choice(
            [
                "GRUREC_",
                "GRUREC_",
                "grurec-",
                "POACWB.",
                "_",
                ".",
                "\xa0_",
                "GRUREC (1) 50% +",
            ]
        )
        file_name = f"{prefix}{i // 2}.{'PDF' if i % 2 else 'pdf'}"
        modified_at = CUTOFF + timedelta(
            minutes=30 * rng.randrange(60), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        rows.append(
            {
                "path": f"inbox/{file_name}",
                "file_name": file_name,
                "size_bytes": i,
                "modified_at": modified_at,
                "pages": pages,
            }
        )
    return rows


def _make_garbled_text(rng: Random) -> str:
    return "".join(
        rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(rng.randrange(16))
    )


def _make_capture_files(rng: Random, captures: list[dict]) -> list[dict]:
    rows = []
    for capture in captures[:100]:
        text = "\f".join(page or "" for page in capture["pages"] or [])
        content = text.encode() + rng.choice([b""] * 9 + [b"\xff"])
        path = (
            rng.choice(["drop/"] * 8 + ["drop/old/", "dropped/"]) + capture["file_name"]
        )
        rows.append(
            capture | {"path": path, "size_bytes": len(content), "content": content}
        )
    return rows


def _make_file_ledger(rng: Random, captures: list[dict]) -> list[dict]:
    rows = []
    for capture in rng.choices(captures, k=200) + [captures[0]] * 100:
        current_signature = (
            f"{capture['size_bytes']}-{int(capture['modified_at'].timestamp())}"
        )
        path = rng.choice([capture["path"]] * 9 + ["inbox/gone.pdf"])
        signature = rng.choice([current_signature, current_signature, "1-1", "9-9"])
        rows.append(
            {
                "path": path,
                "signature": signature,
                "run_id": rng.choice(RUN_IDS * 2 + EDGE_CASE_RUN_IDS),
            }
        )
    return rows


def _errors(rng: Random) -> list[dict]:
    file_names = ["GRUREC_ROBO.PDF"] * 4 + [
        "GRUREC_1.PDF",
        "grurec_1.pdf",
        "GRUREC_20.PDF",
        "GRUREC_31.PDF",
        "LOST",
        "",
        None,
    ]
    return [
        {
            "file_name": rng.choice(file_names),
            "error_code": rng.choice(
                ["ERRO ANTIBOT", "erro antibot", "ERRO DE PAGINA", None]
            ),
            "snippet": rng.choice(["", None, ' "A",\nB ']),
            "page_no": rng.choice([1, 1, None]),
            "run_id": rng.choice([*RUN_IDS, *EDGE_CASE_RUN_IDS, "2025-01-01_00-00-00"]),
        }
        for _ in range(150)
    ]


def _make_manifest(rng: Random, file_names: list[str]) -> list[dict]:
    offset_seconds = [-1, 0, 0, 0.25, 599, 599.5, 600, 36_000, 50_000, 10**7]
    return [
        {
            "file_id": rng.choice([f"id{rng.randrange(250)}"] * 8 + ["ID2", "id1"]),
            "name": rng.choice(
                [
                    file_names[0],
                    rng.choice(file_names),
                    rng.choice(file_names).replace("_", ':"/'),
                ]
            ),
            "created_at": CUTOFF + timedelta(seconds=rng.choice(offset_seconds)),
            "parents": rng.choice(
                [["fld_capturas"]] * 9
                + [[None, "fld_capturas"], [None], ["other"], [], None]
            ),
            "trashed": rng.random() < 0.1,
            "mime_type": rng.choice(["application/pdf"] * 9 + ["APPLICATION/PDF"]),
        }
        for _ in range(500)
    ]


def _make_data_folder_listings(rng: Random) -> tuple[list[dict], list[dict]]:
    local_files, remote_entries = [], []
    for i in range(150):
        folder = rng.choice(["data/", "data/", "data/ofertas/", "Data/", "database/"])
        folder = "data/ALL_MERGED/" if i % 7 == 1 else folder
        suffix = rng.choice(
            [".parquet", ".parquet", ".PARQUET", ".Csv", ".pdf", "csv", ".pdf.tmp"]
        )
        path = f"{folder}{rng.choice(['OFERTAS_', ' ofertas', 'é'])}{i}{suffix}"
        size = 256 * (i % 9)
        if i % 5:
            modified_at = CUTOFF + timedelta(seconds=rng.choice([0, 0.999, 40_000]))
            local_files.append(
                {"path": path, "size_bytes": size, "modified_at": modified_at}
            )
        entry_type = rng.choice(["blob"] * 6 + ["tree", "BLOB"])
        remote_entries.append(
            {
                "path": path,
                "entry_type": entry_type,
                "size_bytes": rng.choice([size, size, 1, None]),
            }
        )
    return local_files, remote_entries


def _make_schema_drift_columns(rng: Random) -> dict[str, list]:
    offers = make_edge_case_offers(rng, rng.choice([0, 5, 20, 20]))
    column_names = rng.sample(OFFER_COLUMNS, rng.randrange(9, 14))
    return {name: [offer[name] for offer in offers] for name in column_names}


def _make_run_file(rng: Random) -> bytes:
    type_overrides = {
        "flight_date": pa.timestamp("us"),
        "search_date": pa.timestamp("us"),
    }
    type_overrides["price_rank"] = rng.choice([pa.int64(), pa.float64()])
    columns = {}
    for name, values in _make_schema_drift_columns(rng).items():
        array = pa.array(values, to_arrow_type(OFFER[name].dataType))
        columns[HEADERS[name]] = array.cast(type_overrides.get(name, array.type))
    if "TRECHO" in columns and rng.random() < 0.2:
        columns["Trecho"] = columns.pop("TRECHO")
    content = parquet_bytes(columns)
    return rng.choice([content] * 8 + [content[:-5], b""])


def _make_csv_file(rng: Random) -> bytes:
    columns = _make_schema_drift_columns(rng)
    buffer = io.StringIO()
    if "price" in columns:
        columns["price"] = [
            rng.choice(["10,5", " 7 ", "1e2", ""]) for _ in columns["price"]
        ]
    writer = csv.writer(buffer, delimiter=rng.choice(",;\t|"))
    writer.writerows([[HEADERS[name] for name in columns], [], *zip(*columns.values())])
    writer.writerow(rng.choice([[], ["", ""], ["", ""], [""] * 20]))
    return buffer.getvalue().encode(
        rng.choice(["utf-8", "utf-8", "utf-8-sig", "utf-16"])
    )


def _make_report_rows(rng: Random) -> list[dict]:
    values_by_column = {
        "file_name": ["GRUREC_1.pdf"] * 4
        + ["grurec_1.pdf", "recgru-2.pdf", "POACWB.3", "_4.pdf", "", None],
        "airline": ["Gol"] * 9 + [" azul ", "\xa0", None],
        "time_1": ["10:00"],
        "time_2": ["6", "-0", "+7,0", "9007199254740993"],
        "time_3": ["1", "1,5", " .5 ", "1e3", "2.", ""],
        "stop_type": ["direto"] * 9 + [""],
        "flight_date": ["10/09/2025"] * 9
        + ["31/02/2025", "2025-09-10", " 10/09/2025", "1/9/2025", "amanhã", None],
        "search_stamp": ["26/08/2025, 14:05"] * 6
        + ["em 09/03/2025, 02:30", "09/03/2025, 02:30", "26/08/2025, 24:00"],
        "seller": ["Gol", "mytrip", "SkyScanner", " skyscanner"],
        "price": [
            "100",
            "100,0",
            " 99.5 ",
            "120,25",
            "0",
            "80",
            "1.234,56",
            "5,",
            "-1",
            "7\n",
            None,
        ],
        "fee": ["1,5"] * 60 + ["1d"],
        "seats": [None, ""],
        "checked_at": [
            "2025-11-02 01:30:00",
            "2025-11-02",
            "2025-13-01",
            "2025-11-02T01:30:00",
            "pendente",
            None,
        ],
        "note": ["ok"] * 30 + ["06/09/2025"],
    }
    return [
        {"row_id": row_id, "source_file": "2025"}
        | {name: rng.choice(values) for name, values in values_by_column.items()}
        for row_id in range(400)
    ]
