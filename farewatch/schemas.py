"""Schemas of the tables exchanged between jobs, and the column headers used in shared files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def only(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


OFFER = table(
    file_name=TEXT,
    airline=TEXT,
    time_1=TEXT,
    time_2=TEXT,
    time_3=TEXT,
    stop_type=TEXT,
    flight_date=DATE,
    search_date=DATE,
    seller=TEXT,
    price=DOUBLE,
    route=TEXT,
    advance_days=LONG,
    price_rank=LONG,
)
ERROR = table(file_name=TEXT, error_code=TEXT, snippet=TEXT, page_no=LONG)
LISTING_SCHEMA = table(path=TEXT, size_bytes=LONG, modified_at=INSTANT)

OFFER_COLUMNS = tuple(OFFER.names)
OFFER_TEXT_COLUMNS = tuple(field.name for field in OFFER if field.dataType == TEXT)

# Key columns for a search, a trip, and a seller's flight listing in the offer history.
SEARCH_KEY = ("run_id", "file_name")
TRIP = ("route", "flight_date")
FLIGHT_LISTING_KEY = (*TRIP, "airline", "time_2", "seller")

CAPTURES_SCHEMA = table(
    path=TEXT,
    file_name=TEXT,
    size_bytes=LONG,
    modified_at=INSTANT,
    pages=ArrayType(TEXT),
    decode_error=TEXT,
)
RAW_FILES_SCHEMA = table(LISTING_SCHEMA, content=BinaryType())
SELLER_NAMES_SCHEMA = table(seller=TEXT, airline_priority=IntegerType())
FILE_LEDGER_SCHEMA = table(path=TEXT, signature=TEXT, run_id=TEXT)
ID_LEDGER_SCHEMA = table(file_id=TEXT)
OFFER_HISTORY_SCHEMA = table(table(row_id=LONG, run_id=TEXT), OFFER)
ERROR_HISTORY_SCHEMA = table(ERROR, run_id=TEXT)
UPLOAD_MANIFEST_SCHEMA = table(
    file_id=TEXT,
    name=TEXT,
    created_at=INSTANT,
    parents=ArrayType(TEXT),
    trashed=BooleanType(),
    mime_type=TEXT,
)
REMOTE_TREE_SCHEMA = table(path=TEXT, entry_type=TEXT, size_bytes=LONG)
REPORT_CELL_COLUMNS = (
    "file_name",
    "airline",
    "time_1",
    "time_2",
    "time_3",
    "stop_type",
    "flight_date",
    "search_stamp",
    "seller",
    "price",
    "fee",
    "seats",
    "checked_at",
    "note",
)
REPORT_ROWS_SCHEMA = table(
    row_id=LONG, source_file=TEXT, **dict.fromkeys(REPORT_CELL_COLUMNS, TEXT)
)

# Portuguese column headers used in run files, published tables and spreadsheets.
OFFER_HEADERS = {
    "file_name": "Nome do Arquivo",
    "airline": "Companhia Aérea",
    "time_1": "Horário1",
    "time_2": "Horário2",
    "time_3": "Horário3",
    "stop_type": "Tipo de Voo",
    "flight_date": "Data do Voo",
    "search_date": "Data/Hora da Busca",
    "seller": "Agência/Companhia",
    "price": "Preço",
    "route": "TRECHO",
    "advance_days": "ADVP",
    "price_rank": "Ranking",
}
ERROR_HEADERS = {
    "file_name": "Nome do Arquivo",
    "error_code": "Erro",
    "snippet": "Trecho",
    "page_no": "Pagina",
    "in_both": "EM_AMBAS",
}
HEADERS = {
    **OFFER_HEADERS,
    **ERROR_HEADERS,
    "time_4": "Horário4",
    "note": "Observação",
    "source_file": "__source_file__",
    "source_path": "__source_path__",
}
