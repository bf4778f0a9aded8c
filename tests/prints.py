"""Test helpers that build synthetic search pages and run files."""

import io
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 9, 1, 12, tzinfo=timezone.utc)

HEADER = """26/08/2025, 14:05 Resultados
Ida qua., 10 de set. de 2025
LATAM
06:00 GRU 09:10 REC Direto
Verificando preços e disponibilidade 23:59
"""
ROBOT_CHECK = "Skyscanner Você é uma pessoa ou um robô?"


def make_search_page(*offer_lines: str) -> str:
    """Build a valid first page containing the given offer lines."""
    return HEADER + "\n".join(offer_lines)


def make_capture(
    file_name: str, *pages: str | None, minutes: float = 0, size: int = 100
) -> dict:
    """Build a row of the captures table."""
    modified_at = NOON + timedelta(minutes=minutes)
    return {
        "path": f"inbox/{file_name}",
        "file_name": file_name,
        "size_bytes": size,
        "modified_at": modified_at,
        "pages": pages,
    }


def make_upload(
    file_id: str, name: str, minutes: float = 0, **overrides: object
) -> dict:
    """Build an upload manifest row, defaulting to a non-trashed PDF in the 'prints' folder."""
    row = {
        "file_id": file_id,
        "name": name,
        "created_at": NOON + timedelta(minutes=minutes),
        "parents": ["prints"],
    }
    return row | {"trashed": False, "mime_type": "application/pdf"} | overrides


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame with the given schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def parquet_bytes(columns: Mapping[str, object], **options: object) -> bytes:
    """Serialize the given columns to Parquet and return the bytes."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(dict(columns)), buffer, **options)
    return buffer.getvalue()


def write_files(directory: Path, files: Mapping[str, bytes | str]) -> str:
    """Write the files to a directory and return its path as a string."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_paths_recursively(directory: Path) -> set[Path]:
    """Return all files and subdirectories under a directory, recursively."""
    return set(directory.rglob("*"))
