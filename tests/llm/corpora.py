"""Small test corpora and helpers. All texts are synthetic, generated from the syllables of invented languages."""

import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er an ing ou wh st ly ed ea".split(),
    "de": "sch ung ei ver keit pf ü ö tz ge".split(),
    "fr": "eau ier oi è é ç aux elle que ai".split(),
}
# Synthetic texts that are empty, blank or non-alphabetic, or contain unusual characters and tokenizer special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "12 345 !!!",
    "x",
    "  Two  spaces ▁and▁▁marks   ",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|startoftext|>",
    "ÉCOLE e\u0301cole \u0301x İstanbul ΟΔΟΣ ﬁn it's",
    "日本語のテキスト 🙂🙂 \U0010ffff",
    "nul\x00byte\u00a0no\u2028break\x1cand\x85more\r\n",
    " " * 70 + "indented" + "=" * 70,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row id path tokens score predicted statistics lang_pred words n_tokens n_bytes epoch rest range spans version "
    "n_removed digest size shingles cell vector group copies pool start length offset kept n_links component_id "
    "number count base_score rank _salt _right_0 a.b item terms before weight n_words n_features place takes_part "
    "draw starts ends cues"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1) + "ly"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(split_words(text)))


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return rows.select("*", *extra_columns, expr("map(1, 2) AS unhashable"))


def write_table(folder: Path, name: str, rows: Iterable[tuple], schema: str) -> str:
    pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def checksum(doc_id: int | str) -> int:
    return zlib.crc32(str(doc_id).encode())


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.create_function("crc32", checksum, ["VARCHAR"], "BIGINT")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert actual_df.columns == expected.schema.names
    assert_rows(actual_df, collect_rows(expected))


def find_connected_components(
    items: Mapping[int, Hashable], are_linked: Callable
) -> list[tuple[int, int, int]]:
    """Return (ID, degree, smallest ID in the component) for each item, using union-find over all pairs."""
    parents = {key: key for key in items}
    degrees = Counter()

    def find_root(key: int) -> int:
        while parents[key] != key:
            key = parents[key]
        return key

    for a, b in combinations(items, 2):
        if are_linked(items[a], items[b]):
            degrees.update((a, b))
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    return [(key, degrees[key], find_root(key)) for key in items]
