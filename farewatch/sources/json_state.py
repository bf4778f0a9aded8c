"""Parallel readers for state files that consist of one large JSON object of strings or string arrays.

Spark's JSON reader would load such a file as a single record in one task. The text reader can instead split it after
every string that is followed by a comma, with or without line breaks. Restoring the enclosing brackets turns each
chunk into a small object with the same schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    from_json,
    try_parse_json,
    when,
)

_STRING_END_DELIMITER = '",'
_OBJECT_START_PATTERN = r"\A\s*+\{"
_OBJECT_END_PATTERN = r'\A(?!\s*+[\]}])(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+\z'


def read_entries(spark: SparkSession, location: str) -> DataFrame:
    """Read a JSON object of strings as (key, value) rows. A malformed file fails the job."""
    return _explode_entries(_read_object_chunks(spark, location, "{", "}"), "string")


def read_list_values(spark: SparkSession, location: str) -> DataFrame:
    """Read a JSON object of string arrays as one `value` row per element. A malformed file fails the job."""
    entries_df = _explode_entries(
        _read_object_chunks(spark, location, '{"":[', "]}"), "array<string>"
    )
    return entries_df.select(explode("value").alias("value"))


def _read_object_chunks(
    spark: SparkSession, location: str, prefix: str, suffix: str
) -> DataFrame:
    """Split the file into smaller JSON objects that together contain all of its data.

    A string that starts with a comma, or contains a quote followed by a comma, gets split and leaves an invalid chunk.
    File corruption does too. Only then is the file parsed as a whole, which distinguishes the two cases.
    """
    chunk = col("value")
    is_first = chunk.rlike(_OBJECT_START_PATTERN)
    is_last = chunk.rlike(_OBJECT_END_PATTERN)
    wrapped = concat(
        when(is_first, "").otherwise(prefix),
        chunk,
        when(is_last, "").otherwise(f'"{suffix}'),
    )
    chunks_df = spark.read.text(location, lineSep=_STRING_END_DELIMITER)
    counts = chunks_df.agg(
        count_if(is_first),
        count_if(is_last),
        count_if(try_parse_json(wrapped).isNull()),
    ).first()
    if tuple(counts) == (1, 1, 0):
        return chunks_df.select(wrapped.alias("value"))
    return spark.read.text(location, wholetext=True)


def _explode_entries(objects_df: DataFrame, value_type: str) -> DataFrame:
    return objects_df.select(
        explode(from_json("value", f"map<string,{value_type}>", {"mode": "FAILFAST"}))
    )
