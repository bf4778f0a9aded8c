"""Extract page text from a folder of capture files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer

from farewatch.sources.captures import CaptureFolder, Decoder, pdf_pages


def decode_page_texts(
    spark: SparkSession, folder: str, decoder: Decoder = pdf_pages
) -> DataFrame:
    """Return one row per page of each capture directly in `folder`. An unreadable file yields one row with page 0."""
    source = CaptureFolder(spark, folder, decoder)
    captures = source.load(source.listing())
    pages_df = captures.select(
        "path", "file_name", posexplode_outer("pages").alias("index", "text")
    )
    return pages_df.select(
        "path",
        coalesce(col("index") + 1, lit(0)).alias("page_no"),
        "file_name",
        col("text").alias("page_text"),
        col("index").isNotNull().alias("readable"),
    )
