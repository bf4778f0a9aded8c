"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
only the `documents` columns, so extra input columns are dropped regardless of name. Empty input returns empty
output, and texts are never truncated. See the operators' docstrings for tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, struct, when

from farewatch.llm.defaults import default_mixture_levels, pack_with_defaults
from farewatch.llm.jaccard_join import group_similar_documents
from farewatch.llm.language_id import fit_language_model, identify_languages
from farewatch.llm.line_dedup import remove_repeated_lines
from farewatch.llm.mixing import MixtureConfig, mix_sources, word_count
from farewatch.llm.texts import WORD_PATTERN
from farewatch.operators.skew import LookupTable
from farewatch.sources.tables import repartition_small_scan

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SHARE = 0.4
MIN_FAMILIARITY = 0.5
MIN_RETAINED_SHARE = 0.2
MIXTURE_BUDGET_SHARE = 0.8


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one language accounts for at least 40% of the words, and set `lang` to that language.

    The model is trained on rows that have a `lang` and applied to all rows. Texts that are null, empty or have no
    letters are dropped, as are gibberish and unknown scripts, which have less than half the usual share of known
    n-grams. If no row has a language, every row is dropped. Duplicate rows get the same result.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    predictions_df = identify_languages(
        repartition_small_scan(docs, "doc_id"), fit_language_model(docs)
    )
    confident_df = predictions_df.where(
        (col("score") >= MIN_LANGUAGE_SHARE) & (col("familiarity") >= MIN_FAMILIARITY)
    )
    return confident_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, then drop documents left with no words or under 20% of their bytes.

    The first occurrence of each window is kept. A small remainder is the edited part of a near-duplicate, which the
    next stage could no longer match to its original. `n_chars` is recomputed for modified texts. Unmodified documents
    are always kept, including null texts, empty texts and duplicate rows.
    """
    cleaned_df = remove_repeated_lines(
        docs.select(*DOCUMENT_COLUMNS, octet_length("text").alias("bytes_before"))
    )
    is_unchanged = col("n_removed") == 0
    has_enough_text = col("text").rlike(WORD_PATTERN) & (
        octet_length("text") >= MIN_RETAINED_SHARE * col("bytes_before")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        cleaned_df.where(is_unchanged | has_enough_text)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Texts with no words and rows with a null id never match and are kept. Rows sharing an id are deduplicated to one.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters_df = group_similar_documents(
        repartition_small_scan(docs, "doc_id"), shingle_words=5, threshold=0.8
    )
    duplicate_lookup = LookupTable(
        clusters_df.where("NOT kept OR n_rows > 1").select("doc_id", "kept"), ["doc_id"]
    )
    unique_df = duplicate_lookup.join(docs, "left_anti")
    if duplicate_lookup.table.where("kept").isEmpty():
        return unique_df
    deduplicated_df = (
        duplicate_lookup.join(docs)
        .where("kept")
        .groupBy("doc_id")
        .agg(F.max(struct(*DOCUMENT_COLUMNS)).alias("row"))
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words, matching the default mixture weights as closely as possible without upsampling.

    Texts with no words are dropped. A null language or source forms its own group, and duplicate rows are kept or
    dropped together.
    """
    mixture = MixtureConfig(
        default_mixture_levels(), share=MIXTURE_BUDGET_SHARE, max_epochs=1
    )
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), mixture, word_count()).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 2,048-token sequences and return the segments with their ids.

    A null text contributes only its end-of-text token.
    """
    return pack_with_defaults(docs)
