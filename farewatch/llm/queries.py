"""Predefined corpus queries over the `documents`, `labels`, `benchmark` and `embeddings` tables in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, lit, transform

from farewatch.llm.defaults import (
    PIECE_MODEL,
    default_mixture_levels,
    pack_with_defaults,
)
from farewatch.llm.jaccard_join import group_similar_documents
from farewatch.llm.language_id import fit_language_model, identify_languages
from farewatch.llm.language_model import (
    encode_texts,
    fit_attention_model,
    score_with_baseline,
)
from farewatch.llm.lexical_search import Bm25, rank_documents
from farewatch.llm.line_dedup import remove_repeated_lines
from farewatch.llm.mixing import MixtureConfig, mix_sources, word_count
from farewatch.llm.quality import fit_quality_model, score_quality, with_statistics
from farewatch.llm.resampling import (
    HashedNgramFeatures,
    sample_by_weight,
    fit_importance_model,
    with_importance_weights,
)
from farewatch.llm.subwords import resolve_tokenizer_path
from farewatch.llm.token_counts import count_tokens
from farewatch.llm.toxicity import (
    fit_toxicity_model,
    infer_spans,
    sample_labelled_texts,
    tag_toxic_spans,
)
from farewatch.llm.vector_dedup import group_similar_vectors
from farewatch.llm.vector_search import search_top_k
from farewatch.llm.vectors import is_finite
from farewatch.llm.word_counts import count_words
from farewatch.sources.tables import repartition_small_scan, table_path
from farewatch.sources.workspace import materialize


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on four of five folds."""
    features_df = with_statistics(_read_documents(spark, tables_dir)).select(
        "doc_id", "statistics"
    )
    features_df = materialize(features_df, "statistics").withColumn(
        "held_out", _in_fold(0, 5)
    )
    labels = _read(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(
        features_df.where("NOT held_out").join(labels, "doc_id"), "quality"
    )
    return score_quality(features_df, model, threshold=0.3).select(
        "doc_id", "held_out", "score", "predicted"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with the default weights, upsampling small leaves for up to four epochs."""
    mixed = mix_sources(
        _read_documents(spark, tables_dir),
        MixtureConfig(default_mixture_levels(), max_epochs=4),
        word_count(),
    )
    return mixed.select(
        "doc_id",
        "epoch",
        default_mixture_levels()[0].key.alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of every document piece in packed training sequences of 2,048 tokens."""
    return pack_with_defaults(_read(spark, tables_dir, "documents")).drop("token_ids")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of every 50th embedding, after quantizing to steps of 1/256."""
    finite_df = _read(spark, tables_dir, "embeddings").where(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = finite_df.select("vec_id", quantized.alias("embedding"))
    return search_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's dominant language and its fraction of the words, training on two of three folds."""
    model = fit_language_model(
        _read(spark, tables_dir, "documents").where(~_in_fold(1, 3))
    )
    predictions = identify_languages(
        _read_documents(spark, tables_dir).select("doc_id", "text"), model
    )
    return predictions.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        _read_documents(spark, tables_dir).select("doc_id", "text"),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > 4096).alias("over_limit")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under attention and unigram models trained on six of seven folds."""
    docs = _read_documents(spark, tables_dir).select("doc_id", "text")
    counts = count_words(docs.where(~_in_fold(2, 7)))
    encoded = encode_texts(docs, counts, resolve_tokenizer_path(PIECE_MODEL))
    model = fit_attention_model(
        encoded.where(~_in_fold(2, 7)), counts, resolve_tokenizer_path(PIECE_MODEL)
    )
    scored = score_with_baseline(encoded, model, counts)
    held_out = _in_fold(2, 7).alias("held_out")
    train_tokens = lit(counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity >= 0.98 and flag one to keep per cluster."""
    return group_similar_vectors(
        _read(spark, tables_dir, "embeddings"), threshold=0.98, within="label"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 over four-word shingles."""
    groups = group_similar_documents(
        _read_documents(spark, tables_dir), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that occur earlier in the corpus."""
    return remove_repeated_lines(
        _read_documents(spark, tables_dir).select("doc_id", "text"), window=3
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for each benchmark item, to help detect benchmark contamination."""
    docs = _read_documents(spark, tables_dir)
    benchmark = _read(spark, tables_dir, "benchmark")
    return rank_documents(
        docs, benchmark, k=10, formula=Bm25(k1_tenths=8, b_percent=75)
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark and rank a 10% sample of documents with at least 20 words."""
    docs = _read_documents(spark, tables_dir).select("doc_id", "text")
    model = fit_importance_model(
        docs,
        _read(spark, tables_dir, "benchmark"),
        HashedNgramFeatures(longest_run=1, buckets=10_000),
    )
    weighted = with_importance_weights(docs, model).drop("text")
    sampled = sample_by_weight(
        weighted, share=0.1, eligible=col("n_words") >= 20, seed=2024
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, training on four of five folds."""
    labels = _read(spark, tables_dir, "labels").where(~_in_fold(0, 5))
    model = fit_toxicity_model(
        infer_spans(
            sample_labelled_texts(
                _read(spark, tables_dir, "documents"), labels, "toxic"
            )
        )
    )
    tagged = tag_toxic_spans(
        _read_documents(spark, tables_dir).select("doc_id", "text"),
        model,
        threshold=0.5,
    )
    return tagged.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted", "spans"
    )


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_scan(_read(spark, tables_dir, "documents"), "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC32 of its id. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
