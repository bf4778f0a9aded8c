"""Default settings shared by the built-in queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32

from farewatch.functions.columns import first_matching_case
from farewatch.llm.mixing import MixtureLevel
from farewatch.llm.packing import pack_documents
from farewatch.llm.subwords import JsonTokenizer, resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Default data mixture: the sources in each curated domain (all others count as web), and the domain and language
# weights. Sources within the same domain and language are weighted equally.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.05


def default_mixture_levels() -> list[MixtureLevel]:
    """Return the domain, language and source levels of the mixture, with the default weights."""
    domain_cases = (
        (col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return [
        MixtureLevel(
            first_matching_case(domain_cases).otherwise("web"), DOMAIN_WEIGHTS
        ),
        MixtureLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(col("source")),
    ]


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens (EOS id 1), with a CRC32 of each segment's token ids."""
    tokenizer = JsonTokenizer(resolve_tokenizer_path(WORD_TOKENIZER), wordwise=True)
    segments = pack_documents(docs, tokenizer, end_id=1, window=2048).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
