"""Five-stage pipeline from raw documents to packed training sequences. See `farewatch.llm.stages` for details."""

from pyspark.sql import DataFrame, SparkSession

from farewatch.llm import stages
from farewatch.sources.tables import table_path
from farewatch.sources.workspace import scratch_space, new_work_folder, write_and_read

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_and_read(
                stage(spark, docs, sf_dir), new_work_folder(spark, name)
            )
    return docs
