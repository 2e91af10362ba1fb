"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
All but the last return the `documents` schema, with `n_chars` recomputed and extra columns
dropped. Null ids, languages and sources pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tastemesh.llm.columns import WORD_PATTERN
from tastemesh.llm.jaccard_join import drop_near_duplicates
from tastemesh.llm.line_dedup import dedup_lines
from tastemesh.llm.quality import apply_quality_rules
from tastemesh.llm.queries import packing_manifest, read_corpus_table
from tastemesh.llm.secret_scan import redact_secrets
from tastemesh.plans.staging import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are null, too short, repetitive or lost too much text."""
    return _documents(apply_quality_rules(docs).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence.

    Documents that lose every line are dropped; those that were already empty or null are kept.
    """
    return _documents(
        dedup_lines(docs).filter(
            (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents match at 80% Jaccard similarity on five-word shingles. Texts without words are always kept.
    """
    return _documents(drop_near_duplicates(docs, width=5, percent=80))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped."""
    return _documents(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and then deleting its scratch tables."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        length("text").cast("bigint").alias("n_chars"),
    )
