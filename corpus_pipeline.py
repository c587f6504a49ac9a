"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the documents, labels and
benchmark Parquet tables. Every stage except the last filters rows and leaves columns unchanged.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillstream.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    tokenizing,
)
from tillstream.llm.queries import quality_model, read_table
from tillstream.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a classifier score below 0.7, including null and empty texts."""
    return quality.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the first."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, plus rows with a null ID.

    Documents are linked when their five-word shingle sets are at least 80% similar.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item.

    The whole document is dropped because the surrounding text may contain the answer.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark, max_coverage=0.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into chunks and assign the chunks to sequences.

    Use ``packing.sequences`` to concatenate the chunks.
    """
    return packing.pack(tokenizing.tokenize_into_chunks(docs)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, storing each result in ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
