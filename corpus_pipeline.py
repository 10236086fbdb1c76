"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that its predecessor kept and decides on all of them.
Every stage's result is written and read again, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.llm.decontamination import without_passages
from tripgrid.llm.packing import pack_table
from tripgrid.llm.secrets import redact
from tripgrid.llm.similar_texts import without_near_copies
from tripgrid.llm.tables import documents, stored
from tripgrid.llm.text_quality import clean_documents
from tripgrid.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop cluttered and abusive documents."""
    return clean_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    masked = redact(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return pack_table(docs)


STAGES = [
    ("quality classifier", keep_clean),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
