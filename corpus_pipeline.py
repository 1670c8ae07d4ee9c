"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept, and is written to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.llm.exact_duplicates import exact_duplicates
from dimstack.llm.near_duplicates import near_groups
from dimstack.llm.packing import pack_documents
from dimstack.llm.quality import clean_documents
from dimstack.llm.queries import vocabulary_file
from dimstack.llm.secrets import redact_documents
from dimstack.llm.tables import documents, kept_rows, row_key, stored


def keep_clean_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk documents, and junk lines of the others."""
    return clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return kept_rows(docs, exact_duplicates(docs).select(row_key(F.col("digest")).alias("row_key"), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return kept_rows(docs, near_groups(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials; no document is dropped."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_clean_text),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
