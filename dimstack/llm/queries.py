"""Each operator with production parameters over the whole corpus table of a
folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.llm import bpe, secrets
from dimstack.llm.exact_duplicates import exact_duplicates
from dimstack.llm.filter_audit import audit_filters
from dimstack.llm.licenses import license_scan
from dimstack.llm.near_duplicates import near_duplicates
from dimstack.llm.packing import pack_documents
from dimstack.llm.quality import rate_quality
from dimstack.llm.quality_classifier import score_quality
from dimstack.llm.tables import documents
from dimstack.llm.token_files import token_index, write_token_files
from dimstack.llm.toxicity import score_toxicity
from dimstack.session import scratch_path
from dimstack.sources.tables import read_table


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first quality measures and verdict of every document."""
    return rate_quality(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), width=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each text, and which one stays."""
    return exact_duplicates(documents(spark, folder)).withColumnRenamed("digest", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), vocabulary_file())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or grants."""
    return license_scan(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(documents(spark, folder), vocabulary_file())
    return bpe.decode_documents(encoded, vocabulary_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of known forms and all spans."""
    found = secrets.find_secrets(documents(spark, folder))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, secrets.KINDS[:3]), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """What compressed token files of all documents hold, read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, folder), vocabulary_file(), path)
    return token_index(spark, path)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to judge
    the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learned = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(documents(spark, folder), learned)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source in every order."""
    return audit_filters(spark, f"{folder.rstrip('/')}/documents.parquet", read_table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to judge the
    scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = read_table(spark, folder, "labels").where(~held_out)
    scored = score_quality(documents(spark, folder), learned)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
