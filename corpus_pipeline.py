"""From raw documents to packed training sequences, in stages that are each stored.

A stage takes all that the one before it kept. The first four keep the columns of the
documents table; the last gives token sequences of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import drop_exact_duplicates
from ledgerlake.llm.jaccard_join import BROADCAST_ROWS, near_duplicates
from ledgerlake.llm.language_id import UNKNOWN, language_of, learn
from ledgerlake.llm.packing import pack, sequences
from ledgerlake.llm.personal_data import learn_potentials, redact
from ledgerlake.llm.queries import END_ID
from ledgerlake.llm.tokens import read_vocabulary
from ledgerlake.storage import scratch_path, stable


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language (without text or a letter) and fills in missing languages.

    Without any labelled text to learn from, missing languages stay null.
    """
    trees = learn(docs)
    if trees is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), trees)["lang"].alias("found"))
    rows = rows.filter(F.col("found") != UNKNOWN)
    return rows.select(
        *[F.coalesce("row.lang", "found").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]
    )


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each group of identical texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    extra = near_duplicates(docs, size=5, percent=80).filter("component != id").select(F.col("id").alias("doc_id"))
    extra = stable(extra)
    return docs.join(F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra, "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces addresses and numbers of persons by the name of their kind."""
    masked = docs.withColumn("text", redact(F.col("text"), learn_potentials(docs)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids in which every source has its share."""
    return sequences(pack(docs, read_vocabulary(), END_ID))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
