"""Corpus preparation queries of (spark, folder): each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import duplicate_groups
from ledgerlake.llm.fill_in_middle import fill_in_middle, restore
from ledgerlake.llm.interpolated_lm import score_texts
from ledgerlake.llm.jaccard_join import near_duplicates
from ledgerlake.llm.language_id import identify, learn
from ledgerlake.llm.packing import pack
from ledgerlake.llm.personal_data import KINDS, find_personal_data, learn_potentials
from ledgerlake.llm.sharding import shard_by_bytes
from ledgerlake.llm.tokens import read_vocabulary
from ledgerlake.llm.topk_search import top_k_inner_product
from ledgerlake.llm.toxicity import learn_chain, predict_chain
from ledgerlake.llm.unigram_pieces import decode_pieces, encode_pieces

#: Id that ends each packed document.
END_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens that mix sources as the corpus does."""
    return pack(documents(spark, folder), read_vocabulary(), END_ID).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of identical texts: the one with the largest id."""
    return duplicate_groups(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest integer inner product for every hundredth vector."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = table.filter(finite).select("vec_id", whole.alias("embedding"))
    return top_k_inner_product(vectors, vectors.filter("vec_id % 100 = 0"), k=10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    return shard_by_bytes(documents(spark, folder), shards=16).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remainder(divisor: int) -> Column:
    """The CRC-32 of the id's digits modulo ``divisor``, by which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from labelled documents that are not held out."""
    docs = documents(spark, folder)
    found = identify(docs, learn(docs.filter(remainder(4) != 2)))
    return found.select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of the public 32k vocabulary, and whether decoding gave its text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = documents(spark, folder).select("doc_id", "text", encode_pieces(F.col("text"), path).alias("pieces"))
    rows = rows.withColumn("decoded", decode_pieces(F.col("pieces"), path))
    return rows.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of being well written and of being toxic, the second given the first."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    names = ["quality", "toxic"]
    found = predict_chain(docs, learn_chain(docs, labels, names), names)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("quality").alias("p_quality"),
        F.col("toxic").alias("p_toxic"),
        (F.col("toxic") >= 0.5).alias("toxic"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card numbers and phone numbers."""
    docs = documents(spark, folder)
    found = find_personal_data(docs, learn_potentials(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind) for kind in KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 85 % of their four-word shingles, directly or through others."""
    return near_duplicates(documents(spark, folder), size=4, percent=85).select(
        F.col("id").alias("doc_id"), F.col("shingles").alias("n_shingles"), F.col("component").alias("component_id")
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability in a model of the documents that are not held out."""
    return score_texts(documents(spark, folder), remainder(5) != 1).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 5 == 1).alias("held_out"),
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        "train_tokens",
        "base_score",
        "score",
    )


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle training text, and the text rebuilt from it, as digests."""
    rows = fill_in_middle(documents(spark, folder))
    return rows.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
