"""Jobs over a data folder: each applies one operator to a whole table and returns its result in digest form."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import ensure_checkpoint_dir, shared_root

from . import (
    exact,
    language,
    language_model,
    mixing,
    neighbours,
    pieces,
    quality,
    secrets,
    simhash,
    token_counts,
    token_files,
)
from .common import read_table, text_batches, training_side


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return (exact.exact_duplicates(read_table(spark, data_dir, "documents"))
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return (mixing.mix_sources(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "source", "copies"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    docs = text_batches(read_table(spark, data_dir, "documents"))
    coded = docs.select("doc_id", pieces.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join("ids", ",")).alias("ids_sha256"),
                        _sha256(pieces.decode(F.col("ids"))).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    side = training_side(F.col("doc_id"), 10)
    scored = language_model.score_texts(docs, docs.where(side != 0))
    return scored.select("doc_id", (side == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    side = training_side(F.col("doc_id"), 4)
    found = language.identify_language(docs, docs.where(side != 2))
    return found.select("doc_id", (side == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 4,096."""
    docs = text_batches(read_table(spark, data_dir, "documents")).withColumn("text", F.coalesce("text", F.lit("")))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          token_counts.count_tokens(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written for the whole corpus."""
    ensure_checkpoint_dir(spark)
    folder = f"{shared_root(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, end=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens",
                                                              F.crc32("ids").alias("ids_crc32"))


def quality_labelled(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """A bounded sample of those of ``docs`` that the labels table rates, with ``wanted``."""
    labels = read_table(spark, data_dir, "labels").where("quality is not null")
    return quality.training_texts(docs, labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("wanted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality.select_quality(docs, quality_labelled(spark, data_dir, docs))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    names = F.array(*[F.lit(kind) for kind, *_ in secrets.PATTERNS], F.lit("random"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(secrets.PATTERNS)],
                        _sha256(told(base)).alias("base_sha256"), told(F.col("spans")).alias("spans"))
