"""Prepares a training corpus: quality filter, duplicates, source mix, token ids.

Each stage takes what the one before it kept.  All but the last return documents.
Documents are judged row by row, so their ids may be null or repeated, and they
may have further columns of any name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import exact, jobs, mixing, pieces, quality, simhash
from cartlens.llm.common import read_table, saved, text_batches, with_row_key
from cartlens.runtime import shared_root

#: Column that tells the rows of a stage's input apart.
ROW = "_row"


def with_any_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage``, which names its own columns with a leading "_", for tables that have such columns too."""

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = docs.columns
        if not any(name.startswith("_") for name in names):
            return stage(spark, docs, sf_dir)
        free = max(names, key=len).lstrip("_") + "_" * len(max(names, key=len))  # longer than any name
        others = [f"{free}{i}" if name.startswith("_") else name for i, name in enumerate(names)]
        return stage(spark, docs.toDF(*others), sf_dir).toDF(*names)

    return renamed


@with_any_columns
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from the labelled documents of ``sf_dir``.
    """
    labelled = jobs.quality_labelled(spark, sf_dir, read_table(spark, sf_dir, "documents"))
    keyed = with_row_key(docs, ROW)
    kept = quality.select_quality(keyed, labelled, key=ROW).where("kept").select(F.col("doc_id").alias(ROW))
    return keyed.join(kept, ROW, "left_semi").select(docs.columns)


def keep_first(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest doc_id, null last, and the first of these.

    ``groups`` has the row key of every row of ``keyed`` and its ``group``.
    """
    ranked = groups.join(keyed.select(ROW, "doc_id"), ROW)
    first = ranked.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", ROW)).alias("first"))
    return keyed.join(groups.join(first.select(f"first.{ROW}"), ROW, "left_anti").select(ROW), ROW, "left_anti")


@with_any_columns
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text, whether or not their ids are null or repeated."""
    keyed = with_row_key(docs, ROW)
    found = saved(exact.exact_duplicates(keyed.select(F.col(ROW).alias("doc_id"), "text")))
    groups = found.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return keep_first(keyed, groups).select(docs.columns)


@with_any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, whether or not their ids are null or repeated."""
    keyed = with_row_key(docs, ROW)
    found = saved(simhash.near_duplicates(keyed.select(F.col(ROW).alias("doc_id"), "text"), shingle_words=4, max_bits=4))
    groups = found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    return keep_first(keyed, groups).select(docs.columns)


@with_any_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    keyed = with_row_key(docs, ROW)
    copies = mixing.mix_sources(keyed, key=ROW).select(F.col("doc_id").alias(ROW), F.col("copies").cast("int").alias("_copies"))
    again = keyed.join(copies, ROW).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
    return again.select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return text_batches(docs).select("doc_id", "source", pieces.encode(F.col("text")).alias("ids")) \
        .withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
