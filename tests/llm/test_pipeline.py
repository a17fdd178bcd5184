"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

PROSE = "the river runs under the old stone bridge while winter light falls on the quiet garden wall number"
OTHER = "seven small boats carried salt and copper along the coast before any road had reached that northern harbour"


def test_each_text_stays_once_whatever_its_ids(spark):
    rows = [(1, PROSE), (1, PROSE), (1, OTHER), (2, PROSE), (None, OTHER), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        found = sorted(map(tuple, stage(spark, docs, "").collect()), key=str)
        assert found == sorted([(1, PROSE), (1, OTHER), (None, "alone")], key=str)


def test_documents_may_have_columns_of_any_name(spark):
    rows = [(1, PROSE, "a", 7, "x", 1), (2, PROSE, "a", 8, "y", 2), (3, OTHER, "b", 9, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, _file string, _copies int")
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert sorted(map(tuple, found.collect())) == [rows[0], rows[2]]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


def test_documents_without_ids_are_filtered_and_mixed_like_others(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    without = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.filter_quality(spark, docs, sf001).count()
    assert abs(corpus_pipeline.filter_quality(spark, without, sf001).count() - kept) <= 0.1 * kept
    words = lambda df: df.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    mixed = words(corpus_pipeline.mix_sources(spark, docs, sf001))
    assert abs(words(corpus_pipeline.mix_sources(spark, without, sf001)) - mixed) <= 0.05 * mixed
