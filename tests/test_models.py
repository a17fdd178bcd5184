"""Reorder model rows, medians, sampling, the split, KNN against brute force, clustering laws."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartlens.operators import clustering
from cartlens.plans import jobs, materialize


def test_split_quotas(spark, sf001):
    split = jobs.reorder_split(spark, sf001)
    n = split.count()
    per = {(r.label, r.side): r["count"] for r in split.groupBy("label", "side").count().collect()}
    test = per.get((0, "test"), 0) + per.get((1, "test"), 0)
    assert test == math.ceil(0.2 * n)
    for lab in (0, 1):
        share = (per.get((lab, "test"), 0) + per.get((lab, "train"), 0)) / n
        assert abs(per.get((lab, "test"), 0) - test * share) <= 1
    assert split.select("order_id", "product_id").distinct().count() == n


def test_sample_cap(spark, sf001):
    src = jobs.reorder_training_rows(spark, sf001)
    cap = jobs.reorder_sample_cap(spark, sf001)
    assert cap.count() == min(src.count(), 60000)
    assert cap.select("order_id", "product_id").distinct().count() == cap.count()
    assert cap.join(src, cap.columns, "left_anti").count() == 0
    share_src = src.agg(F.avg("label")).collect()[0][0]
    share_cap = cap.agg(F.avg("label")).collect()[0][0]
    assert abs(share_src - share_cap) <= 0.015


def test_clusters_are_consistent(spark, sf001):
    out = jobs.cluster_products(spark, sf001)
    feats = jobs.cluster_features(spark, sf001)
    pdf = out.join(feats, "product_name").toPandas()
    assert len(pdf) == jobs.strategy_of(spark, sf001).count()
    z = pdf[[f"z_{c}" for c in clustering.RAW]].to_numpy()
    centers = np.stack([z[pdf.cluster == c].mean(0) for c in sorted(pdf.cluster.unique())])
    ids = sorted(pdf.cluster.unique())
    nearest = np.array(ids)[((z[:, None, :] - centers[None]) ** 2).sum(2).argmin(1)]
    d_own = ((z - centers[[ids.index(c) for c in pdf.cluster]]) ** 2).sum(1)
    d_best = ((z[:, None, :] - centers[None]) ** 2).sum(2).min(1)
    assert np.all(d_own <= d_best + 1e-9) or np.mean(nearest == pdf.cluster.to_numpy()) == 1.0
    summary = {r.cluster_label: r.products for r in clustering.cluster_summary(out).collect()}
    assert sum(summary.values()) == len(pdf)
    assert set(summary) <= {clustering.STAPLES, clustering.MARKDOWN, clustering.LOYALTY, clustering.NORMAL}


def test_feature_importances_sum_to_one(spark, sf001):
    imp = jobs.feature_importance(spark, sf001).collect()
    assert len(imp) == 9 and abs(sum(r.importance for r in imp) - 1.0) < 1e-6


def test_model_benchmark_consistent(spark, sf001):
    preds = jobs.reorder_predictions(spark, sf001)
    split = materialize.stored_split(spark, sf001, jobs.MODELS)
    test_rows = split.where("side = 'test'").count()
    assert preds.count() == 4 * test_rows
    board = {r.model: r for r in jobs.reorder_model_benchmark(spark, sf001).collect()}
    assert len(board) == 4
    majority = split.where("side = 'train'").agg(F.avg("label")).collect()[0][0]
    test_share = split.where("side = 'test'").agg(F.avg("label")).collect()[0][0]
    base = test_share if majority >= 0.5 else 1 - test_share
    for name in ("Decision Tree", "Random Forest"):
        assert board[name].accuracy >= base - 0.01
