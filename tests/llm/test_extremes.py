"""Vectors of extreme length, and secrets judged by models that learn from every text."""

from __future__ import annotations

import random

import numpy as np

from cartlens.llm import neighbours, secrets


def test_vectors_of_any_length_are_found(spark):
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.normal(size=(300, 16)) * 10.0 ** random_numbers.integers(-3, 3, size=(300, 1))
    vectors[7], vectors[8] = np.full(16, 1e200), vectors[8] * 1e-320
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 1 or vec_id = 7")
    found = {}
    for r in neighbours.nearest(table, queries, count=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in (1, 51, 101, 151, 201, 251, 7):
        with np.errstate(over="ignore"):
            scores = [(-float((vectors[query] * v).sum()), i) for i, v in enumerate(vectors) if i != query]
        assert found[query] == [(i, -score) for score, i in sorted(scores)[:5]]


def test_models_learn_from_every_text(spark):
    # identifiers of a rare alphabet stand in one text of many; all strings are made up for this test
    chooser = random.Random(3)
    rare = ["".join(chooser.choices("QXZ", k=24)) for _ in range(400)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = "".join(chooser.choices(letters, k=40))
    texts = [f"password: {''.join(chooser.choices(letters, k=30))} "
             "the river runs under winter gardens" for _ in range(4000)] + [" ".join(rare), f"see {key}"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == 3] for r in rows.where("doc_id >= 4000").collect()}
    assert found == {4000: [], 4001: [key]}
