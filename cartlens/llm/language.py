"""Language identification with a string kernel.

Two texts are as alike as the sets of their character n-grams (one to three
characters, hashed to a fixed number of bits) overlap.  A bounded sample of
labelled texts trains one ridge regression per language on the kernel values
towards a few landmark texts; a text is scored by two matrix products.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import with_python
from .mixing import uniform

#: Hashed n-grams, and the longest n-gram.
FEATURES, LONGEST = 1 << 14, 3
#: Labelled texts per language that train the model, on average, and landmarks in all.
TRAIN_ROWS, LANDMARKS = 800, 300
RIDGE = 1e-3
UNKNOWN = "und"


def ngram_presence(text: str | None) -> np.ndarray:
    """Which hashed n-grams a text has, as bytes 0 and 1."""
    seen = np.zeros(FEATURES, np.uint8)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    for start in range(0, len(codes), 1 << 18):
        part = codes[start:start + (1 << 18) + LONGEST - 1]
        mixed = part * np.uint32(0x9E3779B1)
        for n in range(1, LONGEST + 1):
            seen[(mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(18)] = 1
            if n < LONGEST:
                mixed = mixed[:-1] * np.uint32(0x01000193) + part[n:] * np.uint32(0xC2B2AE35)
    return seen


def presence_bits(text: Column) -> Column:
    """Packed presence bits of each text."""

    @F.arrow_udf("binary")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(ngram_presence(t.as_py())).tobytes() for t in texts], pa.binary())

    return bits(text)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of n-grams that the texts have in common (cosine of the presence vectors)."""
    sizes = np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))
    return (left @ right.T) / np.maximum(sizes, 1)


def train(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, landmark bits and weights learned from rows with ``doc_id, text, lang``.

    About ``train_rows`` texts of each language are used, picked by a hash of their ids.
    """
    with_python(labelled)
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    picked = (rows.join(F.broadcast(sizes), "lang").withColumn("dice", uniform("doc_id", F.lit("language")))
              .where(F.col("dice") * F.col("rows") < train_rows)
              .select("dice", "lang", presence_bits(F.col("text")).alias("bits")).toPandas()
              .sort_values(["dice", "lang", "bits"]))
    if picked.empty:
        return [], np.zeros((0, FEATURES // 8), np.uint8), np.zeros((0, 0))
    bits = np.stack([np.frombuffer(b, np.uint8) for b in picked["bits"]])
    features = np.unpackbits(bits, axis=1).astype(np.float32)
    languages = sorted(picked["lang"].unique())
    wanted = (picked["lang"].to_numpy()[:, None] == np.array(languages)[None, :]).astype(float)
    place = picked.groupby("lang").cumcount().to_numpy()
    marks = np.argsort(place, kind="stable")[:LANDMARKS]  # evenly over the languages
    near = kernel(features, features[marks]).astype(float)
    ridge = near.T @ near + RIDGE * len(near) * (near[marks] + 1e-6 * np.eye(len(marks)))
    return languages, bits[marks], np.linalg.solve(ridge, near.T @ wanted)


def identify_language(docs: DataFrame, labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score`` (0 to 1).

    Only ``text`` is looked at.  Texts that are null or have no letter get
    ``und`` and score 0, as do all texts if nothing is labelled.
    """
    languages, marks, weights = train(labelled, train_rows)

    @F.arrow_udf("struct<lang_pred:string,lang_score:double>")
    def classify(texts: pa.Array) -> pa.Array:
        landmarks = np.unpackbits(marks, axis=1).astype(np.float32)
        names, scores = [], []
        for start in range(0, len(texts), 256):
            part = texts[start:start + 256].to_pylist()
            found = np.stack([ngram_presence(t) for t in part]).astype(np.float32)
            values = kernel(found, landmarks) @ weights if languages else np.zeros((len(part), 1))
            for text, row in zip(part, values, strict=True):
                known = bool(languages and text and any(map(str.isalpha, text)))
                names.append(languages[int(row.argmax())] if known else UNKNOWN)
                scores.append(float(min(1.0, max(0.0, row.max()))) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    found = max(kept.columns, key=len) + "_"  # longer than any name of the table
    return (kept.withColumn(found, classify(F.col("text")))
            .select(*kept.columns, f"{found}.lang_pred", f"{found}.lang_score"))
