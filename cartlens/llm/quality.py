"""Quality filter by importance resampling.

Two generative models give each hashed character n-gram a probability: one learned
from texts labelled as wanted (the target), one from texts labelled as raw.  The
log of the ratio of a text's probabilities is its log importance weight.  Adding
Gumbel noise and keeping the largest sums draws documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved, with_python
from .mixing import uniform

#: Hashed n-grams, characters in each, and labelled texts per model, on average.
FEATURES, GRAM, TRAIN_ROWS = 1 << 14, 3, 3000


def hashed_grams(text: str | None) -> np.ndarray:
    """Hashed character n-grams of a text in which a word that repeats the last one is written as "="."""
    words = (text or "").split(" ")
    text = " ".join([words[0], *("=" if a == b else b for a, b in zip(words, words[1:], strict=False))])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) < GRAM:
        return np.zeros(0, np.uint32)
    mixed = codes[:len(codes) - GRAM + 1] * np.uint32(0x9E3779B1)
    for i in range(1, GRAM):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x01000193) + codes[i:len(codes) - GRAM + 1 + i]
    return mixed * np.uint32(0x85EBCA6B) >> np.uint32(18)


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """Texts that train the two models: ``doc_id, text, wanted``.

    ``labels`` has one row per ``doc_id``, with ``wanted``.  About ``rows`` labels
    of each kind are picked by a hash of their ids before any text is looked up,
    so what is broadcast is bounded by ``rows`` and no text is shuffled.
    """
    sizes = {r["wanted"]: r["count"] for r in labels.groupBy("wanted").count().collect()}
    share = F.when(F.col("wanted"), rows / sizes.get(True, 1)).otherwise(rows / sizes.get(False, 1))
    picked = labels.where(uniform("doc_id", F.lit("quality")) < share).select("doc_id", "wanted")
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def log_ratios(labelled: DataFrame) -> np.ndarray:
    """Per hashed n-gram, the log of its probability in target texts over that in raw texts.

    ``labelled`` has ``text, wanted``; every row with both counts.  All zero if a
    kind is missing.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[bool, np.ndarray] = {}
        for batch in batches:
            for wanted, text in zip(batch["wanted"], batch["text"], strict=True):
                total = totals.setdefault(bool(wanted), np.zeros(FEATURES, np.int64))
                total += np.bincount(hashed_grams(text), minlength=FEATURES)
        for wanted, total in totals.items():
            grams = np.flatnonzero(total)
            yield pd.DataFrame({"wanted": wanted, "gram": grams, "seen": total[grams]})

    with_python(labelled)
    seen = (labelled.where("wanted is not null and text is not null").select("wanted", "text")
            .mapInPandas(count, "wanted boolean, gram int, seen long")
            .groupBy("wanted", "gram").agg(F.sum("seen").alias("seen")).toPandas())
    model = {}
    for wanted, part in seen.groupby("wanted"):
        counts = np.full(FEATURES, 0.5)
        counts[part["gram"]] += part["seen"]
        model[wanted] = np.log(counts / counts.sum())
    return model[True] - model[False] if len(model) == 2 else np.zeros(FEATURES)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of each text; null for texts shorter than an n-gram."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        found = (hashed_grams(t.as_py()) for t in texts)
        return pa.array([float(ratios[g].sum()) if len(g) else None for g in found], pa.float64())

    return weigh(text)


def kth_largest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float | None:
    """The exact ``k``-th largest value of a double column; null if there are fewer rows.

    Counts rows in 1,000 equal steps and looks again into the step that holds the
    value, until ``few`` rows or equal ones are left, so no task sorts the column.
    """
    rows, low, high = df.where(F.col(column).isNotNull()).agg(F.count("*"), F.min(column), F.max(column)).first()
    if k < 1 or k > rows:
        return None
    while rows > few and high > low:
        width = (high - low) / 1000
        step = F.least(F.lit(999), F.floor((F.col(column) - low) / width)).cast("int")
        within = df.where((F.col(column) >= low) & (F.col(column) <= high))
        counts = within.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                                       F.max(column).alias("high")).collect()
        for found in sorted(counts, key=lambda r: -r["step"]):
            if k <= found["n"]:
                break
            k -= found["n"]
        rows, low, high = found["n"], found["low"], found["high"]
    if high == low:
        return high
    values = df.where((F.col(column) >= low) & (F.col(column) <= high)).select(column).collect()
    return sorted((v[0] for v in values), reverse=True)[k - 1]


def select_quality(docs: DataFrame, labelled: DataFrame, noise: float = 0.25, seed: int = 5,
                   key: str = "doc_id") -> DataFrame:
    """Draw the documents that are worth keeping, by models learned from ``labelled`` (``text, wanted``).

    Returns one row per row of ``docs``: ``doc_id, log_weight, dice`` (the weight
    with its Gumbel noise) and ``kept``.  As many documents are drawn as are at
    least as likely under the target model as under the raw one.  ``noise`` scales
    the Gumbel noise: 1 draws in proportion to the weights, less favours the
    heavier ones, so short texts of good quality are seldom lost.  Texts of fewer
    than three characters, null among them, have no weight and aren't kept.
    Without labelled texts of both kinds all other documents are kept.  Ties at
    the last place are all kept, so repeated rows share their fate.  ``key`` names
    the column that is returned as ``doc_id``; it also replaces null ids in the draw.
    """
    with_python(docs)
    ratios = log_ratios(labelled)
    gumbel = -F.log(-F.log((uniform(F.coalesce("doc_id", key), F.lit(seed)) + 2.0 ** -54)))
    weighed = saved(docs.select(F.col(key).alias("doc_id"), log_weight(F.col("text"), ratios).alias("log_weight"),
                                gumbel.alias("dice"))
                    .withColumn("dice", F.col("log_weight") + noise * F.col("dice")))
    wanted = weighed.where("log_weight >= 0").count()
    least = kth_largest(weighed, "dice", wanted)
    return weighed.withColumn("kept", F.coalesce(F.col("dice") >= F.lit(least).cast("double"), F.lit(False)))
