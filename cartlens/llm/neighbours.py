"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each vector; its bucket is the signed axis nearest to the result.  Several
tables with rotations of their own are kept, and a query looks into the buckets
of its nearest axes in each, until they hold enough vectors.  All vectors found
there are ranked by their exact inner products.  Vectors of widely differing norm
are kept in tables of their own, so a few long ones don't crowd the others into
one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, with_python

#: Vectors of a bucket that one task compares at a time; fuller buckets are split.
BLOCK_ROWS = 4096
#: Ranked scores this close are computed again in a fixed order, so equal vectors tie exactly.
_CLOSE = 1e-9


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-rotation of each row; the width grows to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(len(vectors), width)
            half *= 2
        turned /= np.sqrt(width)
    return turned


def evened(vectors: np.ndarray, power: int) -> np.ndarray:
    """Rows divided by 2 ** (``power`` / 2), without overflow on the way."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / largest * np.exp2(np.log2(largest) - power / 2)


def axis_order(vectors: np.ndarray, seed: int) -> np.ndarray:
    """All signed axes in order of their distance to each rotated vector."""
    turned = rotate(vectors, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
               count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``count`` best ids but its own, by exact score, then smaller id.

    An id with several vectors counts once, by the best of them.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    out = []
    for start in range(0, len(queries), 256):
        part, own = queries[start:start + 256], query_ids[start:start + 256]
        with np.errstate(over="ignore", invalid="ignore"):
            scores = part @ vectors.T
        scores[np.isnan(scores)] = -np.inf
        scores[own[:, None] == ids[None, :]] = -np.inf
        each = np.maximum.reduceat(scores, starts, axis=1) if len(starts) < len(ids) else scores
        least = np.partition(each, -count, axis=1)[:, -count] if count < len(starts) else np.full(len(part), -np.inf)
        row, column = np.nonzero((scores >= least[:, None] - _CLOSE) & (scores > -np.inf))
        exact = np.concatenate([np.zeros(0), *((part[row[i:i + 16384]] * vectors[column[i:i + 16384]]).sum(axis=1)
                                               for i in range(0, len(row), 16384))])
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        if len(starts) < len(ids):
            first = np.sort(np.unique(np.column_stack([row, ids[column]]), axis=0, return_index=True)[1])
            row, column, exact = row[first], column[first], exact[first]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < count
        out.append((own[row[top]], ids[column[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, tables: int = 4, min_candidates: int = 6000,
            min_probes: int = 16, seed: int = 11) -> DataFrame:
    """The ``count`` vectors with the largest inner product to each query.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``; equal scores rank by smaller vec_id, and a query never finds
    its own id.  Each query looks into its nearest buckets of each table until they
    hold ``min_candidates`` ids, or all there are, but into ``min_probes`` at least.  Vectors that are
    null, all zero, without an id, or hold nulls or non-finite numbers take no
    part, and vectors of other lengths than the query's aren't compared with it.
    Vectors are hashed apart by ranges of norm, each up to 1.41 times its shortest.
    If norms differ in a range, one more coordinate makes them equal, so that the
    nearest direction is the largest product.  A repeated id counts once.  Finite
    vectors may be so long that products overflow: those count as infinite, and
    vectors whose product is negative infinity or undefined aren't found.
    """
    spark = with_python(vectors)

    def usable(df: DataFrame) -> DataFrame:
        value = F.transform("embedding", lambda x: x.cast("double"))
        return df.select("vec_id", value.alias("v")).where(
            F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists("v", lambda x: x != 0))

    clean, asked = usable(vectors), usable(queries)
    # the squared norm is 2 ** power; it may lie beyond what a double holds
    largest = F.array_max(F.transform("v", F.abs))
    power = 2 * F.log2("largest") + F.log2(F.aggregate("v", F.lit(0.0), lambda a, x: a + F.pow(x / F.col("largest"), 2)))
    ranged = (clean.withColumn("largest", largest).withColumn("power", power)
              .withColumn("range", F.floor(F.col("power") + 0.5).cast("int"))
              .withColumn("norm", F.pow(F.lit(2.0), F.col("power") - F.col("range"))))
    found = ranged.groupBy(F.size("v").alias("size"), "range").agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
    # per length of vectors: range, number and squared norm after lifting, 0 if the norms are equal
    ranges: dict[int, list[tuple[int, int, float]]] = {}
    for i, r in enumerate(found.orderBy("size", "range").collect()):
        top = r["high"] if r["high"] > 1.001 * r["low"] else 0.0
        ranges.setdefault(r["size"], []).append((r["range"], i, top))

    def lifted(rows: np.ndarray, top: float, query: bool) -> np.ndarray:
        if not top:
            return rows
        more = np.zeros(len(rows)) if query else np.sqrt(np.maximum(0, top - (rows ** 2).sum(axis=1)))
        return np.column_stack([rows, more])

    def placed_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, own), part in batch.groupby([batch["v"].map(len), "range"]):
                number, top = next((i, t) for r, i, t in ranges[size] if r == own)
                rows = lifted(evened(np.stack(part["v"].to_list()), own), top, False)
                for table in range(tables):
                    bucket = (number * tables + table) * (1 << 20) + axis_order(rows, seed + table)[:, 0]
                    yield part[["vec_id", "v"]].assign(bucket=bucket)

    schema = "vec_id long, v array<double>, bucket long"
    placed = saved(ranged.select("vec_id", "v", "range").mapInPandas(placed_in, schema))
    filled = saved(placed.groupBy("bucket").agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")))
    blocks = filled.select("bucket", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    ids_in = {r["bucket"]: r["ids"] for r in filled.collect()}

    def looked_into(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                vectors = np.stack(part["v"].to_list())
                directions = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                for _, number, top in ranges.get(size, []):
                    rows = lifted(directions, top, True)
                    for table in range(tables):
                        first = (number * tables + table) * (1 << 20)
                        axes = axis_order(rows, seed + table)
                        ids = np.array([ids_in.get(first + a, 0) for a in range(axes.shape[1])])[axes]
                        before = ids.cumsum(axis=1) - ids
                        wanted = (before <= min_candidates) | (np.arange(axes.shape[1]) < min_probes)
                        at, place = np.nonzero(wanted & (ids > 0))
                        yield part.iloc[at][["vec_id", "v"]].assign(bucket=first + axes[at, place])

    kept = placed.join(F.broadcast(blocks), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    looked = (asked.mapInPandas(looked_into, schema).join(F.broadcast(blocks), "bucket")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def compare(query: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(query) or not len(found):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        names = ("query_id", "vec_id", "score")
        return pd.DataFrame(dict(zip(names, best_pairs(
            np.stack(query["v"].to_list()), query["vec_id"].to_numpy(),
            np.stack(found["v"].to_list()), found["vec_id"].to_numpy(), count), strict=True)))

    pairs = (looked.select("vec_id", "v", "bucket", "block").groupBy("bucket", "block")
             .cogroup(kept.select("vec_id", "v", "bucket", "block").groupBy("bucket", "block"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
