"""Near-duplicate documents by SimHash fingerprints and the general pigeonhole principle.

A fingerprint has 64 bits, each the majority vote of the hashes of all word
shingles.  To find all pairs within ``max_bits`` differing bits, the bits are
dealt into groups, each with its own threshold, so that any such pair is within
the threshold in at least one group.  Correlated bits share a group, and dynamic
programming sets the thresholds by the numbers of rows and candidate pairs they
are expected to cost.  Grouping and thresholds change the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import saved, with_python
from .components import connected_components

BITS = 64
HASH_SEED = 42
#: Fingerprints looked at to plan the search.
PLAN_ROWS = 2048
#: Most fingerprints of a candidate bucket that one task holds; larger buckets are searched block by block.
BLOCK_ROWS = 1 << 17
#: Assumed cost of a shuffled probe row, in compared pairs.
ROW_COST = 500.0

_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1].copy().view(np.uint64).ravel()


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 without words.

    A-Z are lower-cased; words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    grams = len(words) - shingle_words + 1
    if grams < 1:
        words, grams, shingle_words = [b" ".join(words)], 1, 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, grams)
    votes = np.zeros(BITS, np.int64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for start in range(0, grams, 1 << 16):
        part = octets[start:start + (1 << 16)]
        # 255 rows fit the eight one-byte counters of a lane
        lanes = np.add.reduceat(_LANES[part], np.arange(0, len(part), 255), axis=0)
        votes += lanes.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > grams, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash column (a long holding the 64 bits)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text)


def correlated_groups(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the columns of a 0/1 matrix into ``groups`` even groups of correlated columns."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, out = list(range(bits.shape[1])), []
    for g in range(groups):
        group = [left.pop(0)]
        while len(group) < bits.shape[1] // groups + (g < bits.shape[1] % groups):
            group.append(left.pop(int(np.argmax(alike[np.ix_(group, left)].sum(axis=0)))))
        out.append(group)
    return out


def plan_probes(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[int, int]]:
    """Groups of bits, as masks, with the number of bits to vary in each, at the least expected cost.

    With thresholds t over m groups that sum to ``max_bits`` - m + 1, a pair
    within ``max_bits`` is within t in some group.  Two fingerprints within t in
    a group meet if each varies up to half of t, rounded up, of its bits.  A
    threshold of -1 leaves a group out.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for groups in range(1, max_bits + 2):
        costs = []
        for group in correlated_groups(bits, groups):
            mask = sum(1 << b for b in group)
            part = sample & np.uint64(mask)
            near = np.bincount(np.bitwise_count(part[:, None] ^ part[None, :]).ravel(), minlength=BITS + 1)
            near[0] -= len(sample)
            seen = np.cumsum(near) / max(1, len(sample) * (len(sample) - 1))
            cost = {-1: (0.0, mask, -1)}
            for t in range(max_bits + 1):
                vary = (t + 1) // 2
                balls = sum(comb(len(group), k) for k in range(vary + 1))
                even = sum(comb(len(group), k) for k in range(2 * vary + 1)) / 2 ** len(group)
                cost[t] = (rows * balls * ROW_COST + rows * rows / 2 * max(seen[2 * vary], even), mask, vary)
            costs.append(cost)
        table: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for total, (spent, chosen) in table.items():
                for t, (more, mask, vary) in cost.items():
                    if spent + more < step.get(total + t, (np.inf,))[0]:
                        step[total + t] = (spent + more, chosen + [(mask, vary)] * (t >= 0))
            table = step
        best = min(best, table[max_bits - groups + 1], key=lambda x: x[0])
    return best[1]


def link_bucket(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs within ``max_bits`` among distinct fingerprints.

    Searches breadth first and drops what it has reached, so a dense bucket of n
    near copies costs about n comparisons and never makes n x n pairs.
    """
    if len(prints) <= 512:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        prints = prints[near.sum(axis=1) > 1]
    left, ends, roots = prints, [], []
    while len(left) > 1:
        root, left, todo = left[0], left[1:], [left[0]]
        while todo and len(left):
            reached = np.bitwise_count(left ^ todo.pop()) <= max_bits
            if reached.any():
                found, left = left[reached], left[~reached]
                todo.extend(found)
                ends.append(found)
                roots.append(np.full(len(found), root))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])


def near_links(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``fp``) within ``max_bits`` bits.

    Any two such fingerprints are connected by a path of returned links, and
    every link is a verified pair or joins two ends of a path of such pairs.
    """
    spark = with_python(prints)
    rows = prints.count()
    if rows < 2:
        return spark.createDataFrame([], "a long, b long")
    sample = (prints.where(F.pmod(F.xxhash64("fp"), F.lit(rows // PLAN_ROWS + 1)) == 0)
              .limit(2 * PLAN_ROWS).toPandas()["fp"].to_numpy(np.int64).view(np.uint64))
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    probes = [(signed(mask), signed(sum(1 << b for b in flipped)))
              for mask, vary in plan_probes(sample, rows, max_bits)
              for k in range(vary + 1)
              for flipped in combinations([b for b in range(BITS) if mask >> b & 1], k)]
    table = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip"))
                      for m, f in probes])
    keyed = (prints.select("fp", F.explode(table).alias("p"))
             .select("fp", F.xxhash64("p.mask", F.col("fp").bitwiseAND(F.col("p.mask"))
                                      .bitwiseXOR(F.col("p.flip"))).alias("key")))
    large = (keyed.groupBy("key").count().where(F.col("count") > block_rows)
             .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked = (keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .select("fp", "key", own.alias("own"), other.alias("other"))
               .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest_keys, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, found: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
            ends = np.r_[starts[1:], len(keys)]
            pairs = [link_bucket(np.unique(found[s:e]), max_bits)
                     for s, e in zip(starts, ends, strict=True) if e - s > 1]
            side = lambda i: np.concatenate([np.zeros(0, np.uint64), *(p[i] for p in pairs)]).view(np.int64)
            return pd.DataFrame({"a": side(0), "b": side(1)})

        for batch in batches:
            keys = np.r_[rest_keys, batch["key"].to_numpy(np.int64)]
            found = np.r_[rest, batch["fp"].to_numpy(np.int64).view(np.uint64)]
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            yield links(keys[:last], found[:last])
            rest_keys, rest = keys[last:], found[last:]
        yield links(rest_keys, rest)

    return (blocked.repartition("key").sortWithinPartitions("key")
            .mapInPandas(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``max_bits`` or fewer bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fp`` (the fingerprint as
    a long) and ``component_id``, the smallest doc_id reachable.  Texts without
    words, null among them, have fingerprint 0 and are linked like any other.
    Repeated rows are kept; a group whose ids are all null has a null component.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    with_python(docs)
    marked = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    prints = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    nodes = connected_components(near_links(prints, max_bits))
    joined = nodes.join(prints, nodes.node == prints.fp).select("fp", "component", "first_id")
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    grouped = joined.join(lowest, "component").select("fp", "lowest_id")
    labels = prints.join(grouped, "fp", "left").select("fp", F.coalesce("lowest_id", "first_id").alias("component_id"))
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id")
