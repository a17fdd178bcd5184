"""Exact duplicates by an extendible-hash index kept on shared files.

Texts are hashed to 64 bits.  The index keeps one entry per hash in buckets
addressed by the leading bits of the hash; a bucket with more than its capacity
of entries is split by doubling the directory, so each bucket ends at the
shallowest depth at which it fits.  Each bucket is written by one owner task.
Only texts that share a hash are compared byte by byte, each with the first text
of its chain; texts that differ move on to the next link of the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import BLANKS, keep_keys, saved

#: Index entries that a bucket may hold before it is split.
BUCKET_CAPACITY = 200_000


def one_spaced(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def bucket_directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Directory of the index over ``entries`` (one row per ``hash``), and its depth in bits.

    Returns ``slot`` (the leading bits of a hash) and ``bucket``, which several
    slots share if the bucket was split fewer times than the deepest one.
    """
    depth = max(1, (entries.count() // capacity).bit_length() + 3)
    slots = saved(entries.groupBy(F.shiftrightunsigned("hash", 64 - depth).alias("slot"))
                  .agg(F.count("*").alias("entries")))
    levels = slots.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {depth} - level)"))
    fits = (levels.groupBy("level", "prefix").agg(F.sum("entries").alias("total"))
            .where((F.col("total") <= capacity) | (F.col("level") == depth)).select("level", "prefix"))
    found = (levels.join(fits, ["level", "prefix"]).groupBy("slot")
             .agg(F.min(F.struct("level", "prefix")).alias("bucket")))
    return found, depth


def build_index(hashed: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Index of a table of ``doc_id, hash``: per hash its number of rows, first id and bucket.

    Written to the shared folder, one file per owner task, sorted by hash.
    """
    entries = saved(hashed.groupBy("hash").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")))
    directory, depth = bucket_directory(entries, capacity)
    slot = F.shiftrightunsigned("hash", 64 - depth)
    return saved(entries.withColumn("slot", slot).join(directory, "slot").drop("slot")
                 .repartition("bucket").sortWithinPartitions("bucket", "hash"))


def chained_texts(texts: DataFrame) -> DataFrame:
    """Position in its hash's chain of every text that is not equal to the first one there.

    ``texts`` has ``doc_id, hash, digest, line``.  Returns ``hash, digest, link``
    with link 1 and up; texts that are not listed are at link 0.
    """
    spark, link, moved = texts.sparkSession, 0, []
    while True:
        first = texts.groupBy("hash").agg(F.min_by("line", F.struct("doc_id", "digest")).alias("first_line"))
        texts = saved(texts.join(first, "hash").where(F.col("line") != F.col("first_line")).drop("first_line"))
        if texts.isEmpty():
            break
        link += 1
        moved.append(texts.select("hash", "digest", F.lit(link).alias("link")))
    out = spark.createDataFrame([], "hash long, digest binary, link int")
    for rows in moved:
        out = out.union(rows)
    return out.groupBy("hash", "digest").agg(F.max("link").alias("link"))


def exact_duplicates(docs: DataFrame, hash_bits: int = 64, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Groups of documents whose texts are equal up to the length of white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    doc_id with that text), ``group_size``, ``kept`` and ``digest`` (SHA-256 of
    the normalised text).  Null text counts as empty.  A row repeated with its
    doc_id counts each time and stays or goes with its twin; among null ids
    only, ``keep_id`` is null and the rows stay.  ``hash_bits`` below 64 makes hashes collide.
    """
    line = docs.select("doc_id", one_spaced(F.col("text")).alias("line"))
    hashed = line.withColumn("hash", F.shiftrightunsigned(F.xxhash64("line"), 64 - hash_bits))
    marked = saved(hashed.select("doc_id", "hash", F.unhex(F.sha2("line", 256)).alias("digest")))
    index = build_index(marked, capacity)
    shared = index.where("copies > 1").select("hash")
    alike = keep_keys(hashed, shared, "hash").withColumn("digest", F.unhex(F.sha2("line", 256)))
    chains = chained_texts(alike)
    if chains.isEmpty():
        groups = marked.join(index.select("hash", "copies", "first_id"), "hash")
    else:
        linked = marked.join(chains, ["hash", "digest"], "left").withColumn("link", F.coalesce("link", F.lit(0)))
        sizes = linked.groupBy("hash", "link").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        groups = linked.join(sizes, ["hash", "link"])
    return groups.select("doc_id", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"), "digest")
