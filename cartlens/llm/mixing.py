"""Mixing sources to target weights by pivotal dependent rounding.

Each source should give a target number of words, so each of its documents is
due a fractional number of copies.  Whole copies are certain.  The fractions are
rounded in pairs: a random step moves words from one document's share to the
other's until one share is 0 or 1, which leaves both expectations and the sum of
words as they were.  The document still open meets the next one.  Groups of
documents are rounded in parallel, and their open documents meet in further
levels of a tree until one per source is left, so a source misses its target by
less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, word_count

#: Source weights in code point order of the source names, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents that one array holds on average at each level of the tree.
GROUP_ROWS = 128


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                   max_copies: float = 2.0) -> DataFrame:
    """Target words of each source (``source, source_size``).

    The sources share ``total_share`` of all words by weight.  No source is asked
    for more than ``max_copies`` times its size; what it can't give is shared by
    the others in turn.  That is the one level at which all targets add up, found
    from running sums over the sources in the order in which they fill up.  The
    window orders sources, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), position + 1)
                           .cast("double").alias("weight"), (F.col("source_size") * max_copies).alias("limit"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    levelled = weighed.select(
        "*", (F.sum("source_size").over(everything) * total_share).alias("all"),
        F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)).alias("filled"),
        F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)).alias("open"))
    level = (F.col("all") - F.col("filled")) / F.col("open")
    first_open = F.min(F.when(level * F.col("weight") <= F.col("limit"), F.struct(
        (F.col("limit") / F.col("weight")).alias("at"), level.alias("level")))).over(everything)["level"]
    return levelled.select("source", "source_size", F.least(
        F.coalesce(first_open * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"))


def uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def round_in_pairs(items: Column, seed: int) -> Column:
    """Pivotal rounding along an array of ``struct(dice, doc_id, size, share)``.

    Returns a struct with ``open``, the item whose share is still a fraction,
    and ``closed``, the items whose share has become 0 or 1.
    """
    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        a, b, p, q = old["size"], new["size"], old["share"], new["share"]
        up, down = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
        rise = uniform(old["dice"], new["dice"], F.lit(seed)) * (up + down) <= down
        old_closes = F.when(rise, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
        closed_share = F.when(rise == old_closes, 1.0).otherwise(0.0)
        moved = F.when(rise, up).otherwise(-down)
        with_share = lambda item, share: F.struct(item["dice"].alias("dice"), item["doc_id"].alias("doc_id"),
                                                  item["size"].alias("size"), share.alias("share"))
        still = F.when(old_closes, with_share(new, F.greatest(F.lit(0.0), F.least(F.lit(1.0), q - moved / b)))) \
            .otherwise(with_share(old, F.greatest(F.lit(0.0), F.least(F.lit(1.0), p + moved / a))))
        done = F.when(old_closes, with_share(old, closed_share)).otherwise(with_share(new, closed_share))
        return F.struct(still.alias("open"), F.concat(state["closed"], F.array(done)).alias("closed"))

    start = F.struct(items[0].alias("open"), F.slice(items, 1, 0).alias("closed"))
    return F.aggregate(F.slice(items, F.lit(2), F.greatest(F.size(items) - 1, F.lit(0))), start, meet)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                max_copies: float = 2.0, seed: int = 17, group_rows: int = GROUP_ROWS,
                key: str = "doc_id") -> DataFrame:
    """Number of copies of each document in a mix with the target words of each source.

    Returns one row per row of ``docs``: ``doc_id, source, size`` (words),
    ``source_size``, ``target`` and ``copies``.  Null texts have no words and null
    sources form a source of their own, last in order.  Documents without words
    get the whole copies of their source and take no part in the rounding.
    The same rows and seed give the same mix.  Rows repeated with their doc_id
    are rounded one by one.  ``key`` names the column that is returned as
    ``doc_id``; it also replaces null ids in the draw.
    """
    sized = saved(docs.select(F.col(key).alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64(F.coalesce("doc_id", key), F.lit(seed)).alias("dice")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.sum((F.col("size") > 0).cast("long")).alias("docs"))
    targets = saved(source_targets(per_source, weights, total_share, max_copies)
                    .join(per_source.select(F.col("source").alias("s"), "docs"), F.col("source").eqNullSafe(F.col("s")))
                    .drop("s").withColumn("due", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                          .otherwise(0.0)))
    due = targets.select(F.col("source").alias("s"), "source_size", "target", "docs",
                         F.floor("due").alias("whole"), (F.col("due") - F.floor("due")).alias("share"))
    placed = sized.join(due, sized.source.eqNullSafe(due.s)).drop("s")
    rounded = F.col("size").cast("double") * F.col("share") > 0
    flat = placed.where(~rounded).select("doc_id", "source", "size", F.lit(0.0).alias("share"))
    level = placed.where(rounded).select("source", "docs", F.struct(
        "dice", "doc_id", F.col("size").cast("double").alias("size"),
        "share").alias("item"))
    depth, closed = 0, flat
    while True:
        groups = F.ceil(F.col("docs") / group_rows)
        step = saved(level.groupBy("source", groups.alias("docs"),
                                   F.pmod(F.xxhash64("item.dice", F.lit(depth)), groups).alias("part"))
                     .agg(F.sort_array(F.collect_list("item")).alias("items"))
                     .select("source", "docs", round_in_pairs(F.col("items"), seed + depth).alias("r")))
        closed = closed.union(step.select("source", F.explode("r.closed").alias("item")).select(
            "item.doc_id", "source", F.col("item.size").cast("long"), "item.share"))
        level = step.select("source", "docs", F.col("r.open").alias("item"))
        depth += 1
        if step.where("docs > 1").isEmpty():
            break
    last = level.select("item.doc_id", "source", F.col("item.size").cast("long"), F.when(
        uniform("item.dice", F.lit(seed - 1)) < F.col("item.share"), 1.0).otherwise(0.0).alias("share"))
    return (closed.union(last).join(due.drop("share", "docs"), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.col("share")).cast("long").alias("copies")))
