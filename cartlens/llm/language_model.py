"""Scores of texts under a hierarchical Pitman-Yor language model.

Every word is drawn in the restaurant of the word before it.  Customers sit at
tables that serve words; each new table is a customer of the parent restaurant,
which all contexts share.  Every word has a restaurant of its own, so what the
model knows about word order grows with the corpus.

Gibbs sweeps draw the number of tables of each word in each restaurant given all
others.  An auxiliary gamma variable per restaurant makes these draws independent
of each other, so the pairs of words are spread over all tasks, however many of
them share a context.  The predictive probabilities of several sweeps are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import saved, with_python

#: The most pairs of words whose probabilities every task holds (24 bytes each); others are joined.
HELD_PAIRS = 1 << 19
#: Customers up to which tables are drawn from their exact distribution; beyond, from a binomial one.
EXACT = 512
#: Gibbs sweeps, those left out of the average, and the strength of the restaurants.
SWEEPS, BURN_IN, STRENGTH = 5, 2, 1.0
#: The token after the last word, and the context of the first; no word is empty.
END = np.uint64(xxh64_intdigest(b"")).view(np.int64)


def word_ids(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, A-Z in lower case, and of the end token."""
    words = text.encode().lower().split() if text else []
    words.append(b"")
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of word hashes."""
    mixed = contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def count_pairs(texts: DataFrame) -> DataFrame:
    """``context, word, seen``: how often each word follows each other one in the column ``text``.

    The end token is also the context of the first word, so every word is a
    context as often as it occurs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [word_ids(t.as_py()) for t in batch["text"]]
                words, contexts = np.concatenate(found), np.concatenate([np.roll(f, 1) for f in found])
                _, first, seen = np.unique(pair_keys(contexts, words), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(contexts[first]), pa.array(words[first]), pa.array(seen)],
                                                 ["context", "word", "seen"])

    return (texts.select("text").mapInArrow(count, "context long, word long, seen long")
            .groupBy("context", "word").agg(F.sum("seen").alias("seen")))


def discount(once: int, twice: int) -> float:
    """Discount of a restaurant, estimated from the dishes served once and twice."""
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


@cache
def seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers (row) at t tables (column), up to EXACT."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0.0
    tables = np.arange(1, EXACT + 1)
    for n in range(1, EXACT):
        with np.errstate(invalid="ignore", divide="ignore"):
            stay = ways[n, 1:] + np.log(np.where(tables <= n, n - discount * tables, 1.0))
        ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], stay)
    return ways


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, keys: np.ndarray,
                seed: int) -> np.ndarray:
    """Number of tables of dishes with so many customers, each drawn given its restaurant.

    t tables have probability in proportion to ``weight`` ** t times the weight of
    their seatings.  The draw depends on key and seed alone.  Beyond EXACT
    customers, a binomial number with the mean and variance of the saddle point
    stands for all tables but the first.
    """
    dice = (pair_keys(keys, np.full(len(keys), seed, np.int64)) >> np.uint64(11)) / float(1 << 53)
    tables, order = np.minimum(customers, 1), np.argsort(customers, kind="stable")
    numbers, starts = np.unique(customers[order], return_index=True)
    for n, at in zip(numbers.tolist(), np.split(order, starts[1:]), strict=True):
        if 1 < n <= EXACT:
            chances = seatings(discount)[n, 1:n + 1] + np.log(weight[at])[:, None] * np.arange(1, n + 1)
            sums = np.exp(chances - chances.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[at] = 1 + (sums < dice[at, None] * sums[:, -1:]).sum(axis=1).clip(max=n - 1)
        elif n > EXACT:
            low, high = np.full(len(at), -80.0), np.zeros(len(at))  # log of 1 - z at the saddle point z
            for _ in range(60):
                middle = (low + high) / 2
                over = np.log(weight[at]) + np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(n)
                low, high = np.where(over, middle, low), np.where(over, high, middle)
            rest = np.exp(low)
            mean = weight[at] / discount * -np.expm1(discount * low)
            share = (n * rest / (1 - discount * (1 - rest)) / mean).clip(1e-9, 1 - 1e-9)
            for i, m, p in zip(at, mean, share, strict=True):
                random = np.random.default_rng([seed, int(dice[i] * (1 << 53))])
                tables[i] = 1 + min(n - 1, random.binomial(max(1, round(m / p)), min(1.0, m / max(1, round(m / p)))))
    return tables


def drawn(context: Column | str, word: Column | str, customers: Column | str, weight: Column, discount: float,
          seed: int) -> Column:
    """``draw_tables`` for columns."""
    @F.arrow_udf("long")
    def draw(contexts: pa.Array, words: pa.Array, seen: pa.Array, weights: pa.Array) -> pa.Array:
        keys = pair_keys(contexts.to_numpy(), words.to_numpy()).view(np.int64)
        return pa.array(draw_tables(seen.to_numpy(), weights.to_numpy(), discount, keys, seed))

    return draw(context, word, customers, weight)


def pull(word: Column | str, tables: Column | str, discount: float, strength: float, seed: int) -> Column:
    """The auxiliary variable of each word's restaurant: ``discount`` times a gamma variable."""
    @F.arrow_udf("double")
    def draw(words: pa.Array, tables: pa.Array) -> pa.Array:
        shape = strength / discount + tables.to_numpy() - 1 / 3
        out, left, step = np.zeros(len(shape)), np.arange(len(shape)), 0
        while len(left):  # Marsaglia and Tsang's method; few are left after the first step
            keys = words.to_numpy()[left]
            a, b, c = (((pair_keys(keys, np.full(len(keys), 1000 * seed + 3 * step + i, np.int64)) >> np.uint64(11))
                        + 0.5) / float(1 << 53) for i in range(3))
            normal = np.sqrt(-2 * np.log(a)) * np.cos(2 * np.pi * b)
            cube = np.maximum(1e-12, 1 + normal / np.sqrt(9 * shape[left])) ** 3
            taken = np.log(c) < normal ** 2 / 2 + shape[left] * (1 - cube + np.log(cube))
            out[left[taken]] = (shape[left] * cube)[taken]
            left, step = left[~taken], step + 1
        return pa.array(discount * out)

    return draw(word, tables)


def sample_restaurants(pairs: DataFrame, sweeps: int, burn_in: int, strength: float,
                       seed: int) -> tuple[DataFrame, DataFrame, list[float]]:
    """Gibbs sweeps over the restaurants of all words in ``pairs``.

    Returns ``word, seen, chances, backs`` with, per sweep that counts, the word's
    probability in the shared restaurant and the weight of that restaurant after
    the word; ``context, word, seen, kept`` with the pairs' customers less the mean
    discount of their tables; and the shared probability of an unseen word per sweep.
    """
    once, twice = pairs.agg(F.expr("count_if(seen = 1)"), F.expr("count_if(seen = 2)")).first()
    less, random = discount(once, twice), np.random.default_rng(seed)
    one = F.expr("count_if(seen = 1)")
    # pairs seen once have one table in every sweep, so only their numbers are needed
    state = saved(pairs.groupBy(F.col("context").alias("word"))
                  .agg(F.sum("seen").alias("seen"), one.alias("own_once"), F.count("*").alias("tables"))
                  .join(pairs.groupBy("word").agg(one.alias("sent_once"), F.count("*").alias("sent")), "word")
                  .withColumns({c: F.expr("array()").cast("array<double>") for c in ("chances", "backs", "pulls")}))
    repeated = saved(pairs.where("seen > 1"))
    kinds = top_tables = state.count()
    even, unseen = 1 / (kinds + 1), []
    for sweep in range(sweeps):
        weight = F.lit(float(less * random.gamma(strength / less + top_tables) * even))
        topped = state.withColumn("top", drawn("word", "word", "sent", weight, less, seed + 2 * sweep))
        top_tables, customers = topped.agg(F.coalesce(F.sum("top"), F.lit(0)), F.coalesce(F.sum("sent"), F.lit(0))).first()
        spread = (strength + less * top_tables) * even
        ready = topped.select(
            "*", ((F.col("sent") - less * F.col("top") + spread) / (strength + customers)).alias("chance"),
            pull("word", "tables", less, strength, seed + sweep).alias("pull"))
        ready = saved(ready.drop("top", "tables", "sent"))
        busy = ready.where("seen > 1")
        seated = (repeated.join(busy.select(F.col("word").alias("context"), "pull"), "context")
                  .join(busy.select("word", "chance"), "word")
                  .select("context", "word", drawn("context", "word", "seen", F.col("pull") * F.col("chance"), less,
                                                   seed + 2 * sweep + 1).alias("t")))
        moved = (seated.select(F.explode(F.array(
            F.struct(F.col("context").alias("word"), F.col("t").alias("own"), F.lit(0).cast("long").alias("up")),
            F.struct("word", F.lit(0).cast("long").alias("own"), F.col("t").alias("up")))).alias("m"))
            .groupBy("m.word").agg(F.sum("m.own").alias("own"), F.sum("m.up").alias("up")))
        tables = F.col("own_once") + F.coalesce("own", F.lit(0))
        state = ready.join(moved, "word", "left").withColumns(
            {"tables": tables, "sent": F.col("sent_once") + F.coalesce("up", F.lit(0))}).drop("own", "up")
        if sweep >= burn_in:
            unseen.append(spread / (strength + customers))
            back = (strength + less * F.col("tables")) / (strength + F.col("seen"))
            state = state.withColumns({"chances": F.concat("chances", F.array("chance")),
                                       "backs": F.concat("backs", F.array(back)),
                                       "pulls": F.concat("pulls", F.array("pull"))})
        state = saved(state.drop("chance", "pull"))
    busy, counted = state.where("seen > 1"), range(burn_in, sweeps)
    # the draws depend on their keys alone, so they are made again instead of being stored
    again = (repeated.join(busy.select(F.col("word").alias("context"), "pulls"), "context")
             .join(busy.select("word", "chances"), "word"))
    tables = [drawn("context", "word", "seen", F.col("pulls")[i] * F.col("chances")[i], less, seed + 2 * s + 1)
              for i, s in enumerate(counted)]
    kept = F.col("seen") - less * sum(tables[1:], tables[0]) / len(tables)
    singles = pairs.where("seen = 1").select("context", "word", "seen", F.lit(1 - less).alias("kept"))
    return (state.select("word", "seen", "chances", "backs"),
            saved(again.select("context", "word", "seen", kept.alias("kept"))).union(singles), unseen)


def score_texts(docs: DataFrame, training: DataFrame, sweeps: int = SWEEPS, burn_in: int = BURN_IN,
                strength: float = STRENGTH, seed: int = 3) -> DataFrame:
    """Log10 probability of each text under a model of the texts in ``training``.

    Returns one row per row of ``docs``: ``doc_id, n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens, base_score`` (under
    add-0.1 word frequencies) and ``score``.  Null and empty texts are one end
    token.  An empty training table leaves all words unseen.
    """
    with_python(docs)
    pairs = saved(count_pairs(training))
    words, seated, unseen = sample_restaurants(pairs, sweeps, burn_in, strength, seed)
    total, kinds = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()

    def rated(found: DataFrame) -> DataFrame:
        """``found`` (``context, word, kept``) with ``known``, ``base`` and ``score`` of the word."""
        before = words.select(F.col("word").alias("context"), F.col("seen").alias("context_seen"), "backs")
        after = words.select("word", F.col("seen").alias("word_seen"), "chances")
        shared = F.zip_with(F.coalesce("backs", F.array(*[F.lit(1.0)] * len(unseen))),
                            F.coalesce("chances", F.array(*map(F.lit, unseen))), lambda b, c: b * c)
        chance = (F.coalesce(F.col("kept") / (strength + F.col("context_seen")), F.lit(0.0))
                  + F.aggregate(shared, F.lit(0.0), lambda a, x: a + x) / len(unseen))
        base = (F.coalesce("word_seen", F.lit(0)) + 0.1) / (total + 0.1 * (kinds + 1))
        return found.join(before, "context", "left").join(after, "word", "left").withColumns(
            {"known": F.col("word_seen").isNotNull().cast("long"), "base": F.log10(base), "score": F.log10(chance)})

    # the smallest count whose pairs, with all more frequent ones, every task can hold
    least, held = 1 << 62, 0
    histogram = pairs.where("seen > 1").groupBy(F.least("seen", F.lit(100_000)).alias("seen")).count()
    for row in sorted(histogram.collect(), key=lambda r: -r["seen"]):
        if (held := held + row["count"]) > HELD_PAIRS:
            break
        least = row["seen"]
    common = rated(seated.where(F.col("seen") >= least)).select("context", "word", "base", "score").toArrow()
    keys = pair_keys(common["context"].to_numpy(), common["word"].to_numpy())
    order = np.argsort(keys)
    keys = keys[order]
    held_base, held_score = (np.append(common[c].to_numpy()[order], 0.0) for c in ("base", "score"))

    @F.arrow_udf("struct<n_tokens:long,held:long,base:double,score:double,rest:array<struct<context:long,word:long>>>")
    def first_part(texts: pa.Array) -> pa.Array:
        rows, contexts, words = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text in texts:
            found = word_ids(text.as_py())
            before = np.roll(found, 1)
            key = pair_keys(before, found)
            at = np.searchsorted(keys, key)
            at[at < len(keys)] = np.where(keys[at[at < len(keys)]] == key[at < len(keys)], at[at < len(keys)], len(keys))
            rest = at == len(keys)
            contexts.append(before[rest])
            words.append(found[rest])
            rows.append((len(found), len(found) - int(rest.sum()), held_base[at].sum(), held_score[at].sum()))
        n, known, base, score = zip(*rows, strict=True) if rows else ((),) * 4
        ends = np.cumsum([0, *map(len, words[1:])], dtype=np.int32)
        rest = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(np.concatenate(contexts)), pa.array(np.concatenate(words))], ["context", "word"]))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
             pa.array(score, pa.float64()), rest], ["n_tokens", "held", "base", "score", "rest"])

    partly = saved(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                               first_part(F.col("text")).alias("p")).select("doc_id", "row", "p.*"))
    rest = rated(partly.select("row", F.explode("rest").alias("r")).select("row", "r.*")
                 .join(seated.where(F.col("seen") < least).select("context", "word", "kept"), ["context", "word"], "left"))
    more = rest.groupBy("row").agg(F.sum("known").alias("more"), F.sum("base").alias("more_base"),
                                   F.sum("score").alias("more_score"))
    zero = F.lit(0)
    return partly.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
