"""Secrets in texts, by fixed patterns and by character Markov models.

Three patterns find assigned passwords and keys, access key ids and long hex
strings.  Their finds and the ordinary identifiers around them train two models
of which character follows which.  Other long tokens are secrets if the model of
random strings explains them much better than the model of identifiers.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved

_KEYWORD = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]"""
#: Kind, pattern, the group that holds the secret, its least length, and what a text must match to be searched.
PATTERNS = (
    ("assign", _KEYWORD + r""" *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, _KEYWORD),
    ("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]{16}"),
    ("hex", "[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)
#: Characters that the models tell apart; they are what a token consists of.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = "[A-Za-z0-9+/_=-]{16,}"
#: The least log-likelihood ratio of a secret.
LEAST_RATIO = 12.0
#: Sightings of a character before what follows it counts as much as what is common at all.
FALL_BACK = 500


def pattern_spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Array of ``struct(start, kind, end, value)`` of a pattern's matches from left to right.

    Positions count code points.  Matches whose ``group`` is shorter than
    ``least`` are found, so that others can't overlap them, and then dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        found = F.when(F.char_length(part["value"]) >= least, F.concat(state["spans"], F.array(span))) \
            .otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def transition_ratios(secrets: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random strings over identifiers.

    Both tables have one column ``value``.  The result is ordered by first, then
    second character of ALPHABET.
    """
    size, models = len(ALPHABET), []
    for tokens in (secrets, ordinary):
        pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("value") - 1),
                                     lambda i: F.substr("value", i, F.lit(2)))).alias("pair")
        # equal tokens are counted before they are taken apart
        rows = (tokens.where(F.char_length("value") > 1).groupBy("value").count().select(pair, "count")
                .groupBy("pair").agg(F.sum("count").alias("count")))
        seen = {r["pair"]: r["count"] for r in rows.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()}
        after = {a: sum(seen.get(a + b, 0) for b in ALPHABET) for a in ALPHABET}
        # rare contexts fall back to how common the next character is at all
        total = sum(after.values()) + 0.5 * size
        share = {b: (sum(seen.get(a + b, 0) for a in ALPHABET) + 0.5) / total for b in ALPHABET}
        models.append([
            log((seen.get(a + b, 0) + FALL_BACK * share[b]) / (after[a] + FALL_BACK))
            for a in ALPHABET for b in ALPHABET])
    return [x - y for x, y in zip(*models, strict=True)]


def find_secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Secrets of each text: ``doc_id`` and ``spans``, an array of ``struct(start, kind, end, value)``.

    Spans are ordered by start, then by kind: 0 assigned value, 1 access key id,
    2 hex string, 3 random token.  Spans of the first three kinds may overlap each
    other; random tokens overlap none of them.  Null texts have none, and
    repeated rows are searched one by one.
    """
    text = F.coalesce("text", F.lit(""))
    found = [F.when(text.rlike(needs), pattern_spans(text, kind, pattern, group, least))
             for kind, (_, pattern, group, least, needs) in enumerate(PATTERNS)]
    tokens = F.when(text.rlike(TOKEN), pattern_spans(text, len(PATTERNS), TOKEN, 0, 1))
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    scanned = saved(docs.select("doc_id", F.concat(*[F.coalesce(f, empty) for f in found]).alias("base"),
                                F.coalesce(tokens, empty).alias("tokens")))

    sure = scanned.select("doc_id", F.explode("base.value").alias("value"))
    plain = F.col("text")
    for _, pattern, *_ in PATTERNS:
        plain = F.regexp_replace(plain, pattern, " ")
    words = F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("value")
    # both models learn from all texts
    ratios = transition_ratios(sure.select("value"), docs.select(words))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        code = lambda i: F.position(F.substr(value, i, F.lit(1)), F.lit(ALPHABET))
        pairs = F.sequence(F.lit(1), F.char_length(value) - 1)
        return F.aggregate(pairs, F.lit(0.0), lambda total, i: total + F.element_at(
            table, (code(i) - 1) * len(ALPHABET) + code(i + 1)))

    apart = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    random = F.filter("tokens", lambda t: apart(t) & (ratio(t["value"]) >= least_ratio))
    return scanned.select("doc_id", F.array_sort(F.concat("base", random)).alias("spans"))
