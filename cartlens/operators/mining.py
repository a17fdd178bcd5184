"""Market basket mining: baskets of best sellers, frequent itemsets and association rules.

Baskets are the distinct best-selling names of each order.  Mining is
level-wise (Apriori): identical baskets are first collapsed into one row with
a weight, then frequent (k-1)-sets found in a basket are extended by the
basket's later items, counted with a map-side aggregate and pruned to the
frequent ones before the next level.  The search stops at ``max_len``, so
long correlated baskets never expand beyond it.  Everything runs as
higher-order SQL functions inside Spark's code generation; no Python runs
per row.  Rules are derived from the itemsets, so a rule may have several
items on either side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import SWEEP_SUPPORTS, Mining
from cartlens.runtime import ensure_checkpoint_dir

RULE_COLUMNS = ["rule_rank", "rule", "antecedents", "consequents", "antecedent_support", "consequent_support",
                "support", "confidence", "lift", "rule_score", "retail_use"]
BUNDLE_USE = "Best for bundle or checkout recommendation"
SHELF_USE = "Good for shelf placement or coupon test"
TEST_USE = "Use carefully as a test rule"
#: Frequent sets that are broadcast, at most about 30 MB.
BROADCAST_SETS = 200_000


def top_names(strategy: DataFrame, top_n: int) -> DataFrame:
    """Names ranked 1..top_n in the product table (at most ``top_n`` rows)."""
    return strategy.where(F.col("product_rank") <= top_n).select("product_name")


def build_baskets(fact: DataFrame, names: DataFrame) -> DataFrame:
    """(order_id, items): the distinct top names of each order, sorted by code point.

    The top-name list has at most ``top_n`` rows and is broadcast; orders
    without a top name vanish.
    """
    return (fact.join(F.broadcast(names), "product_name", "left_semi")
            .groupBy("order_id").agg(F.sort_array(F.collect_set("product_name")).alias("items")))


def basket_matrix(baskets: DataFrame, names: list[str]) -> DataFrame:
    """One-hot view: one boolean column per top name (``names`` is bounded by ``top_n``).

    Tables can't have columns that differ only in case, so a name that equals an
    earlier column but for its case gets a number: "banana (2)".
    """
    columns, taken = [], {"order_id"}
    for name in sorted(names):
        column, number = name, 1
        while column.lower() in taken:
            number += 1
            column = f"{name} ({number})"
        taken.add(column.lower())
        columns.append(F.array_contains("items", name).alias(column))
    return baskets.select("order_id", *columns)


def weighted_baskets(baskets: DataFrame) -> DataFrame:
    """Identical item lists collapsed to one row with a weight ``w`` (partial aggregation)."""
    return baskets.groupBy("items").agg(F.count(F.lit(1)).alias("w"))


def _frequent(counts: DataFrame, n_baskets: int, min_support: float) -> DataFrame:
    sup = F.col("freq") / F.lit(float(n_baskets))
    return counts.where(sup >= F.lit(min_support)).withColumn("support", sup)


def _holding(rows: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among the frequent items or sets.

    Their number is bounded by the support and the number of best sellers, not by
    the baskets.  Up to ``BROADCAST_SETS`` of them are sent to every task, so that
    no basket item is shuffled; more are joined as Spark sees fit.
    """
    few = sets.limit(BROADCAST_SETS + 1).count() <= BROADCAST_SETS
    return rows.join(F.broadcast(sets) if few else sets, column, "left_semi")


def frequent_itemsets(baskets: DataFrame, min_support: float, max_len: int = 3,
                      n_baskets: int | None = None) -> DataFrame:
    """Every set of 1..``max_len`` names with ``freq / N >= min_support``.

    Columns: items (sorted), item_count, freq, support.  Each level is
    checkpointed to the cluster's checkpoint folder so the plan of the next
    level starts from stored rows.
    """
    spark = baskets.sparkSession
    ensure_checkpoint_dir(spark)
    n = baskets.count() if n_baskets is None else n_baskets
    schema = "items array<string>, item_count int, freq bigint, support double"
    if n == 0:
        return spark.createDataFrame([], schema)
    wb = weighted_baskets(baskets).checkpoint()
    # Level 1: item counts.
    singles = wb.select(F.explode("items").alias("item"), "w")
    f1 = _frequent(singles.groupBy("item").agg(F.sum("w").alias("freq")), n, min_support).checkpoint()
    levels = [f1.select(F.array("item").alias("items"), "freq", "support")]
    # Per basket, the frequent 1-sets it holds, with the position of their last item.
    cur = (_holding(wb.select("items", "w", F.posexplode("items").alias("last", "item")), f1.select("item"), "item")
           .select("items", "w", F.array("item").alias("set"), "last"))
    for k in range(2, max_len + 1):
        ext = cur.select("items", "w", "set", "last",
                         F.posexplode(F.slice("items", F.col("last") + 2, F.lit(1 << 20))).alias("off", "item"))
        ext = ext.select("items", "w", F.concat("set", F.array("item")).alias("set"),
                         (F.col("last") + 1 + F.col("off")).alias("last"))
        counts = ext.groupBy("set").agg(F.sum("w").alias("freq"))
        fk = _frequent(counts, n, min_support).checkpoint()
        if fk.isEmpty():
            break
        levels.append(fk.select(F.col("set").alias("items"), "freq", "support"))
        if k < max_len:
            cur = _holding(ext, fk.select("set"), "set")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("items", F.size("items").cast("int").alias("item_count"),
                      F.col("freq").cast("bigint"), "support")


def frequent_itemsets_fpgrowth(baskets: DataFrame, min_support: float, max_len: int = 3) -> DataFrame:
    """The same itemsets through MLlib's FP-Growth, cut to ``max_len`` items afterwards."""
    from pyspark.ml.fpm import FPGrowth
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, item_count int, freq bigint, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") <= max_len)
    return sets.select(F.sort_array("items").alias("items"), F.size("items").cast("int").alias("item_count"),
                       F.col("freq").cast("bigint"), (F.col("freq") / F.lit(float(n))).alias("support"))


def mine_itemsets(baskets: DataFrame, params: Mining = Mining(), n_baskets: int | None = None) -> DataFrame:
    if params.algorithm == "fpgrowth":
        return frequent_itemsets_fpgrowth(baskets, params.min_support, params.max_len)
    return frequent_itemsets(baskets, params.min_support, params.max_len, n_baskets)


def itemset_report(itemsets: DataFrame, n: int = 150) -> DataFrame:
    """The ``n`` strongest itemsets as text, by support, then size, then text."""
    text = F.array_join("items", ", ")
    w = Window.orderBy(F.desc("support"), F.desc("item_count"), F.asc("itemset"))
    return (itemsets.withColumn("itemset", text)
            .withColumn("report_rank", F.row_number().over(w).cast("int"))
            .where(F.col("report_rank") <= n)
            .select("report_rank", "itemset", "item_count", "support"))


def retail_use(lift, confidence):
    return (F.when((lift >= 2) & (confidence >= 0.15), F.lit(BUNDLE_USE))
             .when(lift >= 1.5, F.lit(SHELF_USE))
             .otherwise(F.lit(TEST_USE)))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.05, min_lift: float = 1.1) -> DataFrame:
    """Every split of every frequent 2+ itemset into antecedents and consequents, scored.

    Splits are enumerated as bit masks over the (sorted) items; both sides'
    supports come from equi-joins on the sorted item arrays.  The itemset
    table is bounded by the mining parameters (top_n and max_len), not by
    the data, and is broadcast when within the size bound.
    """
    sup = itemsets.select(F.col("items").alias("_k"), F.col("support").alias("_s"))
    multi = itemsets.where(F.col("item_count") >= 2)
    splits = multi.select("items", "support",
                          F.explode(F.expr("sequence(1, shiftleft(1, item_count) - 2)")).alias("m"))
    splits = splits.select(
        "support",
        F.expr("filter(items, (x, i) -> shiftright(m, i) & 1 = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> shiftright(m, i) & 1 = 0)").alias("consequents"))
    a = sup.select(F.col("_k").alias("antecedents"), F.col("_s").alias("antecedent_support"))
    c = sup.select(F.col("_k").alias("consequents"), F.col("_s").alias("consequent_support"))
    rules = splits.join(a, "antecedents").join(c, "consequents")
    rules = (rules.withColumn("confidence", F.col("support") / F.col("antecedent_support"))
             .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
             .where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift)))
    return score_rules(rules)


def score_rules(rules: DataFrame) -> DataFrame:
    """Rule text, score, retail use and rank (score, lift, confidence descending, then text)."""
    text = F.concat(F.array_join("antecedents", ", "), F.lit(" → "), F.array_join("consequents", ", "))
    scored = (rules.withColumn("rule", text)
              .withColumn("rule_score", F.col("confidence") * F.col("lift"))
              .withColumn("retail_use", retail_use(F.col("lift"), F.col("confidence"))))
    w = Window.orderBy(F.desc("rule_score"), F.desc("lift"), F.desc("confidence"), F.asc("rule"))
    return scored.withColumn("rule_rank", F.row_number().over(w).cast("int")).select(*RULE_COLUMNS)


def mining_summary(baskets: DataFrame, itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    i = itemsets.agg(F.count(F.lit(1)).alias("itemsets"))
    r = rules.agg(F.count(F.lit(1)).alias("rules"), F.coalesce(F.avg("lift"), F.lit(0.0)).alias("avg_lift"))
    b = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    p = baskets.select(F.explode("items").alias("x")).agg(F.count_distinct("x").alias("products"))
    return i.crossJoin(r).crossJoin(b).crossJoin(p).select("itemsets", "rules", "avg_lift", "baskets", "products")


def support_sweep(baskets: DataFrame, params: Mining = Mining(), supports=SWEEP_SUPPORTS) -> DataFrame:
    """Itemset and rule counts, mean lift and confidence for several minimum supports.

    Mines once at the lowest support; a higher threshold keeps exactly the
    itemsets (and rules, whose support is their itemset's) at or above it.
    """
    spark = baskets.sparkSession
    itemsets = frequent_itemsets(baskets, min(supports), params.max_len)
    rules = association_rules(itemsets, params.min_confidence, params.min_lift)
    thresholds = spark.createDataFrame([(float(s),) for s in supports], "min_support double")
    # At most six thresholds: the non-equi joins below broadcast them.
    i = (F.broadcast(thresholds).join(itemsets, F.col("support") >= F.col("min_support"), "left")
         .groupBy("min_support").agg(F.count("items").alias("itemsets")))
    r = (F.broadcast(thresholds).join(rules.select("support", "lift", "confidence"),
                                      F.col("support") >= F.col("min_support"), "left")
         .groupBy("min_support").agg(F.count("lift").alias("rules"),
                                     F.coalesce(F.avg("lift"), F.lit(0.0)).alias("avg_lift"),
                                     F.coalesce(F.avg("confidence"), F.lit(0.0)).alias("avg_confidence")))
    return i.join(r, "min_support").orderBy("min_support")


def sample_size_for(error: float, failure: float = 1e-6) -> int:
    """Baskets needed so one support estimate is within ``error`` with prob. 1 - failure (Hoeffding)."""
    return int(math.ceil(math.log(2.0 / failure) / (2.0 * error * error)))


def sampled_frequent_pairs(baskets: DataFrame, min_support: float = 0.005, error: float = 0.002,
                           seed: int = 42, sample_size: int | None = None) -> DataFrame:
    """Pairs whose support, estimated on a uniform hash sample of baskets, reaches ``min_support``.

    The sample holds about ``sample_size`` baskets, by default ``sample_size_for(error)`` (all
    of them when there are fewer), so each estimate is within ``error`` of the exact
    support with high probability; pairs are counted on the weighted sample.
    """
    n = baskets.count()
    schema = "items array<string>, support double"
    if n == 0:
        return baskets.sparkSession.createDataFrame([], schema)
    fraction = min(1.0, (sample_size or sample_size_for(error)) / n)
    picked = F.abs(F.xxhash64(F.lit(seed), "order_id")) % F.lit(1_000_000) < F.lit(int(fraction * 1_000_000))
    sample = baskets.where(picked) if fraction < 1.0 else baskets
    m = sample.count()
    wb = weighted_baskets(sample)
    pairs = wb.select("w", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("items") - 1, F.lit(1))),
        lambda i: F.transform(F.slice("items", i + 1, F.lit(1 << 20)),
                              lambda y: F.array(F.element_at("items", i), y))))).alias("items"))
    pairs = pairs.where(F.size("items") == 2)
    counts = pairs.groupBy("items").agg(F.sum("w").alias("freq"))
    return (counts.withColumn("support", F.col("freq") / F.lit(float(m)))
            .where(F.col("support") >= min_support).select("items", "support"))


# Equivalent SQL (DuckDB dialect), an independent statement of the result used by the tests, for baskets, itemsets of up to three items and rules.
def baskets_sql_cte(top_n: int = 100) -> str:
    return f"""
top_names AS (SELECT product_name FROM strategy WHERE product_rank <= {top_n}),
baskets AS (
  SELECT order_id, list_sort(list(DISTINCT product_name)) AS items
  FROM fact WHERE product_name IN (SELECT product_name FROM top_names) GROUP BY order_id
)"""


def itemsets_sql_cte(min_support: float = 0.005) -> str:
    return f"""
nb AS (SELECT count(*) AS n FROM baskets),
bi AS (SELECT order_id, unnest(items) AS item FROM baskets),
c1 AS (SELECT [item] AS items, count(*) AS freq FROM bi GROUP BY item),
c2 AS (SELECT [a.item, b.item] AS items, count(*) AS freq FROM bi a JOIN bi b
       ON a.order_id = b.order_id AND a.item < b.item GROUP BY a.item, b.item),
c3 AS (SELECT [a.item, b.item, c.item] AS items, count(*) AS freq FROM bi a
       JOIN bi b ON a.order_id = b.order_id AND a.item < b.item
       JOIN bi c ON b.order_id = c.order_id AND b.item < c.item GROUP BY a.item, b.item, c.item),
itemsets AS (
  SELECT items, CAST(len(items) AS INTEGER) AS item_count, CAST(freq AS BIGINT) AS freq,
         freq / (SELECT n FROM nb) AS support
  FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3)
  WHERE freq / (SELECT n FROM nb) >= CAST('{min_support!r}' AS DOUBLE)
)"""


def rules_sql_cte(min_confidence: float = 0.05, min_lift: float = 1.1) -> str:
    """Rules from the ``itemsets`` CTE: every split of 2- and 3-item sets, scored and ranked."""
    return f"""
splits AS (
  SELECT items, support, [items[1]] AS a, [items[2]] AS c FROM itemsets WHERE item_count = 2
  UNION ALL SELECT items, support, [items[2]], [items[1]] FROM itemsets WHERE item_count = 2
  UNION ALL SELECT items, support, [items[1]], [items[2], items[3]] FROM itemsets WHERE item_count = 3
  UNION ALL SELECT items, support, [items[2]], [items[1], items[3]] FROM itemsets WHERE item_count = 3
  UNION ALL SELECT items, support, [items[3]], [items[1], items[2]] FROM itemsets WHERE item_count = 3
  UNION ALL SELECT items, support, [items[1], items[2]], [items[3]] FROM itemsets WHERE item_count = 3
  UNION ALL SELECT items, support, [items[1], items[3]], [items[2]] FROM itemsets WHERE item_count = 3
  UNION ALL SELECT items, support, [items[2], items[3]], [items[1]] FROM itemsets WHERE item_count = 3
),
rules0 AS (
  SELECT s.a AS antecedents, s.c AS consequents, ia.support AS antecedent_support,
         ic.support AS consequent_support, s.support, s.support / ia.support AS confidence,
         s.support / ia.support / ic.support AS lift
  FROM splits s JOIN itemsets ia ON ia.items = s.a JOIN itemsets ic ON ic.items = s.c
),
rules AS (
  SELECT CAST(row_number() OVER (ORDER BY confidence * lift DESC, lift DESC, confidence DESC, rule) AS INTEGER)
           AS rule_rank, *
  FROM (
    SELECT array_to_string(antecedents, ', ') || ' → ' || array_to_string(consequents, ', ') AS rule,
           antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
           confidence * lift AS rule_score,
           CASE WHEN lift >= 2 AND confidence >= CAST('0.15' AS DOUBLE) THEN '{BUNDLE_USE}'
                WHEN lift >= CAST('1.5' AS DOUBLE) THEN '{SHELF_USE}'
                ELSE '{TEST_USE}' END AS retail_use
    FROM rules0
    WHERE confidence >= CAST('{min_confidence!r}' AS DOUBLE) AND lift >= CAST('{min_lift!r}' AS DOUBLE)
  )
)"""


def _mining_prefix(top_n: int = 100, min_support: float = 0.005) -> str:
    from cartlens.operators.fact import FACT_CTE
    from cartlens.operators.products import PRODUCT_STRATEGY_CTE
    return ("WITH " + FACT_CTE + "," + PRODUCT_STRATEGY_CTE + "," + baskets_sql_cte(top_n) + ","
            + itemsets_sql_cte(min_support) + "," + rules_sql_cte())


BUILD_BASKETS_SQL = _mining_prefix() + "\nSELECT order_id, items FROM baskets"
FREQUENT_ITEMSETS_SQL = _mining_prefix() + "\nSELECT items, item_count, freq, support FROM itemsets"
MINE_BASKET_RULES_SQL = _mining_prefix() + "\nSELECT * FROM rules"
MINING_SUMMARY_SQL = _mining_prefix() + """
SELECT (SELECT count(*) FROM itemsets) AS itemsets, (SELECT count(*) FROM rules) AS rules,
       coalesce((SELECT avg(lift) FROM rules), 0) AS avg_lift, (SELECT count(*) FROM baskets) AS baskets,
       (SELECT count(DISTINCT item) FROM bi) AS products"""
ITEMSET_REPORT_SQL = _mining_prefix() + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY support DESC, item_count DESC, array_to_string(items, ', '))
              AS INTEGER) AS report_rank,
         array_to_string(items, ', ') AS itemset, item_count, support
  FROM itemsets) WHERE report_rank <= 150"""
