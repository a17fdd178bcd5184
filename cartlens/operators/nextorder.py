"""Which products shoppers will buy again in their latest order.

The model learns from an earlier window: it predicts each shopper's last earlier
order from the orders before it.  The same features over all earlier orders then
give the chances for the latest order, whose lines are never read.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import safe_div
from cartlens.operators.fact import BROADCAST_PRODUCTS
from cartlens.runtime import sent_if_few, stored

#: Weight that a purchase keeps with every further order, in the feature ``recent``.
FADING = 0.8
FEATURES = ["times", "share", "pace", "recent", "orders_since", "days_since", "in_last", "repeats", "orders", "basket"]


def _window(cut: Column, stop: Column, last_placed: Column) -> dict[str, Column]:
    """Aggregates over the purchases of one shopper and product whose order number is up to ``cut``."""
    inside = F.col("order_number") <= cut
    return {
        "count": F.count_if(inside), "first": F.min(F.when(inside, F.col("order_number"))),
        "last": F.max(F.when(inside, F.col("order_number"))),
        "placed": F.max(F.when(inside, F.col("placed_at"))),
        "weight": F.sum(F.when(inside, F.pow(F.lit(FADING), cut - F.col("order_number")))),
        "cut": F.first(cut), "target": F.first(last_placed), "bought": F.count_if(F.col("order_number") == stop),
    }


def purchase_windows(earlier: DataFrame) -> DataFrame:
    """Two rows per shopper and product bought earlier: one to learn from and one to predict with.

    ``earlier`` has one row per product of an earlier order (``user_id``,
    ``product_id``, ``order_number``, ``placed_at``).  With ``latest`` false, the
    row describes the purchases before the shopper's last earlier order and
    ``bought`` tells if that order has the product; with ``latest`` true it
    describes all of them.
    """
    shoppers = earlier.groupBy("user_id").agg(
        F.max("order_number").alias("last_order"), F.max("placed_at").alias("last_placed"),
        (F.count("*") / F.count_distinct("order_number")).alias("basket"))
    rows = earlier.join(shoppers, "user_id")
    learn = _window(F.col("last_order") - 1, F.col("last_order"), F.col("last_placed"))
    apply = _window(F.col("last_order"), F.lit(None), F.lit(None).cast("timestamp"))
    pairs = rows.groupBy("user_id", "product_id").agg(
        F.first("basket").alias("basket"), F.struct(*[c.alias(n) for n, c in learn.items()]).alias("learn"),
        F.struct(*[c.alias(n) for n, c in apply.items()]).alias("apply"))
    both = F.explode(F.array(F.struct(F.lit(False).alias("latest"), F.col("learn").alias("w")),
                             F.struct(F.lit(True).alias("latest"), F.col("apply").alias("w"))))
    return (pairs.select("user_id", "product_id", "basket", both.alias("b"))
            .select("user_id", "product_id", "basket", "b.latest", "b.w.*").where("count > 0"))


def _features(windows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Numbers that describe how often, how regularly and how recently a shopper bought a product."""
    days = F.greatest(F.datediff("target", "placed"), F.lit(0))
    age = F.col("cut") - F.col("first") + 1
    return (windows.join(repeats, "product_id", "left")
            .withColumn("times", F.log1p("count")).withColumn("share", F.col("count") / F.col("cut"))
            .withColumn("pace", F.col("count") / age).withColumn("recent", F.coalesce("weight", F.lit(0.0)))
            .withColumn("orders_since", F.log1p(F.col("cut") - F.col("last")))
            .withColumn("days_since", F.log1p(F.coalesce(days, F.lit(0))))
            .withColumn("in_last", (F.col("last") == F.col("cut")).cast("double"))
            .withColumn("repeats", F.coalesce("repeats", F.lit(0.0)))
            .withColumn("orders", F.log1p("cut")).withColumn("basket", F.log1p("basket")))


def predict_next_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Chance that a shopper's latest order holds each product of their earlier ones.

    ``lines`` is the fact with ``eval_set``, ``order_number`` and ``placed_at``;
    ``headers`` has one row per order, with ``eval_set`` "prior" for earlier
    orders, "train" for latest ones with known lines and "test" for others.
    Returns one row per latest order and product, with ``label`` (null if the
    lines are unknown), ``score`` and ``product_rank``.  Shoppers without
    earlier lines have no rows.
    """
    earlier = lines.where("eval_set = 'prior' and user_id is not null").select(
        "user_id", "product_id", "order_number", "placed_at")
    windows = stored(purchase_windows(earlier))
    # how often shoppers come back to a product, over the earlier windows; 20 orders at the usual rate are added
    repeated, passed = F.sum(F.col("count") - 1), F.sum(F.col("cut") - F.col("first"))
    usual = windows.where("not latest").agg(F.coalesce(safe_div(repeated, passed), F.lit(0.0)).alias("usual"))
    repeats = (windows.where("not latest").groupBy("product_id").agg(repeated.alias("n"), passed.alias("of"))
               .crossJoin(F.broadcast(usual))
               .select("product_id", ((F.col("n") + 20 * F.col("usual")) / (F.col("of") + 20)).alias("repeats")))
    repeats = sent_if_few(stored(repeats), BROADCAST_PRODUCTS)  # so that windows aren't dealt by product
    latest = headers.where("eval_set in ('train', 'test') and user_id is not null").select(
        "order_id", "user_id", "eval_set", F.col("placed_at").alias("order_placed"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learn = vectors.transform(_features(windows.where("not latest"), repeats)).select(
        "features", F.least("bought", F.lit(1)).cast("double").alias("label"))
    wanted = (windows.where("latest").drop("target").join(latest, "user_id")
              .withColumnRenamed("order_placed", "target"))
    rows = vectors.transform(_features(wanted, repeats))
    rates = learn.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if rates[0] == rates[1]:
        # without both outcomes there is nothing to learn but the rate itself
        scored = rows.withColumn("score", F.lit(float(rates[2] if rates[2] is not None else 0.5)))
    else:
        model = LogisticRegression(maxIter=50, regParam=1e-6).fit(learn)
        scored = model.transform(rows.drop("label")).withColumn("score", vector_to_array("probability")[1])
    held = lines.where("eval_set = 'train'").select("order_id", "product_id", F.lit(1).alias("held"))
    place = Window.partitionBy("order_id").orderBy(F.desc("score"), "product_id")
    return (scored.join(held, ["order_id", "product_id"], "left")
            .select("order_id", "user_id", "eval_set", "product_id", F.col("count").alias("times_bought"),
                    F.when(F.col("eval_set") == "train", F.coalesce("held", F.lit(0))).cast("int").alias("label"), "score",
                    F.row_number().over(place).cast("int").alias("product_rank")))
