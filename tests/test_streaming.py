"""Streaming jobs end with the same tables as their batch counterparts, also when run again."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.plans import jobs
from tests.oracle import assert_same


def test_stream_product_sales_equal_batch(spark, sf001):
    got = jobs.stream_product_sales(spark, sf001)
    want = jobs.product_sales(spark, sf001).select("product_name", "orders", "units", "avg_cart_position",
                                                   "reorder_rate").toPandas()
    assert_same(got, want, ["product_name"])


def test_stream_order_upsert_keeps_latest(spark, sf001):
    got = jobs.stream_order_upsert(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/basket_orders.parquet").select(
        "*", F.col("_metadata.row_index").alias("_row"))
    from pyspark.sql import Window
    w = Window.partitionBy("order_id").orderBy(F.desc("recorded_at"), F.desc("_row"))
    want = raw.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_row")
    assert got.count() == want.count()
    g = got.select(*[F.col(c).cast("string") for c in want.columns])
    x = want.select(*[F.col(c).cast("string") for c in want.columns])
    assert g.exceptAll(x).count() == 0


def test_stream_hourly_orders_within_bounds(spark, sf001):
    got = {r.window_start: r.orders for r in jobs.stream_hourly_orders(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/basket_orders.parquet").where("order_id is not null")
    hours = orders.select(F.window(F.col("placed_at").cast("timestamp"), "1 hour").start.alias("h"), "order_id",
                          ((F.col("recorded_at").cast("timestamp").cast("long")
                            - F.col("placed_at").cast("timestamp").cast("long")) <= 86400)
                          .alias("on_time"))
    bounds = hours.groupBy("h").agg(F.count_distinct("order_id").alias("hi"),
                                    F.count_distinct(F.when(F.col("on_time"), F.col("order_id"))).alias("lo")).collect()
    for b in bounds:
        if b.lo > 0:
            assert b.h in got
        if b.h in got:
            assert b.lo <= got[b.h] <= b.hi


def test_stream_carts_and_lookups_equal_batch(spark, sf001):
    assert_same(jobs.stream_cart_recommendations(spark, sf001),
                jobs.recommend_for_carts(spark, sf001).toPandas(), ["cart_id", "recommended_product"])
    assert_same(jobs.stream_lookup_answers(spark, sf001), jobs.lookup_products(spark, sf001).toPandas(),
                ["request_id"])
