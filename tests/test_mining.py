"""Basket mining: the plan of the itemset search and the one-hot table."""

from __future__ import annotations

import random

from cartlens.operators import mining


def baskets_of(spark, count: int = 400):
    draw = random.Random(3)
    names = [f"item {i:02d}" for i in range(12)]
    return spark.createDataFrame([(i, sorted(draw.sample(names, draw.randint(1, 6)))) for i in range(count)],
                                 "order_id long, items array<string>")


def test_basket_items_are_not_shuffled_for_short_lists(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = baskets_of(spark).selectExpr("order_id", "explode(items) as item")
    names = rows.select("item").distinct().checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mining._holding(rows, names, "item")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_long_lists_give_the_same_itemsets(spark, monkeypatch):
    find = lambda: {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(baskets_of(spark), 0.05).collect()}
    short = find()
    monkeypatch.setattr(mining, "BROADCAST_SETS", 0)
    assert find() == short
    growth = mining.frequent_itemsets_fpgrowth(baskets_of(spark), 0.05)
    assert {tuple(r["items"]): r["freq"] for r in growth.collect()} == short


def test_names_that_differ_in_case_can_be_written(spark, tmp_path):
    baskets = spark.createDataFrame([(1, ["Banana", "banana"]), (2, ["banana"])], "order_id long, items array<string>")
    mining.basket_matrix(baskets, ["banana", "Banana"]).write.parquet(f"{tmp_path}/matrix")
    rows = spark.read.parquet(f"{tmp_path}/matrix").orderBy("order_id").collect()
    assert [tuple(r) for r in rows] == [(1, True, True), (2, False, True)]
    assert rows[0].__fields__ == ["order_id", "Banana", "banana (2)"]
