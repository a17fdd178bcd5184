"""The fact and the product table against equivalent SQL at the 0.01 sample size."""

import contextlib
import io

from cartlens.operators import fact as fact_ops
from cartlens.operators import products as product_ops
from cartlens.plans import jobs
from cartlens.sources.tables import Tables
from tests.oracle import assert_same, run_sql


def test_fact_matches_sql(spark, sf001):
    assert_same(jobs.fact_of(spark, sf001), run_sql(sf001, fact_ops.FACT_SQL), ["order_id", "product_id"])


def test_cleaning_report_matches_sql(spark, sf001):
    assert_same(jobs.cleaning_report(spark, sf001), run_sql(sf001, fact_ops.CLEANING_REPORT_SQL), ["step"])


def test_product_strategy_matches_sql(spark, sf001):
    got = jobs.product_strategy(spark, sf001)
    assert_same(got, run_sql(sf001, product_ops.PRODUCT_STRATEGY_SQL), ["product_name"])


def test_product_strategy_laws(spark, sf001):
    rows = jobs.product_strategy(spark, sf001).orderBy("product_rank").collect()
    shares = [r.cumulative_share for r in rows]
    assert shares == sorted(shares) and abs(shares[-1] - 1.0) < 1e-12
    classes = [r.product_class[0] for r in rows]
    assert classes == sorted(classes)
    assert [r.product_rank for r in rows] == list(range(1, len(rows) + 1))


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_lines_are_not_dealt_by_product_or_sorted_per_pair(spark, sf0001):
    plain = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # like a catalogue above the threshold
    try:
        plan = plan_of(fact_ops.build_fact(Tables(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", plain)
    assert "BroadcastHashJoin [product_id" in plan and "SortMergeJoin [product_id" not in plan
    assert "Window [row_number" not in plan


def test_only_orders_of_shared_names_are_told_apart(spark):
    # Made-up lines: products 1 and 2 share a name and meet in order 1.
    fact = spark.createDataFrame(
        [(1, 1, "Tea"), (1, 2, "Tea"), (2, 1, "Tea"), (1, 3, "Milk"), (2, 3, "Milk")],
        "order_id long, product_id long, product_name string").selectExpr(
        "*", "1 as add_to_cart_order", "cast(null as int) as reordered", "1 as aisle_id", "1 as department_id",
        "'a' as aisle", "'d' as department")
    found = product_ops.name_aggregates(fact)
    assert {(r.product_name, r.orders, r.units, r.product_id, r.reorder_rate) for r in found.collect()} == {
        ("Tea", 2, 3, 1, None), ("Milk", 2, 2, 3, None)}
    assert "LeftSemi" in plan_of(found)
