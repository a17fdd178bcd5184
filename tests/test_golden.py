"""Hand-computed results on the tiny fixture (top 4 names, minimum support 0.3)."""

from __future__ import annotations

import tempfile

import pytest

from cartlens.config import Mining
from cartlens.operators import fact as fact_ops
from cartlens.operators import mining, products, reports
from cartlens.sources.tables import Tables
from tests.fixtures import write_tiny_tables


@pytest.fixture(scope="module")
def tiny(spark):
    folder = write_tiny_tables(tempfile.mkdtemp(prefix="cartlens-tiny-"))
    tables = Tables(spark, folder)
    fact = fact_ops.build_fact(tables).persist()
    strategy = products.product_strategy(fact).persist()
    baskets = mining.build_baskets(fact, mining.top_names(strategy, 4)).persist()
    itemsets = mining.frequent_itemsets(baskets, 0.3, 3).persist()
    rules = mining.association_rules(itemsets, 0.05, 1.1).persist()
    return dict(tables=tables, fact=fact, strategy=strategy, baskets=baskets, itemsets=itemsets, rules=rules)


def test_cleaning(tiny):
    rep = {r.step: r.value for r in fact_ops.cleaning_report(tiny["tables"], tiny["fact"]).collect()}
    assert rep == {"Rows loaded": 19, "Rows before cleaning": 19, "Duplicate order/product rows removed": 1,
                   "Rows after cleaning": 16}
    assert tiny["fact"].select("order_id").distinct().count() == 7


def test_product_strategy(tiny):
    rows = {r.product_name: r for r in tiny["strategy"].collect()}
    assert list(sorted(rows, key=lambda n: rows[n].product_rank)) == [
        "Banana", "Milk", "Bread", "Eggs", "Banana Chips", "Tea"]
    expected = {  # orders, units, share, class, restock, markdown, bundle, retention, promotion, risk
        "Banana": (5, 5, 0.3125, "A", 95.0, 5.0, 60.4, 88.0, 21.8, "Low"),
        "Milk": (3, 4, 0.5625, "A", 68.5, 23.5, 30.7, 57.0, 30.6, "Low"),
        "Bread": (3, 3, 0.75, "A", 53.3, 38.7, 25.0, 44.0, 40.9, "Low"),
        "Eggs": (2, 2, 0.875, "B", 42.5, 45.5, 42.9, 46.0, 45.8, "Low"),
        "Banana Chips": (1, 1, 0.9375, "B", 15.0, 69.0, 22.9, 8.0, 63.7, "Medium"),
        "Tea": (1, 1, 1.0, "C", 15.0, 89.0, 16.4, 8.0, 73.1, "High"),
    }
    for name, e in expected.items():
        r = rows[name]
        got = (r.orders, r.units, r.cumulative_share, r.product_class[0], r.restock_priority, r.markdown_risk,
               r.bundle_potential, r.retention_value, r.promotion_priority, r.risk_level)
        assert got == pytest.approx(e), name


def test_sizes_rollups_timing(tiny):
    dist = {r.basket_size: r.orders for r in reports.basket_size_distribution(
        reports.basket_sizes(tiny["fact"])).collect()}
    assert dist == {1: 1, 2: 3, 3: 3}
    dep = {r.department: r.units for r in reports.demand_rollup(tiny["fact"], "department").collect()}
    assert dep == {"dairy": 6, "produce": 5, "bakery": 3, "snacks": 1}
    timing = reports.timing_summary(tiny["fact"])
    assert timing.count() == 4
    best = reports.busiest_window(timing).collect()[0]
    assert (best.order_dow, best.order_hour_of_day, best.units, best.orders) == (0, 9, 8, 3)


def test_mining(tiny):
    assert tiny["baskets"].count() == 6
    sets = {tuple(r.items): r.freq for r in tiny["itemsets"].collect()}
    assert sets == {("Banana",): 5, ("Milk",): 3, ("Bread",): 3, ("Eggs",): 2, ("Banana", "Milk"): 3,
                    ("Banana", "Bread"): 2, ("Bread", "Milk"): 2, ("Banana", "Bread", "Milk"): 2}
    rules = tiny["rules"].collect()
    assert len(rules) == 10
    assert sum(1 for r in rules if len(r.consequents) == 2) == 3
    best = min(rules, key=lambda r: r.rule_rank)
    assert best.rule == "Banana, Bread → Milk" and best.confidence == 1.0 and best.lift == pytest.approx(2.0)


def test_fpgrowth_agrees_with_apriori(tiny):
    a = {tuple(r.items): r.freq for r in tiny["itemsets"].collect()}
    b = {tuple(r.items): r.freq for r in mining.frequent_itemsets_fpgrowth(tiny["baskets"], 0.3, 3).collect()}
    assert a == b


def test_health(tiny, spark):
    sizes = reports.basket_sizes(tiny["fact"])
    with_rules = reports.health_score(reports.headline_kpis(tiny["fact"], sizes, tiny["rules"]), tiny["strategy"])
    none = reports.health_score(reports.headline_kpis(tiny["fact"], sizes, tiny["rules"].limit(0)),
                                tiny["strategy"])
    assert with_rules.collect()[0].health_score == 62
    assert none.collect()[0].health_score == 52


def test_support_sweep_never_rises(tiny):
    sweep = mining.support_sweep(tiny["baskets"], Mining(top_n=4), supports=(0.1, 0.2, 0.3, 0.5, 0.9))
    rows = sorted(sweep.collect(), key=lambda r: r.min_support)
    counts = [r.itemsets for r in rows]
    assert counts == sorted(counts, reverse=True) and len(rows) == 5
    assert rows[2].itemsets == 8 and rows[2].rules == 10
