"""Every query with equivalent SQL matches it at the 0.01 sample size (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from cartlens.operators import  mining, products, reports
from cartlens.plans import jobs
from tests.oracle import run_sql


def test_approx_product_orders_within_bounds(spark, sf001):
    exact = {r["product_name"]: r for _, r in run_sql(sf001, reports.APPROX_PRODUCT_ORDERS_SQL).iterrows()}
    got = jobs.approx_product_orders(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.product_name]
        assert r.units == e["units"]
        tol = 0.05 * e["approx_orders"] if e["approx_orders"] >= 1000 else 50
        assert abs(r.approx_orders - e["approx_orders"]) <= tol


def test_basket_size_quantiles_within_rank_error(spark, sf001):
    sizes = sorted(run_sql(sf001, reports.BASKET_SIZES_SQL)["basket_size"].tolist())
    n = len(sizes)
    for r in jobs.approx_basket_size_quantiles(spark, sf001).collect():
        lo = sum(1 for s in sizes if s < r.basket_size)
        hi = sum(1 for s in sizes if s <= r.basket_size)
        target = r.quantile * n
        assert r.basket_size in sizes
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_pairs_within_error(spark, sf001):
    sets = run_sql(sf001, mining.FREQUENT_ITEMSETS_SQL.replace("CAST('0.005' AS DOUBLE)", "CAST('0.0' AS DOUBLE)"))
    exact = {tuple(r["items"]): r["support"] for _, r in sets.iterrows() if r["item_count"] == 2}
    got = {tuple(r.items): r.support for r in jobs.sampled_frequent_pairs(spark, sf001).collect()}
    for pair, s in exact.items():
        if s >= 0.007:
            assert pair in got
    for pair, s in got.items():
        assert exact.get(pair, 0.0) >= 0.003 and abs(s - exact[pair]) <= 0.002


def test_support_sweep_matches_separate_runs(spark, sf001):
    sweep = {r.min_support: r for r in jobs.support_sweep(spark, sf001).collect()}
    assert len(sweep) == 6
    counts = [sweep[s].itemsets for s in sorted(sweep)]
    assert counts == sorted(counts, reverse=True)
    default = run_sql(sf001, mining.MINING_SUMMARY_SQL).iloc[0]
    assert sweep[0.005].itemsets == default["itemsets"] and sweep[0.005].rules == default["rules"]
