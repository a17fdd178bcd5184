"""Profit from dated prices and predictions of next orders, against SQL, hand-made rows and a plain rate."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from cartlens.operators import nextorder, profit
from cartlens.plans import jobs
from tests.oracle import assert_same, run_sql


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profitability_equals_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = jobs.product_profitability(spark, data_dir)
    assert_same(got, run_sql(data_dir, profit.PRODUCT_PROFITABILITY_SQL), ["product_name"])


def test_lines_take_the_price_of_their_time(spark):
    lines = spark.createDataFrame(
        [(i, 7, "Tea", t) for i, t in enumerate([day(0), day(1), day(5), day(9), None])] + [(9, 8, "Jam", day(3))],
        "order_id long, product_id long, product_name string, placed_at timestamp")
    # the first price starts late; one start is corrected; the last price has no cost
    prices = spark.createDataFrame([(1, 7, day(1), 100, 60), (2, 7, day(5), 999, 1), (3, 7, day(5), 120, 60),
                                    (4, 7, day(8), 90, None)],
                                   "price_id long, product_id long, valid_from timestamp, price_cents int, cost_cents int")
    noted = spark.createDataFrame([(1, 7, 2), (1, 7, 3), (2, 7, None)], "order_id long, product_id long, quantity int")
    rows = {r.product_name: r.asDict() for r in profit.product_profitability(lines, prices, noted).collect()}
    assert rows["Tea"] == {"product_name": "Tea", "profit_rank": 1, "units": 5, "unpriced_units": 3, "quantity": 4,
                           "revenue_cents": 420, "cost_cents": 240, "profit_cents": 180, "margin": 180 / 420}
    assert rows["Jam"]["margin"] is None and rows["Jam"]["unpriced_units"] == 1 and rows["Jam"]["profit_rank"] == 2


def test_predictions_beat_the_plain_rate(spark, sf001):
    found = jobs.predict_next_orders(spark, sf001).toPandas()
    assert not found.duplicated(["order_id", "product_id"]).any()
    assert found.score.between(0, 1).all()
    known = found[found.eval_set == "train"]
    assert found[found.eval_set == "test"].label.isna().all() and known.label.notna().all()
    label, chance = known.label.astype(float), known.score.clip(1e-6, 1 - 1e-6)
    loss = lambda p: -(label * np.log(p) + (1 - label) * np.log(1 - p)).mean()
    assert label.sum() >= 1000 and loss(chance) < 0.85 * loss(label.mean())
    first = found.sort_values(["order_id", "score", "product_id"], ascending=[True, False, True])
    assert (first.product_rank == first.groupby("order_id").cumcount() + 1).all()


def test_predictions_do_not_read_the_latest_order(spark):
    orders = [(10 * u + n, u, "train" if n == 4 else "prior", n, day(7 * n + u)) for u in range(1, 9) for n in range(1, 5)]
    lines = [(order, (n + u) % 3 if n < 4 else 0, u, kind, n, at) for order, u, kind, n, at in orders]
    header, line = ("order_id long, user_id long, eval_set string, order_number int, placed_at timestamp",
                    "order_id long, product_id long, user_id long, eval_set string, order_number int, placed_at timestamp")
    score = lambda rows: {(r.order_id, r.product_id): (r.times_bought, r.score) for r in nextorder.predict_next_orders(
        spark.createDataFrame(rows, line), spark.createDataFrame(orders, header)).collect()}
    whole, without = score(lines), score([r for r in lines if r[3] == "prior"])
    assert whole == without and len(whole) == 24


def test_no_earlier_orders_give_no_predictions(spark):
    lines = spark.createDataFrame([], "order_id long, product_id long, user_id long, eval_set string, order_number int, "
                                      "placed_at timestamp")
    headers = spark.createDataFrame([(1, 2, "train", 1, day(0))],
                                    "order_id long, user_id long, eval_set string, order_number int, placed_at timestamp")
    assert nextorder.predict_next_orders(lines, headers).count() == 0


def test_predictions_are_not_dealt_by_product(spark, sf001):
    plan = jobs.predict_next_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" not in plan
