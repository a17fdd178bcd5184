"""Demand over time and shoppers' habits, against SQL and rows made by hand."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from cartlens.operators import demand
from cartlens.plans import jobs
from tests.oracle import run_sql


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def timestamps(rows):
    """Dates as timestamps, as the SQL results have them."""
    return rows.select(*[F.col(c).cast("timestamp") if t == "date" else F.col(c) for c, t in rows.dtypes])


def lines_of(spark, rows):
    return spark.createDataFrame(rows, "user_id long, product_name string, placed_at timestamp")


def test_cube_has_exact_units_and_close_distinct_counts(spark, sf001):
    exact = {tuple(None if pd.isna(v) else v for v in r[:3]): r[3:]
             for r in run_sql(sf001, demand.DEMAND_CUBE_SQL).itertuples(index=False, name=None)}
    rows = jobs.demand_cube(spark, sf001).collect()
    assert len(rows) == len(exact)
    for row in rows:
        units, *distinct = exact[tuple(row)[:3]]
        assert row["units"] == units
        for estimate, number in zip(tuple(row)[4:], distinct, strict=True):
            assert abs(estimate - number) <= (0.05 * number if number >= 1000 else 50)


def test_an_empty_fact_has_one_total(spark):
    fact = spark.createDataFrame([], "order_id long, user_id long, department string, order_dow int, order_hour_of_day int")
    assert [tuple(r) for r in demand.demand_cube(fact).collect()] == [(None, None, None, 0, 0, 0)]


def test_moving_units_count_days_without_sales(spark):
    lines = lines_of(spark, [(1, "Tea", at(0)), (1, "Tea", at(0)), (2, "Tea", at(30)), (2, "Jam", at(60))])
    rows = {(r.product_name, (r.day - at(0).date()).days): tuple(r)[2:] for r in demand.rolling_demand(lines).collect()}
    assert len(rows) == 62
    assert rows["Tea", 27] == (0, 2, 0, None) and rows["Tea", 28] == (0, 0, 2, -1.0)
    assert rows["Tea", 30] == (1, 1, 2, -0.5) and rows["Tea", 60] == (0, 0, 1, -1.0)
