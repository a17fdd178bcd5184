"""Demand by place and time: totals at every level of detail, and moving totals per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import safe_div
from cartlens.operators.fact import FACT_CTE
from cartlens.operators.history import HEADERS_CTE

DIMENSIONS = ("department", "order_dow", "order_hour_of_day")
#: Size of the distinct-count sketches: 2^14 registers, a standard error of 0.8%.
SKETCH_BITS = 14
#: Days that a moving total covers.
DAYS = 28


def demand_cube(fact: DataFrame) -> DataFrame:
    """Units, orders and shoppers for every combination of department, weekday and hour, and all their totals.

    A null in a dimension means "all of them"; lines without a value in a
    dimension are left out where it is told apart.  The fact is read once: the
    finest groups keep sketches of their orders and shoppers, and every coarser
    group merges those.
    """
    finest = fact.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("units"), F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("shoppers"))
    distinct = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("bigint")
    totals = [F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
              distinct("orders").alias("approx_orders"), distinct("shoppers").alias("approx_shoppers")]
    told = [F.grouping(d).alias(f"_{d}") for d in DIMENSIONS]
    parts = finest.cube(*DIMENSIONS).agg(*totals, *told)
    for d in DIMENSIONS:
        parts = parts.where((F.col(f"_{d}") == 1) | F.col(d).isNotNull())
    parts = parts.where(" + ".join(f"_{d}" for d in DIMENSIONS) + f" < {len(DIMENSIONS)}")
    # the grand total exists for an empty fact too
    everything = finest.agg(*totals).select(*[F.lit(None).cast(fact.schema[d].dataType).alias(d) for d in DIMENSIONS],
                                            "units", "approx_orders", "approx_shoppers")
    return parts.select(*everything.columns).unionByName(everything)


def rolling_demand(lines: DataFrame) -> DataFrame:
    """Units of every product on each day, in the last 28 days, and in the 28 days before.

    ``lines`` is the fact with ``placed_at``.  A product has a row for every day
    from its first sale to the latest sale of all, so a number of rows back is a
    number of days back.
    """
    daily = (lines.where("placed_at is not null").groupBy("product_name", F.to_date("placed_at").alias("day"))
             .agg(F.count("*").alias("units")))
    last = daily.agg(F.max("day").alias("last"))
    days = (daily.groupBy("product_name").agg(F.min("day").alias("first")).crossJoin(F.broadcast(last))
            .select("product_name", F.explode(F.sequence("first", "last")).alias("day")))
    filled = days.join(daily, ["product_name", "day"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    back = Window.partitionBy("product_name").orderBy("day")
    rows = filled.select(
        "product_name", "day", "units", F.sum("units").over(back.rowsBetween(1 - DAYS, 0)).alias("units_28d"),
        F.coalesce(F.sum("units").over(back.rowsBetween(1 - 2 * DAYS, -DAYS)), F.lit(0)).alias("previous_28d"))
    return rows.withColumn("change", safe_div("units_28d", "previous_28d") - 1)


DEMAND_CUBE_SQL = f"""WITH {FACT_CTE}
SELECT department, order_dow, order_hour_of_day, count(*) AS units, count(DISTINCT order_id) AS approx_orders,
       count(DISTINCT user_id) AS approx_shoppers
FROM fact GROUP BY CUBE (department, order_dow, order_hour_of_day)
HAVING (grouping(department) = 1 OR department IS NOT NULL) AND (grouping(order_dow) = 1 OR order_dow IS NOT NULL)
   AND (grouping(order_hour_of_day) = 1 OR order_hour_of_day IS NOT NULL)"""

ROLLING_DEMAND_SQL = f"""WITH {FACT_CTE}, {HEADERS_CTE},
daily AS (
  SELECT product_name, CAST(placed_at AS DATE) AS day, count(*) AS units
  FROM fact JOIN headers USING (order_id) GROUP BY ALL
),
days AS (
  SELECT product_name, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY product_name
),
filled AS (SELECT product_name, day, coalesce(units, 0) AS units FROM days LEFT JOIN daily USING (product_name, day)),
totals AS (
  SELECT *, CAST(sum(units) OVER (PARTITION BY product_name ORDER BY day
                                  RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS units_28d,
         CAST(coalesce(sum(units) OVER (PARTITION BY product_name ORDER BY day
              RANGE BETWEEN INTERVAL 55 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING), 0) AS BIGINT) AS previous_28d
  FROM filled
)
SELECT *, units_28d / nullif(CAST(previous_28d AS DOUBLE), 0) - 1 AS change FROM totals"""
