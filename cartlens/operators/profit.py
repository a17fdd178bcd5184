"""Profit per product from the quantities sold and the prices valid at each order.

Every line takes the price its product had when the order was placed: an as-of
join of lines with the price history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import safe_div
from cartlens.operators.fact import FACT_CTE
from cartlens.operators.history import HEADERS_CTE, with_rank

#: Parts that the lines of one product are dealt into when they meet its prices.
SPREAD = 32


def price_periods(prices: DataFrame) -> DataFrame:
    """When each price of a product holds: ``product_id, valid_from, valid_to, price_cents, cost_cents``.

    A price holds until the product's next one (``valid_to``, null for the last).
    Of prices that start together the one entered last (highest ``price_id``) counts.
    """
    latest = (prices.groupBy("product_id", "valid_from")
              .agg(F.max(F.struct("price_id", "price_cents", "cost_cents")).alias("latest")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return latest.select("product_id", "valid_from", following.alias("valid_to"), "latest.price_cents",
                         "latest.cost_cents")


def priced_lines(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """``lines`` (``product_id``, ``placed_at``) with ``price_cents`` and ``cost_cents`` at that time, else null.

    Periods of a product don't overlap, so no line is repeated.  The best seller
    may have a tenth of all lines: its lines are dealt into ``SPREAD`` parts by
    order, and each part meets a copy of the product's few periods.
    """
    parts = periods.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = lines.withColumn("_part", F.pmod(F.xxhash64("order_id"), F.lit(SPREAD)).cast("int"))
    a, b = dealt.alias("a"), parts.alias("b")
    holds = ((F.col("a.product_id") == F.col("b.product_id")) & (F.col("a._part") == F.col("b._part"))
             & (F.col("b.valid_from") <= F.col("a.placed_at"))
             & (F.col("b.valid_to").isNull() | (F.col("a.placed_at") < F.col("b.valid_to"))))
    return a.join(b, holds, "left").select(*[f"a.{c}" for c in lines.columns], "b.price_cents", "b.cost_cents")


def with_quantities(lines: DataFrame, quantities: DataFrame) -> DataFrame:
    """``lines`` with ``quantity``: the largest one noted for the order and product, else 1."""
    noted = (quantities.where("quantity is not null").groupBy("order_id", "product_id")
             .agg(F.max("quantity").alias("_noted")))
    return (lines.join(noted, ["order_id", "product_id"], "left")
            .withColumn("quantity", F.coalesce("_noted", F.lit(1)).cast("bigint")).drop("_noted"))


def product_profitability(lines: DataFrame, prices: DataFrame, quantities: DataFrame) -> DataFrame:
    """Revenue, cost and profit of every product name, ranked by profit.

    ``lines`` is the fact with ``placed_at``.  Lines without a known price and
    cost at their time count in ``units`` and ``unpriced_units`` only.
    """
    sold = priced_lines(with_quantities(lines.select("order_id", "product_id", "product_name", "placed_at"), quantities),
                        price_periods(prices))
    priced = F.col("price_cents").isNotNull() & F.col("cost_cents").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).cast("bigint")
    names = sold.groupBy("product_name").agg(
        F.count("*").alias("units"), F.count_if(~priced).alias("unpriced_units"),
        total(F.col("quantity")).alias("quantity"),
        total(F.col("quantity") * F.col("price_cents")).alias("revenue_cents"),
        total(F.col("quantity") * F.col("cost_cents")).alias("cost_cents"))
    names = names.withColumn("profit_cents", F.col("revenue_cents") - F.col("cost_cents"))
    return with_rank(names, F.desc("profit_cents"), F.asc("product_name"), name="profit_rank").select(
        "product_name", "profit_rank", "units", "unpriced_units", "quantity", "revenue_cents", "cost_cents",
        "profit_cents", safe_div("profit_cents", "revenue_cents").alias("margin"))


PRODUCT_PROFITABILITY_SQL = f"""WITH {FACT_CTE}, {HEADERS_CTE},
prices AS (
  SELECT * FROM product_prices
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY price_id DESC) = 1
),
sold AS (
  SELECT f.order_id, f.product_id, f.product_name, p.price_cents, p.cost_cents,
         coalesce((SELECT max(quantity) FROM line_quantities q
                   WHERE q.order_id = f.order_id AND q.product_id = f.product_id), 1) AS quantity
  FROM fact f
  LEFT JOIN headers h ON f.order_id = h.order_id
  LEFT JOIN prices p ON f.product_id = p.product_id AND p.valid_from <= h.placed_at
  QUALIFY row_number() OVER (PARTITION BY f.order_id, f.product_id ORDER BY p.valid_from DESC NULLS LAST) = 1
),
named AS (
  SELECT product_name, count(*) AS units,
         count(*) FILTER (WHERE cost_cents IS NULL) AS unpriced_units,
         CAST(coalesce(sum(quantity) FILTER (WHERE cost_cents IS NOT NULL), 0) AS BIGINT) AS quantity,
         CAST(coalesce(sum(quantity * price_cents) FILTER (WHERE cost_cents IS NOT NULL), 0) AS BIGINT) AS revenue_cents,
         CAST(coalesce(sum(quantity * cost_cents), 0) AS BIGINT) AS cost_cents
  FROM sold GROUP BY product_name
)
SELECT product_name, row_number() OVER (ORDER BY revenue_cents - cost_cents DESC, product_name) AS profit_rank,
       units, unpriced_units, quantity, revenue_cents, cost_cents, revenue_cents - cost_cents AS profit_cents,
       (revenue_cents - cost_cents) / nullif(CAST(revenue_cents AS DOUBLE), 0) AS margin
FROM named"""
