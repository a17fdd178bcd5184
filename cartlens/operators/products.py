"""The product table: per-name sales, ABC class, business scores and promotion economics.

Products are grouped by their stripped name, not by id, so ids sharing a name
pool their sales.  The rank orders names by units (descending) then name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import Economics
from cartlens.functions import max1, round1
from cartlens.operators.fact import FACT_CTE
from cartlens.runtime import ensure_checkpoint_dir, sent_if_few

CLASS_A, CLASS_B, CLASS_C = "A - Core seller", "B - Normal seller", "C - Slow seller"
# Retail action for each ABC class.
ACTIONS = {
    CLASS_A: "Stock up and keep visible",
    CLASS_B: "Keep normal stock and test bundles",
    CLASS_C: "Put on sale or reduce reorder",
}

#: Names shared by several products that are broadcast, at most about 50 MB.
BROADCAST_NAMES = 500_000
METADATA = ("product_id", "aisle_id", "department_id", "aisle", "department")
SALES_COLUMNS = [
    "product_name", "product_rank", "orders", "units", "avg_cart_position", "reorder_rate",
    "cumulative_share", "product_class", "retail_action", "order_share", "estimated_revenue",
    "estimated_profit", "product_id", "aisle_id", "department_id", "aisle", "department",
]
SCORE_COLUMNS = [
    "product_name", "restock_priority", "markdown_risk", "bundle_potential", "retention_value",
    "promotion_priority", "risk_level", "promo_revenue_gain", "promo_discount_cost", "promo_profit_gain",
]
STRATEGY_COLUMNS = [
    "product_name", "product_rank", "orders", "units", "avg_cart_position", "reorder_rate", "order_share",
    "estimated_revenue", "estimated_profit", "cumulative_share", "product_class", "retail_action",
    "product_id", "aisle_id", "department_id", "aisle", "department", "restock_priority", "markdown_risk",
    "bundle_potential", "retention_value", "promotion_priority", "risk_level", "promo_revenue_gain",
    "promo_discount_cost", "promo_profit_gain",
]


def name_aggregates(fact: DataFrame) -> DataFrame:
    """One row per name: orders, units, mean cart position, reorder rate and modal metadata.

    Lines are first summed per product, within each task, so only a few rows per
    product are shuffled.  ``fact`` has a pair of order and product once: only
    names that several products share can be in an order more than once, and only
    their orders are told apart.  Each metadata column takes its own mode, lowest
    value on ties, nulls ignored.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    sums = {"units": F.count(F.lit(1))}
    for c in ("add_to_cart_order", "reordered"):
        sums |= {f"_sum_{c}": F.sum(c), f"_n_{c}": F.count(c)}
    products = (fact.groupBy("product_name", *METADATA).agg(*[v.alias(c) for c, v in sums.items()]).checkpoint())
    names = products.groupBy("product_name").agg(
        *[F.sum(c).alias(c) for c in sums], (F.count_distinct("product_id") > 1).alias("_shared"))
    several = sent_if_few(names.where("_shared").select("product_name"), BROADCAST_NAMES)
    shared = fact.select("product_name", "order_id").join(several, "product_name", "left_semi")
    orders = shared.distinct().groupBy("product_name").agg(F.count("order_id").alias("_orders"))
    mean = lambda c: F.try_divide(F.col(f"_sum_{c}").cast("double"), F.col(f"_n_{c}"))
    found = names.join(orders, "product_name", "left").select(
        "product_name", F.coalesce("_orders", "units").alias("orders"), "units",
        mean("add_to_cart_order").alias("avg_cart_position"), mean("reordered").alias("reorder_rate"))
    for c in METADATA:
        counted = products.where(F.col(c).isNotNull()).groupBy("product_name", c).agg(F.sum("units").alias("_n"))
        modes = counted.groupBy("product_name").agg(F.min(F.struct(-F.col("_n"), F.col(c).alias("value"))).alias("_m"))
        found = found.join(modes.select("product_name", F.col("_m.value").alias(c)), "product_name", "left")
    return found


def rank_by_units(sales: DataFrame) -> DataFrame:
    """Add ``product_rank`` and the running units ``cum_units`` without a global sort.

    A window over all products would run in one task.  Instead the products
    are grouped by their unit count: the histogram of distinct unit counts is
    tiny (at most sqrt(2 * total units) values), so its prefix sums are cheap,
    and within one unit count the order is by name, a window partitioned by
    units.  rank = products with more units + position among equals;
    running units = units of products with more units + units * position.
    """
    hist = sales.groupBy("units").agg(F.count(F.lit(1)).alias("_same"))
    before = Window.orderBy(F.desc("units")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        "units",
        F.coalesce(F.sum("_same").over(before), F.lit(0)).alias("_rank_before"),
        F.coalesce(F.sum(F.col("units") * F.col("_same")).over(before), F.lit(0)).alias("_units_before"),
    )
    within = Window.partitionBy("units").orderBy("product_name")
    ranked = sales.withColumn("_pos", F.row_number().over(within)).join(hist, "units")
    return (ranked
            .withColumn("product_rank", (F.col("_rank_before") + F.col("_pos")).cast("int"))
            .withColumn("cum_units", F.col("_units_before") + F.col("units") * F.col("_pos"))
            .drop("_pos", "_rank_before", "_units_before"))


def abc_class(share) -> F.Column:
    return (F.when(share <= 0.80, F.lit(CLASS_A))
             .when(share <= 0.95, F.lit(CLASS_B))
             .otherwise(F.lit(CLASS_C)))


def retail_action(cls) -> F.Column:
    return (F.when(cls == CLASS_A, F.lit(ACTIONS[CLASS_A]))
             .when(cls == CLASS_B, F.lit(ACTIONS[CLASS_B]))
             .when(cls == CLASS_C, F.lit(ACTIONS[CLASS_C])))


def product_sales(fact: DataFrame, econ: Economics = Economics()) -> DataFrame:
    """Per-name sales with rank, running share, ABC class, action, economics and metadata."""
    ensure_checkpoint_dir(fact.sparkSession)
    # The per-name table is small and read twice (ranks and the unit histogram): store it once.
    sales = rank_by_units(name_aggregates(fact).checkpoint())
    totals = fact.agg(F.count_distinct("order_id").alias("_all_orders"), F.count(F.lit(1)).alias("_all_units"))
    share = F.col("cum_units") / F.greatest(F.col("_all_units"), F.lit(1))
    out = (sales.crossJoin(F.broadcast(totals))
           .withColumn("cumulative_share", share.cast("double"))
           .withColumn("product_class", abc_class(F.col("cumulative_share")))
           .withColumn("retail_action", retail_action(F.col("product_class")))
           .withColumn("order_share", (F.col("orders") / F.greatest(F.col("_all_orders"), F.lit(1))).cast("double"))
           .withColumn("estimated_revenue", F.col("units") * F.lit(econ.price))
           .withColumn("estimated_profit", F.col("estimated_revenue") * F.lit(econ.margin)))
    return out.select(*SALES_COLUMNS)


def add_scores(sales: DataFrame, econ: Economics = Economics(), middle_position: bool = False) -> DataFrame:
    """Add restock, markdown, bundle, retention and promotion scores, risk level and promo economics.

    The column maxima form a one-row aggregate that is broadcast to every
    product.  Terms are added in the documented order so floating point sums
    come out the same everywhere.  A product without any cart position has no
    bundle potential, unless ``middle_position`` lets all products score in the
    middle for their position when no line has one.
    """
    maxima = sales.agg(max1("units").alias("_mu"), max1("orders").alias("_mo"),
                       max1("avg_cart_position").alias("_mp"), max1("estimated_profit").alias("_mpr"),
                       F.count("avg_cart_position").alias("_np"))
    rr = F.coalesce(F.col("reorder_rate"), F.lit(0.0))
    is_c = F.when(F.col("product_class") == CLASS_C, F.lit(20.0)).otherwise(F.lit(0.0))
    is_b = F.when(F.col("product_class") == CLASS_B, F.lit(15.0)).otherwise(F.lit(0.0))
    in_middle = F.lit(middle_position) & (F.col("_np") == 0)
    pos = F.when(in_middle, 0.5).otherwise(F.lit(1.0) - F.col("avg_cart_position") / F.col("_mp"))
    order_share = F.coalesce(F.col("order_share"), F.lit(0.0))
    restock = F.col("units") / F.col("_mu") * 55 + rr * 25 + F.col("orders") / F.col("_mo") * 20
    markdown = (F.lit(1.0) - F.col("units") / F.col("_mu")) * 55 + (F.lit(1.0) - rr) * 25 + is_c
    bundle = order_share * 35 + rr * 30 + pos * 20 + is_b
    retention = rr * 60 + F.col("orders") / F.col("_mo") * 25 + F.col("estimated_profit") / F.col("_mpr") * 15
    scored = (sales.crossJoin(F.broadcast(maxima))
              .withColumn("restock_priority", round1(restock))
              .withColumn("markdown_risk", round1(markdown))
              .withColumn("bundle_potential", round1(bundle))
              .withColumn("retention_value", round1(retention)))
    promo = (F.coalesce(F.col("markdown_risk"), F.lit(0.0)) * 0.55
             + F.coalesce(F.col("bundle_potential"), F.lit(0.0)) * 0.25 + (F.lit(1.0) - rr) * 20)
    gain = F.col("estimated_revenue") * F.lit(econ.uplift)
    return (scored
            .withColumn("promotion_priority", round1(promo))
            .withColumn("risk_level", F.when(F.col("markdown_risk") >= 80, "High")
                        .when(F.col("markdown_risk") >= 60, "Medium").otherwise("Low"))
            .withColumn("promo_revenue_gain", gain)
            .withColumn("promo_discount_cost", F.col("promo_revenue_gain") * F.lit(econ.discount))
            .withColumn("promo_profit_gain", F.col("promo_revenue_gain") * F.lit(econ.margin)
                        - F.col("promo_discount_cost"))
            .drop("_mu", "_mo", "_mp", "_mpr", "_np"))


def product_scores(sales: DataFrame, econ: Economics = Economics()) -> DataFrame:
    """The score columns of every product."""
    return add_scores(sales, econ).select(*SCORE_COLUMNS)


def product_strategy(fact: DataFrame, econ: Economics = Economics(), middle_position: bool = False) -> DataFrame:
    """The whole product table: sales columns and scores, one row per name."""
    return add_scores(product_sales(fact, econ), econ, middle_position).select(*STRATEGY_COLUMNS)


# Equivalent SQL (DuckDB dialect), an independent statement of the result used by the tests,: the product table from the fact CTE.
def _mode_sql(col: str) -> str:
    return f"""m_{col} AS (
  SELECT product_name, {col} FROM (
    SELECT product_name, {col}, count(*) AS c FROM fact WHERE {col} IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY c DESC, {col}) = 1
)"""


_META = ("product_id", "aisle_id", "department_id", "aisle", "department")

PRODUCT_STRATEGY_CTE = f"""
{",".join(_mode_sql(c) for c in _META)},
agg AS (
  SELECT product_name, count(DISTINCT order_id) AS orders, count(*) AS units,
         avg(add_to_cart_order) AS avg_cart_position, avg(reordered) AS reorder_rate
  FROM fact GROUP BY product_name
),
tot AS (SELECT count(DISTINCT order_id) AS all_orders, count(*) AS all_units FROM fact),
ranked AS (
  SELECT agg.*,
         CAST(row_number() OVER (ORDER BY units DESC, product_name) AS INTEGER) AS product_rank,
         sum(units) OVER (ORDER BY units DESC, product_name ROWS UNBOUNDED PRECEDING) AS cum_units
  FROM agg
),
sales AS (
  SELECT r.product_name, r.product_rank, r.orders, r.units, r.avg_cart_position, r.reorder_rate,
         CAST(r.cum_units AS DOUBLE) / greatest(t.all_units, 1) AS cumulative_share,
         CAST(r.orders AS DOUBLE) / greatest(t.all_orders, 1) AS order_share,
         r.units * 5e0 AS estimated_revenue, r.units * 5e0 * 3e-1 AS estimated_profit,
         m_product_id.product_id, m_aisle_id.aisle_id, m_department_id.department_id,
         m_aisle.aisle, m_department.department
  FROM ranked r CROSS JOIN tot t
  {" ".join(f"LEFT JOIN m_{c} USING (product_name)" for c in _META)}
),
classed AS (
  SELECT *, CASE WHEN cumulative_share <= 8e-1 THEN 'A - Core seller'
                 WHEN cumulative_share <= 95e-2 THEN 'B - Normal seller'
                 ELSE 'C - Slow seller' END AS product_class
  FROM sales
),
mx AS (
  SELECT greatest(coalesce(max(units), 1), 1) AS mu, greatest(coalesce(max(orders), 1), 1) AS mo,
         greatest(coalesce(max(avg_cart_position), 1), 1) AS mp,
         greatest(coalesce(max(estimated_profit), 1), 1) AS mpr
  FROM classed
),
scored AS (
  SELECT c.*,
    CASE c.product_class WHEN 'A - Core seller' THEN 'Stock up and keep visible'
         WHEN 'B - Normal seller' THEN 'Keep normal stock and test bundles'
         ELSE 'Put on sale or reduce reorder' END AS retail_action,
    round_even((c.units / mx.mu * 55 + coalesce(c.reorder_rate, 0) * 25 + c.orders / mx.mo * 20) * 10, 0) / 10
      AS restock_priority,
    round_even(((1 - c.units / mx.mu) * 55 + (1 - coalesce(c.reorder_rate, 0)) * 25
      + CASE WHEN c.product_class = 'C - Slow seller' THEN 20 ELSE 0 END) * 10, 0) / 10 AS markdown_risk,
    round_even((coalesce(c.order_share, 0) * 35 + coalesce(c.reorder_rate, 0) * 30
      + (1 - c.avg_cart_position / mx.mp) * 20
      + CASE WHEN c.product_class = 'B - Normal seller' THEN 15 ELSE 0 END) * 10, 0) / 10 AS bundle_potential,
    round_even((coalesce(c.reorder_rate, 0) * 60 + c.orders / mx.mo * 25 + c.estimated_profit / mx.mpr * 15) * 10, 0)
      / 10 AS retention_value,
    c.estimated_revenue * 15e-2 AS promo_revenue_gain,
    c.estimated_revenue * 15e-2 * 1e-1 AS promo_discount_cost,
    c.estimated_revenue * 15e-2 * 3e-1 - c.estimated_revenue * 15e-2 * 1e-1 AS promo_profit_gain
  FROM classed c CROSS JOIN mx
),
strategy AS (
  SELECT *,
    round_even((coalesce(markdown_risk, 0) * 55e-2 + coalesce(bundle_potential, 0) * 25e-2
      + (1 - coalesce(reorder_rate, 0)) * 20) * 10, 0) / 10 AS promotion_priority,
    CASE WHEN markdown_risk >= 80 THEN 'High' WHEN markdown_risk >= 60 THEN 'Medium' ELSE 'Low' END AS risk_level
  FROM scored
)"""

PRODUCT_STRATEGY_SQL = "WITH " + FACT_CTE + "," + PRODUCT_STRATEGY_CTE + f"""
SELECT {", ".join(STRATEGY_COLUMNS)} FROM strategy ORDER BY product_rank"""
PRODUCT_SALES_SQL = "WITH " + FACT_CTE + "," + PRODUCT_STRATEGY_CTE + f"""
SELECT {", ".join(SALES_COLUMNS)} FROM strategy"""
PRODUCT_SCORES_SQL = "WITH " + FACT_CTE + "," + PRODUCT_STRATEGY_CTE + f"""
SELECT {", ".join(SCORE_COLUMNS)} FROM strategy"""
