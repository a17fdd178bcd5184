"""Demand reports over the fact and the product table.

All groupings are built-in aggregates with map-side partial aggregation;
rankings of small outputs (departments, aisles, timing cells, products) use
windows over those small results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import Economics
from cartlens.operators.products import CLASS_A, CLASS_B, CLASS_C


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Distinct product ids per order (ids sharing a name count separately).

    The fact is unique on (order, product id), so a plain row count per order
    equals the distinct count and aggregates map-side.
    """
    return fact.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("basket_size"))


def basket_size_distribution(sizes: DataFrame) -> DataFrame:
    """Orders per basket size, ascending by size."""
    return (sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("basket_size"))


def demand_rollup(fact: DataFrame, level: str, econ: Economics = Economics()) -> DataFrame:
    """Orders, units, distinct names, revenue and profit per department or aisle (no null group)."""
    known = fact.where(F.col(level).isNotNull())
    # Counted apart: two distinct counts in one aggregate would first double every line.
    names = (known.groupBy(level, "product_name").agg(F.count(F.lit(1)).alias("units"))
             .groupBy(level).agg(F.sum("units").alias("units"), F.count("product_name").alias("products")))
    agg = names.join(known.groupBy(level).agg(F.count_distinct("order_id").alias("orders")), level)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.asc(level)))
    return agg.select(
        level, rank.cast("int").alias(f"{level}_rank"), "orders", "units", "products",
        (F.col("units") * F.lit(econ.price)).alias("estimated_revenue"),
        (F.col("units") * F.lit(econ.price) * F.lit(econ.margin)).alias("estimated_profit"),
    )


def department_class_mix(strategy: DataFrame) -> DataFrame:
    """Products and units per (department, class); a null department is its own group."""
    return strategy.groupBy("department", "product_class").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units").cast("bigint").alias("units"))


def timing_summary(fact: DataFrame) -> DataFrame:
    """Units and distinct orders per (day of week, hour), ranked by units."""
    agg = (fact.where(F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull())
           .groupBy("order_dow", "order_hour_of_day")
           .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("order_id").alias("orders")))
    rank = F.row_number().over(Window.orderBy(F.desc("units"), "order_dow", "order_hour_of_day"))
    return agg.select("order_dow", "order_hour_of_day", rank.cast("int").alias("timing_rank"), "units", "orders")


def timing_heatmap(timing: DataFrame) -> DataFrame:
    """Hours as rows, days 0-6 as columns ``day_0``..``day_6``, orders as values, gaps 0."""
    pivot = timing.groupBy("order_hour_of_day").pivot("order_dow", list(range(7))).agg(F.sum("orders"))
    return pivot.select("order_hour_of_day", *[
        F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint").alias(f"day_{d}") for d in range(7)
    ]).orderBy("order_hour_of_day")


def busiest_window(timing: DataFrame) -> DataFrame:
    return timing.where(F.col("timing_rank") == 1).select("order_dow", "order_hour_of_day", "units", "orders")


def headline_kpis(fact: DataFrame, sizes: DataFrame, rules: DataFrame) -> DataFrame:
    """One row: distinct orders and names, mean basket size, line reorder rate, rule count."""
    names = fact.groupBy("product_name").agg(F.sum("reordered").alias("_again"), F.count("reordered").alias("_flagged"))
    f = names.agg(F.count("product_name").alias("products"),
                  F.try_divide(F.sum("_again").cast("double"), F.sum("_flagged")).alias("reorder_rate"))
    # ``sizes`` has one row per order
    s = sizes.agg(F.count("order_id").alias("orders"), F.avg("basket_size").alias("avg_basket_size"))
    r = rules.agg(F.count(F.lit(1)).alias("rules"))
    return f.crossJoin(s).crossJoin(r).select("orders", "products", "avg_basket_size", "reorder_rate", "rules")


def abc_counts(sales: DataFrame) -> DataFrame:
    """Exactly three rows, products per class, zeros included."""
    counts = sales.agg(*[F.count_if(F.col("product_class") == c).alias(f"c{i}")
                         for i, c in enumerate((CLASS_A, CLASS_B, CLASS_C))])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("product_class"), F.col(f"c{i}").cast("bigint").alias("products"))
        for i, c in enumerate((CLASS_A, CLASS_B, CLASS_C))
    ])).alias("r")).select("r.product_class", "r.products")


def demand_concentration(sales: DataFrame, n: int = 20) -> DataFrame:
    """Units of the top ``n`` products over all units (0 when there are none)."""
    agg = sales.agg(F.coalesce(F.sum(F.when(F.col("product_rank") <= n, F.col("units"))), F.lit(0))
                    .cast("bigint").alias("top_units"),
                    F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"))
    return agg.withColumn("top20_share", F.coalesce(
        F.try_divide(F.col("top_units").cast("double"), F.col("total_units").cast("double")), F.lit(0.0)))


def health_score(kpis: DataFrame, sales: DataFrame) -> DataFrame:
    """Basket, reorder, assortment and rule points summed and rounded half-even (no row without orders)."""
    mix = sales.agg(F.count_if(F.col("product_class") == CLASS_C).alias("_c"), F.count(F.lit(1)).alias("_n"))
    row = kpis.crossJoin(mix).where(F.col("orders") > 0)
    basket = F.least(F.col("avg_basket_size") / 5, F.lit(1.0)) * 30
    reorder = F.when(F.col("reorder_rate") > 0, F.least(F.col("reorder_rate") / 0.70, F.lit(1.0)) * 30) \
        .otherwise(F.lit(10.0))
    assortment = (F.lit(1.0) - F.least(F.col("_c") / F.greatest(F.col("_n"), F.lit(1)), F.lit(0.5))) * 20
    rules = F.least(F.col("rules") / 20, F.lit(1.0)) * 20
    pts = row.select(F.coalesce(basket, F.lit(0.0)).alias("basket_points"), reorder.alias("reorder_points"),
                     assortment.alias("assortment_points"), rules.cast("double").alias("rules_points"))
    total = F.col("basket_points") + F.col("reorder_points") + F.col("assortment_points") + F.col("rules_points")
    return pts.select(F.rint(total).cast("int").alias("health_score"), "basket_points", "reorder_points",
                      "assortment_points", "rules_points")


def pareto_curve(sales: DataFrame, n: int = 100) -> DataFrame:
    return sales.where(F.col("product_rank") <= n).select("product_rank", "product_name", "cumulative_share")


def top_sellers(sales: DataFrame, n: int = 20) -> DataFrame:
    return sales.where(F.col("product_rank") <= n).select(
        "product_rank", "product_name", "units", "orders", "reorder_rate", "product_class")


SHORTLIST_COLUMNS = ["list_rank", "product_name", "units", "orders", "reorder_rate", "restock_priority",
                     "markdown_risk", "estimated_revenue", "retail_action"]


def shortlist(strategy: DataFrame, product_class: str, score: str, n: int = 35) -> DataFrame:
    """Top ``n`` products of one class by a score (descending), ties by product rank.

    The top-n filter on a row number is planned as a window group limit, so
    each task keeps only its best ``n`` rows before the single final window.
    """
    w = Window.orderBy(F.desc(score), F.asc("product_rank"))
    return (strategy.where(F.col("product_class") == product_class)
            .withColumn("list_rank", F.row_number().over(w).cast("int"))
            .where(F.col("list_rank") <= n)
            .select(*SHORTLIST_COLUMNS))


def stock_up_list(strategy: DataFrame, n: int = 35) -> DataFrame:
    return shortlist(strategy, CLASS_A, "restock_priority", n)


def sale_candidates(strategy: DataFrame, n: int = 35) -> DataFrame:
    return shortlist(strategy, CLASS_C, "markdown_risk", n)


def approx_product_orders(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact units and a HyperLogLog++ estimate of distinct orders per name.

    ``rsd`` 0.01 keeps the typical relative error near 1%, well inside 5%.
    The sketch aggregates map-side, so no (name, order) pairs are shuffled.
    """
    return fact.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("units"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"))


def approx_basket_size_quantiles(sizes: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Basket-size quantiles from Spark's mergeable quantile summary (rank error about 1/accuracy)."""
    q = sizes.agg(F.percentile_approx("basket_size", list(quantiles), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "basket_size")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("basket_size").cast("bigint"))


# Equivalent SQL (DuckDB dialect), an independent statement of the result used by the tests, over the fact and product-table CTEs.
def _prefix() -> str:
    from cartlens.operators.fact import FACT_CTE
    from cartlens.operators.products import PRODUCT_STRATEGY_CTE
    return "WITH " + FACT_CTE + "," + PRODUCT_STRATEGY_CTE + ",\nsizes AS (SELECT order_id, " \
        "CAST(count(DISTINCT product_id) AS BIGINT) AS basket_size FROM fact GROUP BY order_id)\n"


def _rollup_sql(level: str) -> str:
    return _prefix() + f"""
SELECT {level}, CAST(row_number() OVER (ORDER BY units DESC, {level}) AS INTEGER) AS {level}_rank,
       orders, units, products, units * 5e0 AS estimated_revenue, units * 5e0 * 3e-1 AS estimated_profit
FROM (SELECT {level}, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS units,
             CAST(count(DISTINCT product_name) AS BIGINT) AS products
      FROM fact WHERE {level} IS NOT NULL GROUP BY {level})"""


_TIMING = """timing AS (
  SELECT order_dow, order_hour_of_day,
         CAST(row_number() OVER (ORDER BY units DESC, order_dow, order_hour_of_day) AS INTEGER) AS timing_rank,
         units, orders
  FROM (SELECT order_dow, order_hour_of_day, CAST(count(*) AS BIGINT) AS units,
               CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM fact WHERE order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL GROUP BY ALL)
)"""

BASKET_SIZES_SQL = _prefix() + "SELECT * FROM sizes"
BASKET_SIZE_DISTRIBUTION_SQL = _prefix() + (
    "SELECT basket_size, CAST(count(*) AS BIGINT) AS orders FROM sizes GROUP BY basket_size ORDER BY basket_size")
DEPARTMENT_SUMMARY_SQL = _rollup_sql("department")
AISLE_SUMMARY_SQL = _rollup_sql("aisle")
DEPARTMENT_CLASS_MIX_SQL = _prefix() + """
SELECT department, product_class, CAST(count(*) AS BIGINT) AS products, CAST(sum(units) AS BIGINT) AS units
FROM strategy GROUP BY ALL"""
TIMING_SUMMARY_SQL = _prefix() + ", " + _TIMING + " SELECT * FROM timing"
BUSIEST_WINDOW_SQL = _prefix() + ", " + _TIMING + """
SELECT order_dow, order_hour_of_day, units, orders FROM timing WHERE timing_rank = 1"""
TIMING_HEATMAP_SQL = _prefix() + ", " + _TIMING + """
SELECT order_hour_of_day, """ + ", ".join(
    f"CAST(coalesce(sum(orders) FILTER (WHERE order_dow = {d}), 0) AS BIGINT) AS day_{d}" for d in range(7)) + """
FROM timing GROUP BY order_hour_of_day ORDER BY order_hour_of_day"""
ABC_COUNTS_SQL = _prefix() + """
SELECT c.product_class, CAST(count(s.product_name) AS BIGINT) AS products
FROM (VALUES ('A - Core seller'), ('B - Normal seller'), ('C - Slow seller')) c(product_class)
LEFT JOIN strategy s USING (product_class) GROUP BY c.product_class"""
DEMAND_CONCENTRATION_SQL = _prefix() + """
SELECT CAST(coalesce(sum(units) FILTER (WHERE product_rank <= 20), 0) AS BIGINT) AS top_units,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS total_units,
       coalesce(CAST(sum(units) FILTER (WHERE product_rank <= 20) AS DOUBLE) / nullif(sum(units), 0), 0)
         AS top20_share
FROM strategy"""
PARETO_CURVE_SQL = _prefix() + "SELECT product_rank, product_name, cumulative_share FROM strategy " \
                               "WHERE product_rank <= 100"
TOP_SELLERS_SQL = _prefix() + "SELECT product_rank, product_name, units, orders, reorder_rate, product_class " \
                              "FROM strategy WHERE product_rank <= 20"


def _shortlist_sql(cls: str, score: str) -> str:
    return _prefix() + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {score} DESC, product_rank) AS INTEGER) AS list_rank, product_name,
         units, orders, reorder_rate, restock_priority, markdown_risk, estimated_revenue, retail_action
  FROM strategy WHERE product_class = '{cls}') WHERE list_rank <= 35"""


STOCK_UP_LIST_SQL = _shortlist_sql(CLASS_A, "restock_priority")
SALE_CANDIDATES_SQL = _shortlist_sql(CLASS_C, "markdown_risk")
APPROX_PRODUCT_ORDERS_SQL = _prefix() + """
SELECT product_name, CAST(count(*) AS BIGINT) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS approx_orders
FROM fact GROUP BY product_name"""
