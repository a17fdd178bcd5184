"""Product lookups by scanned code or typed name, and similar best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import digits_to_long, strip_text

LOOKUP_COLUMNS = ["request_id", "status", "product_name", "units", "orders", "product_class", "class_letter",
                  "retail_action", "restock_priority", "markdown_risk", "reorder_pct"]
SIMILAR_COLUMNS = ["anchor", "similar_rank", "product_name", "units", "reorder_rate", "product_class",
                   "retail_action"]


def first_name_per_id(products: DataFrame) -> DataFrame:
    """The stripped name of each product id's first catalogue row (file order)."""
    w = Window.partitionBy("product_id").orderBy("_file", "_row")
    return (products.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(F.col("product_id").alias("_id"), strip_text("product_name").alias("_id_name"),
                    F.lit(True).alias("_id_found")))


def lookup_products(requests: DataFrame, products: DataFrame, strategy: DataFrame) -> DataFrame:
    """Answer each request: 'found' with the product's figures, 'not sold' or 'no match'.

    An all-digit code (any script, padded or with leading zeros) is a product
    id and wins over the typed name, even when the id is unknown.
    """
    code = strip_text("code")
    req = requests.select("request_id", code.alias("_code"), strip_text("product_name").alias("_typed"))
    req = req.withColumn("_id", F.when(F.col("_code") != "", digits_to_long(F.col("_code"))))
    by_code = F.col("_code").isNotNull() & (F.col("_code") != "") & F.col("_code").rlike("^\\p{Nd}+$")
    ids = first_name_per_id(products)
    joined = req.join(ids, "_id", "left")
    chosen_flag = F.when(by_code, F.coalesce(F.col("_id_found"), F.lit(False))).otherwise(
        F.col("_typed").isNotNull() & (F.col("_typed") != ""))
    chosen = F.when(by_code, F.col("_id_name")).otherwise(F.col("_typed"))
    joined = joined.select("request_id", chosen_flag.alias("_has"), chosen.alias("_name"))
    strat = strategy.select(
        F.col("product_name").alias("_name"), "units", "orders", "product_class", "retail_action",
        "restock_priority", "markdown_risk", "reorder_rate", F.lit(True).alias("_sold"))
    out = joined.join(strat, "_name", "left")
    no_match = ~F.col("_has") | (F.col("_name") == "")
    status = (F.when(no_match, F.lit("no match"))
               .when(F.col("_sold").isNull(), F.lit("not sold"))
               .otherwise(F.lit("found")))
    found = status == "found"
    return out.select(
        "request_id", status.alias("status"),
        F.when(~no_match, F.col("_name")).alias("product_name"),
        F.when(found, F.col("units")).alias("units"),
        F.when(found, F.col("orders")).alias("orders"),
        F.when(found, F.col("product_class")).alias("product_class"),
        F.when(found, F.substring_index("product_class", " - ", 1)).alias("class_letter"),
        F.when(found, F.col("retail_action")).alias("retail_action"),
        F.when(found, F.col("restock_priority")).alias("restock_priority"),
        F.when(found, F.col("markdown_risk")).alias("markdown_risk"),
        F.when(found, F.col("reorder_rate") * 100).alias("reorder_pct"),
    )


def similar_products(anchors: DataFrame, strategy: DataFrame, k: int = 15) -> DataFrame:
    """Up to ``k`` best sellers of the anchor's department, else aisle, else overall, anchor excluded.

    Only the top ``k + 1`` of each department and aisle are kept (a window
    group limit per group), so each anchor joins at most ``k + 1`` rows.
    """
    keep = ["product_name", "product_rank", "units", "reorder_rate", "product_class", "retail_action"]

    def top_per(level):
        w = Window.partitionBy(level).orderBy("product_rank")
        return (strategy.where(F.col(level).isNotNull()).withColumn("_r", F.row_number().over(w))
                .where(F.col("_r") <= k + 1).select(F.col(level).alias("_key"), *keep))

    meta = strategy.select(F.col("product_name").alias("anchor"), F.col("department").alias("_dep"),
                           F.col("aisle").alias("_aisle"))
    a = anchors.select(F.col("product_name").alias("anchor")).distinct().join(meta, "anchor")
    by_dep = a.where(F.col("_dep").isNotNull()).join(top_per("department"), F.col("_dep") == F.col("_key"))
    by_aisle = (a.where(F.col("_dep").isNull() & F.col("_aisle").isNotNull())
                .join(top_per("aisle"), F.col("_aisle") == F.col("_key")))
    overall = strategy.where(F.col("product_rank") <= k + 1).select(*keep)
    by_all = a.where(F.col("_dep").isNull() & F.col("_aisle").isNull()).crossJoin(F.broadcast(overall))
    cols = ["anchor", *keep]
    pool = by_dep.select(*cols).unionByName(by_aisle.select(*cols)).unionByName(by_all.select(*cols))
    pool = pool.where(F.col("product_name") != F.col("anchor"))
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy("product_rank"))
    return (pool.withColumn("similar_rank", rank.cast("int")).where(F.col("similar_rank") <= k)
            .select(*SIMILAR_COLUMNS))


# Equivalent SQL (DuckDB dialect), an independent statement of the result used by the tests, over the product-table CTEs.
def _lookup_prefix() -> str:
    from cartlens.functions.scalars import _DIGITS_FROM, _DIGITS_TO
    from cartlens.operators.fact import _WS
    from cartlens.operators.reports import _prefix
    def strip(x: str) -> str:
        return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    return _prefix() + f""",
prodrow AS (SELECT row_number() OVER () AS prow, product_id, product_name FROM products),
first_name AS (
  SELECT product_id, {strip("product_name")} AS name FROM prodrow
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY prow) = 1
),
req AS (
  SELECT request_id, {strip("code")} AS c, {strip("product_name")} AS t FROM lookup_requests
),
parsed AS (
  SELECT *, coalesce(c <> '' AND regexp_matches(c, '^\\p{{Nd}}+$'), false) AS by_code,
         TRY_CAST(translate(c, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS BIGINT) AS id
  FROM req
),
chosen AS (
  SELECT p.request_id,
         CASE WHEN by_code THEN f.product_id IS NOT NULL ELSE coalesce(t <> '', false) END AS has,
         CASE WHEN by_code THEN f.name ELSE t END AS name
  FROM parsed p LEFT JOIN first_name f ON p.by_code AND f.product_id = p.id
),
answers AS (
  SELECT c.request_id,
         CASE WHEN NOT c.has OR c.name = '' THEN 'no match' WHEN s.product_name IS NULL THEN 'not sold'
              ELSE 'found' END AS status,
         c.name, s.*
  FROM chosen c LEFT JOIN strategy s ON s.product_name = c.name
)
"""


LOOKUP_PRODUCTS_SQL = _lookup_prefix() + """
SELECT request_id, status, CASE WHEN status = 'no match' THEN NULL ELSE name END AS product_name,
       CASE WHEN status = 'found' THEN units END AS units, CASE WHEN status = 'found' THEN orders END AS orders,
       CASE WHEN status = 'found' THEN product_class END AS product_class,
       CASE WHEN status = 'found' THEN split_part(product_class, ' - ', 1) END AS class_letter,
       CASE WHEN status = 'found' THEN retail_action END AS retail_action,
       CASE WHEN status = 'found' THEN restock_priority END AS restock_priority,
       CASE WHEN status = 'found' THEN markdown_risk END AS markdown_risk,
       CASE WHEN status = 'found' THEN reorder_rate * 100 END AS reorder_pct
FROM answers"""
SIMILAR_PRODUCTS_SQL = _lookup_prefix() + """,
anchors AS (
  SELECT DISTINCT a.name AS anchor, s.department AS dep, s.aisle AS ais
  FROM answers a JOIN strategy s ON s.product_name = a.name WHERE a.status = 'found'
),
pool AS (
  SELECT a.anchor, s.* FROM anchors a JOIN strategy s
    ON (a.dep IS NOT NULL AND s.department = a.dep)
    OR (a.dep IS NULL AND a.ais IS NOT NULL AND s.aisle = a.ais)
    OR (a.dep IS NULL AND a.ais IS NULL)
  WHERE s.product_name <> a.anchor
)
SELECT * FROM (
  SELECT anchor, CAST(row_number() OVER (PARTITION BY anchor ORDER BY product_rank) AS INTEGER) AS similar_rank,
         product_name, units, reorder_rate, product_class, retail_action
  FROM pool) WHERE similar_rank <= 15"""
