"""The fact table: order lines joined to their product, aisle, department and order header.

The fact is unique on (order_id, product_id).  "First" always means line
order: latest-order lines before earlier-order lines, each in file order,
and, when a dimension key repeats, the matching dimension rows in their file
order.  Names are stripped of Unicode white space; rows with a null id or a
null or blank name are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import strip_text
from cartlens.runtime import sent_if_few
from cartlens.sources.tables import ORDER_ATTRIBUTES, ORDERS, Tables, with_line_numbers

FACT_COLUMNS = [
    "order_id", "product_id", "add_to_cart_order", "reordered", "product_name", "aisle_id",
    "department_id", "aisle", "department", "user_id", "order_dow", "order_hour_of_day",
    "days_since_prior_order",
]
ORDER_DATES = ["eval_set", "order_number", "placed_at"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
#: Products that are broadcast, at most about 150 MB.
BROADCAST_PRODUCTS = 1_000_000


def tag_lines(lines: DataFrame, source_rank: int) -> DataFrame:
    """Attach the line key: source rank, then file position."""
    return lines.select(*LINE_COLUMNS, F.lit(source_rank).alias("_src"),
                        F.col("_file").alias("_lfile"), F.col("_row").alias("_lrow"))


def all_lines(tables: Tables, use_prior: bool = True) -> DataFrame:
    """Latest-order lines (rank 0) followed by earlier-order lines (rank 1)."""
    lines = tag_lines(tables.train_lines(), 0)
    if use_prior and tables.exists("prior_lines"):
        lines = lines.unionByName(tag_lines(tables.prior_lines(), 1))
    return lines


def enrich(lines: DataFrame, products: DataFrame, aisles: DataFrame | None,
           departments: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """Left-join lines to the dimensions, keeping each dimension row's file position.

    Spark broadcasts the product catalogue while it is below the session's
    broadcast threshold in bytes, so the best-selling product (a tenth of all
    lines) doesn't become one hot shuffle partition; beyond that, adaptive
    execution splits the partition.  Order headers are as
    many as orders and join through a shuffle on order_id.
    """
    prod = products.select("product_id", "product_name", "aisle_id", "department_id",
                           F.col("_file").alias("_pfile"), F.col("_row").alias("_prow"))
    df = lines.join(prod, "product_id", "left")
    if aisles is not None:
        df = df.join(F.broadcast(aisles.select("aisle_id", "aisle")), "aisle_id", "left")
    else:
        df = df.withColumn("aisle", F.lit(None).cast("string"))
    if departments is not None:
        df = df.join(F.broadcast(departments.select("department_id", "department")), "department_id", "left")
    else:
        df = df.withColumn("department", F.lit(None).cast("string"))
    if orders is not None:
        hdr = orders.select(*ORDER_ATTRIBUTES, F.col("_file").alias("_ofile"), F.col("_row").alias("_orow"))
        df = df.join(hdr, "order_id", "left")
    else:
        df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                              [("user_id", "bigint"), ("order_dow", "int"), ("order_hour_of_day", "int"),
                               ("days_since_prior_order", "double"), ("_ofile", "string"), ("_orow", "bigint")]])
    return df


def catalogue(tables: Tables) -> DataFrame:
    """One row per product id with a name: its first named row, with the names of aisle and department."""
    named = (tables.products().where("product_id is not null and product_name is not null")
             .withColumn("product_name", strip_text("product_name")).where("product_name <> ''"))
    first = named.groupBy("product_id").agg(
        F.min(F.struct("_file", "_row", "product_name", "aisle_id", "department_id")).alias("first"))
    found = first.select("product_id", "first.product_name", "first.aisle_id", "first.department_id")
    for places, key, name in ((tables.aisles(), "aisle_id", "aisle"),
                              (tables.departments(), "department_id", "department")):
        if places is None:
            found = found.withColumn(name, F.lit(None).cast("string"))
        else:
            found = found.join(F.broadcast(places.groupBy(key).agg(F.min(name).alias(name))), key, "left")
    return found


def first_pairs(lines: DataFrame) -> DataFrame:
    """The first line of each order and product; ``lines`` are numbered by ``line_no``.

    Lines are dealt by order alone, so that orders can be joined without dealing them again.
    """
    return (lines.where("order_id is not null and product_id is not null").repartition("order_id")
            .groupBy("order_id", "product_id")
            .agg(*[F.min_by(c, "line_no").alias(c) for c in ("add_to_cart_order", "reordered")]))


def first_headers(orders: DataFrame, columns: Sequence[str] = ORDER_ATTRIBUTES) -> DataFrame:
    """``columns`` of each order's first header row, in file order."""
    return (with_line_numbers(orders.where("order_id is not null")).groupBy("order_id")
            .agg(*[F.min_by(c, "line_no").alias(c) for c in columns if c != "order_id"]))


def with_headers(lines: DataFrame, orders: DataFrame | None, columns: Sequence[str] = ORDER_ATTRIBUTES) -> DataFrame:
    """``lines`` with the values of their order's first header row, null without one."""
    if orders is None:
        return lines.select("*", *[F.lit(None).cast(ORDERS[c]).alias(c) for c in columns if c != "order_id"])
    return lines.join(first_headers(orders, columns), "order_id", "left")


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``lines`` of named products with their values.

    Up to ``BROADCAST_PRODUCTS`` products are sent to every task, so that lines aren't
    dealt by product, of which the best seller has a tenth; more are joined as Spark sees fit.
    """
    return lines.join(sent_if_few(products, BROADCAST_PRODUCTS), "product_id")


def fact_of_numbered(tables: Tables, lines: DataFrame, use_order_time: bool = True) -> DataFrame:
    """The fact of ``lines`` with a ``line_no``.

    Only numbers are shuffled: repeated pairs, headers and products are each cut
    to their first row before they meet, and names are joined last.
    """
    dated = with_headers(first_pairs(lines), tables.order_attributes() if use_order_time else None)
    return with_products(dated, catalogue(tables)).select(*FACT_COLUMNS)


def numbered_lines(tables: Tables, use_prior: bool = True) -> DataFrame:
    """Latest-order lines, then earlier-order lines, with their place in ``line_no``."""
    lines = with_line_numbers(tables.train_lines())
    if use_prior and tables.exists("prior_lines"):
        # Earlier-order lines come after all latest-order lines.
        lines = lines.unionByName(with_line_numbers(tables.prior_lines())
                                  .withColumn("line_no", F.col("line_no") + F.lit(1 << 62)))
    return lines


def build_fact(tables: Tables, use_prior: bool = True, use_order_time: bool = True) -> DataFrame:
    """The cleaned, enriched, deduplicated fact (one row per order and product)."""
    return fact_of_numbered(tables, numbered_lines(tables, use_prior), use_order_time)


def build_dated_fact(tables: Tables) -> DataFrame:
    """The fact with the kind, number and time of each order; null for orders without a header.

    They come with the other header values, so rows with names are never shuffled.
    """
    dated = with_headers(first_pairs(numbered_lines(tables)), tables.orders(), [*ORDER_ATTRIBUTES, *ORDER_DATES])
    return with_products(dated, catalogue(tables)).select(*FACT_COLUMNS, *ORDER_DATES)


def fact_of_lines(tables: Tables, lines: DataFrame) -> DataFrame:
    """The fact of one line table alone, e.g. of the earlier orders."""
    return fact_of_numbered(tables, with_line_numbers(lines))


def cleaning_report(tables: Tables, fact: DataFrame, use_prior: bool = True,
                    use_order_time: bool = True) -> DataFrame:
    """Four (step, value) rows: loaded, before cleaning, duplicate pairs removed, after cleaning.

    Duplicates are counted on the joined rows before any null or blank row is
    dropped, with null ids treated as a value.
    """
    # Raw lines may hold many null ids; spread them by file position, not by order.
    lines = all_lines(tables, use_prior).repartition("_lfile", "_lrow")
    joined = enrich(lines, tables.products(), tables.aisles(), tables.departments(),
                    tables.order_attributes() if use_order_time else None)
    loaded = lines.agg(F.count(F.lit(1)).alias("v"))
    # Grouping keeps null ids as their own group, so null counts as a value.
    pairs = joined.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    before = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("before"), F.count(F.lit(1)).alias("distinct_pairs"))
    after = fact.agg(F.count(F.lit(1)).alias("after"))
    row = loaded.crossJoin(before).crossJoin(after)
    return row.select(F.explode(F.array(
        F.struct(F.lit("Rows loaded").alias("step"), F.col("v").cast("bigint").alias("value")),
        F.struct(F.lit("Rows before cleaning").alias("step"), F.col("before").cast("bigint").alias("value")),
        F.struct(F.lit("Duplicate order/product rows removed").alias("step"),
                 (F.col("before") - F.col("distinct_pairs")).cast("bigint").alias("value")),
        F.struct(F.lit("Rows after cleaning").alias("step"), F.col("after").cast("bigint").alias("value")),
    )).alias("r")).select("r.step", "r.value")


def order_attributes(tables: Tables) -> DataFrame:
    """Order headers (known columns only) of orders that have at least one line.

    A semi join: repeated header rows stay repeated, lines are never multiplied.
    """
    schema = "order_id bigint, user_id bigint, order_dow int, order_hour_of_day int, days_since_prior_order double"
    hdr = tables.order_attributes(ordered=False)
    if hdr is None:
        return tables.spark.createDataFrame([], schema)
    ids = (tables.train_lines(ordered=False).select("order_id")
           .unionByName(tables.prior_lines(ordered=False).select("order_id"))
           .where(F.col("order_id").isNotNull()))
    return hdr.join(ids, "order_id", "left_semi").select(*ORDER_ATTRIBUTES)


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in file order, numbered from 1, unchanged otherwise."""
    numbered = with_line_numbers(lines)
    return numbered.where(F.col("line_no") <= n).select("line_no", *LINE_COLUMNS)


def blend_lines(tables: Tables, row_limit: int = 60000, train_share: float = 0.45) -> DataFrame:
    """A row budget: ``floor(row_limit*0.45)`` latest-order lines, the rest earlier-order lines.

    Each side takes its first rows in file order; a short side is not topped up.
    """
    train_take = int(row_limit * train_share)
    prior_take = row_limit - train_take
    train = first_lines(tables.train_lines(), train_take).withColumn("source", F.lit("train"))
    prior = first_lines(tables.prior_lines(), prior_take).withColumn("source", F.lit("prior"))
    return train.unionByName(prior).select("source", "line_no", *LINE_COLUMNS)


def validation_checks():
    """(label, failed-condition) pairs, in the order they are applied."""
    return [
        ("null order", F.col("order_id").isNull()),
        ("null product", F.col("product_id").isNull()),
        ("bad position", F.col("add_to_cart_order").isNotNull() & (F.col("add_to_cart_order") < 1)),
        ("bad flag", F.col("reordered").isNotNull() & ~F.col("reordered").isin(0, 1)),
    ]


def failure_reason():
    """Label of the first failed check, or null when the row is valid."""
    expr = F.lit(None).cast("string")
    for label, failed in reversed(validation_checks()):
        expr = F.when(failed, F.lit(label)).otherwise(expr)
    return expr


def validated_lines(tables: Tables) -> DataFrame:
    """Both line tables with ``source`` and the failure ``reason`` (null when valid)."""
    train = tables.train_lines(ordered=False).select(F.lit("train").alias("source"), *LINE_COLUMNS)
    prior = tables.prior_lines(ordered=False).select(F.lit("prior").alias("source"), *LINE_COLUMNS)
    return train.unionByName(prior).withColumn("reason", failure_reason())


def new_fact_rows(existing: DataFrame, batch_fact: DataFrame) -> DataFrame:
    """Rows of ``batch_fact`` whose (order, product) pair the existing fact lacks."""
    known = existing.select("order_id", "product_id")
    return batch_fact.join(known, ["order_id", "product_id"], "left_anti").select(*FACT_COLUMNS)


# Equivalent SQL (DuckDB dialect), an independent statement of the result used by the tests, over views named like the input tables.
# Row numbers taken straight from a table scan stand for file order.
_WS = ("[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")

FACT_CTE = f"""
lines AS (
  SELECT 0 AS src, row_number() OVER () AS lrow, order_id, product_id, add_to_cart_order, reordered
  FROM train_lines
  UNION ALL
  SELECT 1 AS src, row_number() OVER () AS lrow, order_id, product_id, add_to_cart_order, reordered
  FROM prior_lines
),
prod AS (SELECT row_number() OVER () AS prow, product_id, product_name, aisle_id, department_id FROM products),
hdr AS (
  SELECT row_number() OVER () AS orow, order_id, user_id, order_dow, order_hour_of_day, days_since_prior_order
  FROM basket_orders
),
joined AS (
  SELECT l.src, l.lrow, l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         p.prow, p.product_name, p.aisle_id, p.department_id, a.aisle, d.department,
         h.orow, h.user_id, h.order_dow, h.order_hour_of_day, h.days_since_prior_order
  FROM lines l
  LEFT JOIN prod p ON l.product_id = p.product_id
  LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
  LEFT JOIN departments d ON p.department_id = d.department_id
  LEFT JOIN hdr h ON l.order_id = h.order_id
),
cleaned AS (
  SELECT * REPLACE (regexp_replace(product_name, '^{_WS}+|{_WS}+$', '', 'g') AS product_name)
  FROM joined
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL
),
fact AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, product_name, aisle_id, department_id,
         aisle, department, user_id, order_dow, order_hour_of_day, days_since_prior_order
  FROM cleaned
  WHERE product_name <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                             ORDER BY src, lrow, prow NULLS FIRST, orow NULLS FIRST) = 1
)"""

FACT_SQL = f"WITH {FACT_CTE}\nSELECT * FROM fact"

CLEANING_REPORT_SQL = f"""WITH {FACT_CTE},
counts AS (
  SELECT (SELECT count(*) FROM lines) AS loaded,
         (SELECT count(*) FROM joined) AS before_rows,
         (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM joined)) AS pairs,
         (SELECT count(*) FROM fact) AS after_rows
)
SELECT 'Rows loaded' AS step, CAST(loaded AS BIGINT) AS value FROM counts
UNION ALL SELECT 'Rows before cleaning', CAST(before_rows AS BIGINT) FROM counts
UNION ALL SELECT 'Duplicate order/product rows removed', CAST(before_rows - pairs AS BIGINT) FROM counts
UNION ALL SELECT 'Rows after cleaning', CAST(after_rows AS BIGINT) FROM counts"""
