"""Typed access to the input tables of a data folder.

Every table is read by column name and cast to the types below, so the
physical column order of a file never matters.  Optional columns that a file
lacks come back as typed nulls; a missing required table raises an error that
names it.  With ``ordered=True`` two hidden columns ``_file`` and ``_row``
carry each row's position in its file, which several operators use as the
"file order" tie-break (Parquet's ``_metadata.row_index`` is exact and costs
nothing to read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.runtime import path_exists

LINES = {"order_id": "bigint", "product_id": "bigint", "add_to_cart_order": "int", "reordered": "int"}
PRODUCTS = {"product_id": "bigint", "product_name": "string", "aisle_id": "int", "department_id": "int"}
AISLES = {"aisle_id": "int", "aisle": "string"}
DEPARTMENTS = {"department_id": "int", "department": "string"}
ORDERS = {
    "order_id": "bigint", "user_id": "bigint", "eval_set": "string", "order_number": "int",
    "order_dow": "int", "order_hour_of_day": "int", "days_since_prior_order": "double",
    "placed_at": "timestamp", "recorded_at": "timestamp",
}
ORDER_ATTRIBUTES = ("order_id", "user_id", "order_dow", "order_hour_of_day", "days_since_prior_order")
CARTS = {"cart_id": "bigint", "items": "array<string>", "created_at": "timestamp"}
LOOKUPS = {"request_id": "bigint", "code": "string", "product_name": "string", "requested_at": "timestamp"}

PRICES = {"price_id": "bigint", "product_id": "bigint", "valid_from": "timestamp", "price_cents": "int",
          "cost_cents": "int"}
QUANTITIES = {"order_id": "bigint", "product_id": "bigint", "quantity": "int"}
VISITS = {"cart_id": "bigint", "user_id": "bigint", "store_id": "bigint"}

ORDER_COLS = ("_file", "_row")


class MissingInputError(FileNotFoundError):
    """A required input table is absent."""


def bind_columns(df: DataFrame, columns: dict[str, str], required: tuple[str, ...] = ()) -> list[Column]:
    """Select ``columns`` by name with their types; absent optional ones become typed nulls."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"input lacks required columns {missing}")
    return [
        (F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c)
        for c, t in columns.items()
    ]


def read_table(spark: SparkSession, path: str, name: str, columns: dict[str, str],
               required: tuple[str, ...] = (), ordered: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read one table by column name; ``ordered`` adds the ``_file``/``_row`` position columns."""
    if not path_exists(spark, path):
        raise MissingInputError(f"required input table '{name}' not found at {path}")
    if fmt == "csv":
        from cartlens.sources.csv import read_csv
        return read_csv(spark, path, columns, required=required, ordered=ordered)
    df = spark.read.parquet(path)
    cols = bind_columns(df, columns, required)
    if ordered:
        cols += [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    return df.select(*cols)


def with_line_numbers(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number rows from 1 in file order (files by path, then row within file).

    Only the per-file row counts (one row per file) pass through a global
    window; the rows themselves get their number from a broadcast offset.
    """
    counts = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (df.join(F.broadcast(offsets), "_file")
              .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
              .drop("_offset"))


class Tables:
    """The basket tables of one data folder (``<dir>/<name>.parquet`` or ``.csv``).

    Without ``fmt``, each table is read from its Parquet file or, failing that,
    from its CSV file.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def format(self, name: str) -> str:
        if self.fmt:
            return self.fmt
        stem = f"{self.data_dir}/{name}"
        csv_only = not path_exists(self.spark, f"{stem}.parquet") and path_exists(self.spark, f"{stem}.csv")
        return "csv" if csv_only else "parquet"

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.format(name)}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def _read(self, name, columns, required=(), ordered=False):
        return read_table(self.spark, self.path(name), name, columns, required, ordered, self.format(name))

    def train_lines(self, ordered: bool = True) -> DataFrame:
        return self._read("train_lines", LINES, ("order_id", "product_id"), ordered)

    def prior_lines(self, ordered: bool = True) -> DataFrame:
        return self._read("prior_lines", LINES, ("order_id", "product_id"), ordered)

    def products(self, ordered: bool = True) -> DataFrame:
        return self._read("products", PRODUCTS, ("product_id", "product_name"), ordered)

    def aisles(self) -> DataFrame | None:
        return self._read("aisles", AISLES, ("aisle_id", "aisle")) if self.exists("aisles") else None

    def departments(self) -> DataFrame | None:
        if not self.exists("departments"):
            return None
        return self._read("departments", DEPARTMENTS, ("department_id", "department"))

    def orders(self, ordered: bool = True) -> DataFrame | None:
        return self._read("basket_orders", ORDERS, ("order_id",), ordered) if self.exists("basket_orders") else None

    def order_attributes(self, ordered: bool = True) -> DataFrame | None:
        """Known order-header columns; ``None`` unless at least two of them exist."""
        if not self.exists("basket_orders"):
            return None
        source = self.spark.read.format(self.format("basket_orders")).option("header", True)
        present = set(source.load(self.path("basket_orders")).columns)
        if "order_id" not in present or len(present & set(ORDER_ATTRIBUTES)) < 2:
            return None
        cols = {c: ORDERS[c] for c in ORDER_ATTRIBUTES}
        return self._read("basket_orders", cols, ("order_id",), ordered)

    def carts(self) -> DataFrame:
        return self._read("carts", CARTS, ("cart_id", "items"), ordered=True)

    def prices(self) -> DataFrame:
        return self._read("product_prices", PRICES, ("product_id", "valid_from", "price_cents"))

    def quantities(self) -> DataFrame:
        return self._read("line_quantities", QUANTITIES, ("order_id", "product_id", "quantity"))

    def cart_visits(self) -> DataFrame:
        return self._read("cart_visits", VISITS, ("cart_id", "user_id"))

    def lookups(self) -> DataFrame:
        return self._read("lookup_requests", LOOKUPS, ("request_id",), ordered=True)


class MinimalExtract(Tables):
    """A folder of which only the ids of the latest-order lines and the product names are used."""

    def exists(self, name: str) -> bool:
        return name in ("train_lines", "products") and super().exists(name)

    def train_lines(self, ordered: bool = True) -> DataFrame:
        return (super().train_lines(ordered).withColumn("add_to_cart_order", F.lit(None).cast("int"))
                .withColumn("reordered", F.lit(None).cast("int")))

    def products(self, ordered: bool = True) -> DataFrame:
        return (super().products(ordered).withColumn("aisle_id", F.lit(None).cast("int"))
                .withColumn("department_id", F.lit(None).cast("int")))
